"""Shingle sets and prefix filtering with token-combination signatures.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). All sets sort their tokens in
the same global order, rarest class first. If up to ``s`` of a set's tokens may be missing from a matching set, its
prefix needs a *coverage* of ``s + 1``. A rare token is a signature by itself and adds 1 to the coverage. Tokens of
class ``k`` are partitioned into groups, every ``k``-combination within a group is a signature, and each token after
a group's first ``k - 1`` adds 1. This lengthens the prefix and guarantees that two sets with no common signature
are below the similarity threshold.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.arrays import (
    Words,
    mix_hash64,
    sizes_to_offsets,
    sizes_to_run_ids,
    positions_in_runs,
    ranges,
    run_starts,
    run_sums,
    window_hashes,
)

# A token is a 60-bit shingle hash with its frequency rank in the high bits. This maps each rank to ``k``: single
# tokens up to a document frequency of 8, pairs up to 1,024 and triples above that.
COMBINATION_SIZE_BY_RANK = np.array([1] * 4 + [2] * 7 + [3] * 5)
RANK_BITS = 4

_HASH_BITS = 64 - RANK_BITS
_SLACK_PER_GROUP = sum(size - 1 for size in set(COMBINATION_SIZE_BY_RANK.tolist()))

Signatures = tuple[np.ndarray, np.ndarray, np.ndarray]


def shingle_sets(
    texts: pa.Array,
    width: int,
    rank_fn: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct tokens, and the per-text offsets into it.

    ``rank_fn`` maps hashes to their ``frequency_ranks``. If it is omitted, tokens are hashes without a rank.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and a short text still yields one shingle.
    padded = np.insert(
        words.distinct_hashes().take(words.codes),
        np.repeat(words.offsets[1:], width - 1),
        0,
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = sizes_to_offsets(words.counts + width - 1)[:-1]
    tokens = window_hashes(padded, width).take(ranges(starts, counts)) >> RANK_BITS
    if rank_fn:
        tokens |= rank_fn(tokens).astype(np.uint64) << _HASH_BITS

    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_distinct = run_starts(tokens)
    is_distinct[offsets[:-1][counts > 0]] = True
    return tokens[is_distinct], sizes_to_offsets(run_sums(is_distinct, offsets))


def frequency_ranks(doc_freqs: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log2 scale: rank 0 for a frequency of 1, plus 1 for each doubling."""
    return np.minimum(
        np.frexp(doc_freqs - 1)[1], len(COMBINATION_SIZE_BY_RANK) - 1
    ).astype(np.uint8)


def is_unique(tokens: np.ndarray) -> np.ndarray:
    return tokens >> _HASH_BITS == 0


def signatures(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> Signatures:
    """Return the set index, key and prior coverage of each signature for a Jaccard threshold of ``percent``.

    Prior coverage (``spent``) is the prefix coverage before the signature's last token. For the first signature two
    sets share, it is a lower bound on the number of each set's tokens missing from the other. A unique token adds 1
    to the coverage but produces no signature, so a text with enough unique tokens produces none at all.
    """
    sizes = np.diff(offsets)
    n_rare = run_sums(
        tokens >> _HASH_BITS < np.count_nonzero(COMBINATION_SIZE_BY_RANK == 1), offsets
    )
    min_coverage = np.minimum(sizes - _min_overlap(sizes, percent) + 1, sizes)
    n_unique = np.minimum(run_sums(is_unique(tokens), offsets), min_coverage)
    n_singles = np.minimum(n_rare, min_coverage) - n_unique
    chunks = [
        (
            sizes_to_run_ids(n_singles),
            tokens[ranges(offsets[:-1] + n_unique, n_singles)],
            ranges(n_unique, n_singles),
        )
    ]

    # A pair is matched using the smaller set's group count, so index each set under every count a match could use.
    n_groups = _num_prefix_groups(_min_overlap(sizes, percent), percent)
    max_groups = _num_prefix_groups(sizes, percent)
    set_ids = np.flatnonzero(n_rare < min_coverage)
    while len(set_ids):
        lengths = (
            np.minimum(sizes, min_coverage + _SLACK_PER_GROUP * n_groups)[set_ids]
            - n_rare[set_ids]
        )
        frequent = tokens[ranges(offsets[set_ids] + n_rare[set_ids], lengths)]
        for rows, keys, coverage in _generate_combined_signatures(
            frequent, lengths, n_groups[set_ids], (min_coverage - n_rare)[set_ids]
        ):
            chunks.append((set_ids[rows], keys, n_rare[set_ids[rows]] + coverage))
        n_groups = np.maximum(2 * n_groups, 1)
        set_ids = set_ids[n_groups[set_ids] <= max_groups[set_ids]]
    set_ids, keys, prior_coverage = map(np.concatenate, zip(*chunks))
    return set_ids, keys.view(np.int64), prior_coverage


def _generate_combined_signatures(
    tokens: np.ndarray,
    lengths: np.ndarray,
    n_groups: np.ndarray,
    min_coverage: np.ndarray,
) -> Iterator[Signatures]:
    """Extend each prefix of frequent ``tokens`` to ``min_coverage`` and yield the combinations within each group."""
    rows = sizes_to_run_ids(lengths)
    n_groups = n_groups[rows]
    combination_sizes = np.where(
        n_groups > 0, COMBINATION_SIZE_BY_RANK[tokens >> _HASH_BITS], 1
    )
    group_keys = (
        (rows << 34)
        | (combination_sizes << 32)
        | (tokens.view(np.int64) & np.maximum(n_groups - 1, 0))
    )
    order = np.argsort(group_keys, kind="stable")
    group_positions = positions_in_runs(run_starts(group_keys[order]))

    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[order] = group_positions >= combination_sizes[order] - 1
    coverage = sizes_to_offsets(adds_coverage)[:-1]
    coverage -= coverage[sizes_to_offsets(lengths)[rows]]

    # Each prefix token that adds coverage ends one signature per combination of earlier tokens in its group.
    cursors = np.flatnonzero((adds_coverage & (coverage < min_coverage[rows]))[order])
    last_idx = order[cursors]
    keys = n_groups[last_idx].astype(np.uint64)
    for size in range(1, COMBINATION_SIZE_BY_RANK.max() + 1):
        keys = mix_hash64(keys + tokens[order[cursors]])
        is_complete = combination_sizes[last_idx] == size
        yield rows[last_idx[is_complete]], keys[is_complete], coverage[
            last_idx[is_complete]
        ]
        n_choices = np.where(is_complete, 0, group_positions[cursors])
        cursors = ranges(cursors - n_choices, n_choices)
        last_idx = np.repeat(last_idx, n_choices)
        keys = np.repeat(keys, n_choices)


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _num_prefix_groups(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return each set's group count, a power of two that grows with the prefix length.

    This keeps the signature count of long texts proportional to the prefix length. The count is 0 for a set with
    too few tokens to extend its prefix; such a set is indexed by single tokens only.
    """
    overlap = _min_overlap(sizes, percent)
    max_groups = np.clip((overlap - 1) // _SLACK_PER_GROUP, 0, sizes - overlap + 1)
    return (1 << np.frexp(max_groups)[1].astype(np.int64)) >> 1

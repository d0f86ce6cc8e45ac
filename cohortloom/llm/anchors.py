"""A hash index of non-overlapping word blocks, probed with every rolling window of the same length.

The index is hash-partitioned into buckets. Texts are processed in chunks of consecutive nodes, and each chunk emits
its distinct blocks and windows once, as packed four-byte keys, so repeats within a chunk add no shuffle cost.
Each bucket keeps only its distinct blocks in memory and streams the probes against them. Responses are routed back
to their chunk by sorting them just before its first text. Short keys can collide, so a few responses are false
positives, but there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from cohortloom.llm.arrays import (
    Words,
    from_flat_bytes,
    to_flat_bytes,
    mix_hash64,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    run_starts,
    run_sums,
)
from cohortloom.llm.tasks import (
    compute_num_buckets,
    group_batches_by,
    map_batches,
    split_batch,
    stored,
    get_shuffle_partitions,
    text_slices,
)
from cohortloom.operators.frames import stack, add_constant_columns

CHUNK_BYTES, BUCKET_BYTES = 4 << 20, 128 << 20
HIT_SCHEMA = "anchor long, doc_order long, text_key long, start int, lead int, is_block boolean, is_hit boolean, text string"

# Each bucket receives blocks first, then probes from other chunks, and finally probes from the blocks' own chunks.
# By the last phase, it knows which blocks have been matched.
_BLOCKS, _PROBES, _OWN_PROBES = range(3)
_BLOCK_DTYPE = np.dtype([("key", np.uint32), ("first", np.int64), ("met", np.bool_)])
_RESPONSE_DTYPE = np.dtype([("address", np.int64), ("first", np.int64)])

# Node ids come from ``monotonically_increasing_id``, which stores the partition id above this many low bits.
_ROW_BITS = 33
_KEY_BITS = 32
_BITMAP_SIZE = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


def find_block_hits(texts: DataFrame, block: int, window: int) -> DataFrame:
    """Find repeated blocks and hits on blocks from earlier texts, each with its surrounding words.

    ``texts`` is a materialized DataFrame of ``node``, ``doc_order``, ``text_key``, ``text`` and ``n_bytes``. In the
    result, ``text`` begins at word ``start`` of its document and has ``lead`` words before the ``anchor``. It covers
    every span of ``window`` words in which the anchor can be the first complete block.
    """
    buckets = compute_num_buckets(texts, col("n_bytes"), BUCKET_BYTES)
    num_partitions = get_shuffle_partitions(texts)
    texts = texts.drop("n_bytes")
    hash_records = map_batches(
        texts,
        partial(_emit_hash_records, block, buckets),
        "bucket int, phase int, node long, records binary",
    )
    hash_records = hash_records.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions("bucket", "phase")
    answers = stored(
        map_batches(hash_records, _match_block_hashes, "node long, answers binary"),
        "answers",
    )

    combined = stack(
        [
            add_constant_columns(answers, is_text=False, text=""),
            add_constant_columns(texts, is_text=True),
        ]
    )
    combined = combined.repartitionById(
        num_partitions, shiftright("node", _ROW_BITS).cast("int")
    )
    extract_contexts = partial(_extract_hit_contexts, block, window, buckets)
    return map_batches(
        combined.sortWithinPartitions("node", "is_text"), extract_contexts, HIT_SCHEMA
    )


def rolling_hashes(words: Words, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``width`` words using prefix sums."""
    hashes = words.distinct_hashes().take(words.codes)
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        num_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    return mix_hash64(
        (prefix_sums[width : width + num_windows] - prefix_sums[:num_windows])
        * inverse_powers
    ).view(np.int64)


@dataclass(frozen=True)
class _Probes:
    """The row index, word position and hash of every block-length window in a batch of texts."""

    words: Words
    rows: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, block: int) -> "_Probes":
        words = Words.of(texts)
        window_counts = np.maximum(words.counts - block + 1, 0)
        hashes = rolling_hashes(words, block).take(
            ranges(words.offsets[:-1], window_counts)
        )
        return cls(
            words, sizes_to_run_ids(window_counts), ranges(0, window_counts), hashes
        )

    def addresses(self, buckets: int) -> np.ndarray:
        """Return each probe's address, with the bucket id in the high bits and the key in the low bits."""
        high_bits = self.hashes.view(np.uint64) >> np.uint64(_KEY_BITS)
        return (
            high_bits.view(np.int64) * buckets >> _KEY_BITS << _KEY_BITS
        ) | self.hashes & ((1 << _KEY_BITS) - 1)


def _emit_hash_records(
    block: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    slices = text_slices(batches, CHUNK_BYTES)
    for chunk in (
        run
        for rows in slices
        for run in split_batch(rows, rows["node"].to_numpy() - np.arange(len(rows)))
    ):
        batch_results = []
        for batch in text_slices([chunk]):
            probes = _Probes.of(batch["text"], block)
            addresses = probes.addresses(buckets)
            is_aligned = probes.places % block == 0
            batch_results.append(
                (
                    addresses,
                    addresses[is_aligned],
                    batch["doc_order"].to_numpy()[probes.rows[is_aligned]],
                )
            )
        addresses, blocks, doc_orders = map(np.concatenate, zip(*batch_results))
        addresses, counts = np.unique(addresses, return_counts=True)
        sort_order = np.argsort(doc_orders, kind="stable")
        blocks, first_indices = np.unique(blocks[sort_order], return_index=True)
        block_indices = np.searchsorted(addresses, blocks)
        probe_addresses = np.delete(addresses, block_indices)

        block_records = np.rec.fromarrays(
            [
                blocks.astype(np.uint32),
                doc_orders[sort_order[first_indices]],
                counts[block_indices] > 1,
            ],
            _BLOCK_DTYPE,
        )
        yield _pack_by_bucket(chunk, _BLOCKS, blocks, np.asarray(block_records))
        yield _pack_by_bucket(
            chunk, _PROBES, probe_addresses, probe_addresses.astype(np.uint32)
        )
        yield _pack_by_bucket(chunk, _OWN_PROBES, blocks, blocks.astype(np.uint32))


def _pack_by_bucket(
    chunk: pa.RecordBatch, phase: int, addresses: np.ndarray, records: np.ndarray
) -> tuple:
    """Pack ``records`` into one row per bucket. ``addresses`` must be sorted."""
    bucket_starts = np.flatnonzero(run_starts(addresses >> _KEY_BITS))
    packed = from_flat_bytes(
        records.view(np.uint8),
        records.itemsize * np.append(bucket_starts, len(records)),
    )
    return (
        addresses[bucket_starts] >> _KEY_BITS,
        np.full(len(bucket_starts), phase),
        pa.repeat(chunk["node"][0], len(bucket_starts)),
        packed,
    )


def _match_block_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for bucket, bucket_batches in group_batches_by(batches, "bucket"):
        index = np.empty(0, _BLOCK_DTYPE)
        for phase, phase_batches in group_batches_by(bucket_batches, "phase"):
            keys = index["key"].copy()
            for batch in phase_batches:
                records, offsets = to_flat_bytes(batch["records"])
                if phase == _BLOCKS:
                    index = _merged(np.concatenate([index, records.view(_BLOCK_DTYPE)]))
                    continue
                found, slots = _search_sorted_keys(keys, records.view(np.uint32))
                if phase == _PROBES:
                    index["met"][slots] = True
                found[found] = is_matched = index["met"][slots]
                blocks = index[slots[is_matched]]
                counts = run_sums(found, offsets // keys.itemsize)
                answers = np.rec.fromarrays(
                    [blocks["key"] | np.int64(bucket << _KEY_BITS), blocks["first"]],
                    _RESPONSE_DTYPE,
                )
                packed = from_flat_bytes(
                    np.asarray(answers).view(np.uint8),
                    _RESPONSE_DTYPE.itemsize * sizes_to_offsets(counts),
                )
                yield batch["node"].filter(counts > 0), packed.filter(counts > 0)


def _merged(blocks: np.ndarray) -> np.ndarray:
    """Sort and deduplicate blocks by key, keeping the earliest document and marking repeated keys as matched."""
    blocks = blocks[np.argsort(blocks["key"], kind="stable")]
    key_starts = np.flatnonzero(run_starts(blocks["key"]))
    merged = blocks[key_starts]
    merged["first"] = np.minimum.reduceat(blocks["first"], key_starts)
    merged["met"] |= np.diff(key_starts, append=len(blocks)) > 1
    return merged


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and their indices in ``keys``.

    A bitmap prefilter avoids the binary search for most queries.
    """
    bitmap = np.zeros(_BITMAP_SIZE, bool)
    bitmap[keys & (_BITMAP_SIZE - 1)] = True
    found = bitmap.take(queries & (_BITMAP_SIZE - 1))
    slots = np.searchsorted(keys, queries[found])
    is_equal = keys.take(slots, mode="clip") == queries[found]
    found[found] = is_equal
    return found, slots[is_equal]


def _extract_hit_contexts(
    block: int, window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    answers = np.empty(0, _RESPONSE_DTYPE)
    for is_text, group in group_batches_by(batches, "is_text"):
        if is_text:
            yield from (
                _surroundings(batch, answers, block, window, buckets)
                for batch in text_slices(group)
            )
        else:
            answers = np.concatenate(
                [to_flat_bytes(batch["answers"])[0] for batch in group]
            ).view(_RESPONSE_DTYPE)
            answers = answers[np.argsort(answers["address"])]


def _surroundings(
    batch: pa.RecordBatch, answers: np.ndarray, block: int, window: int, buckets: int
) -> tuple:
    probes = _Probes.of(batch["text"], block)
    found, slots = _search_sorted_keys(
        answers["address"].copy(), probes.addresses(buckets)
    )
    words = probes.words
    rows = probes.rows[found]
    positions = probes.places[found]
    is_block = positions % block == 0
    is_hit = answers["first"][slots] < batch["doc_order"].to_numpy()[rows]

    # A common passage has a hit at every word. Keep only the first and last hit per block, as they cover the rest.
    is_first_hit = run_starts(
        (words.offsets[rows] + positions - positions % block)[is_hit]
    )
    is_hit[is_hit] = is_first_hit | np.roll(is_first_hit, -1)

    keep_mask = is_block | is_hit
    rows = rows[keep_mask]
    positions = positions[keep_mask]
    starts = np.maximum(positions - block + 1, 0)
    stops = np.minimum(positions + window, words.counts[rows])
    context_words = words.distinct.take(
        words.codes.take(ranges(words.offsets[rows] + starts, stops - starts))
    )
    text = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(stops - starts), context_words),
        " ",
    )
    doc_columns = batch.select(["doc_order", "text_key"]).take(rows)
    return (
        probes.hashes[found][keep_mask],
        *doc_columns,
        starts,
        positions - starts,
        is_block[keep_mask],
        is_hit[keep_mask],
        text,
    )

"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of ``k`` errors is split into ``k + 1`` pieces, so any match must contain one piece exactly
(Wu and Manber, "Fast Text Searching Allowing Errors", 1992). Pieces are looked up by exact match, and the text around
each hit is verified with Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming", 1999). An error is a word-level insertion, deletion or substitution.

With many items, most hits are false positives. However, a true match always has an intact piece whose next ``t``
pieces have at most ``t`` errors, for every ``t`` (Kärkkäinen and Na, "Faster Filters for Approximate String Matching",
2007). Checking a few more words therefore rejects most false positives, regardless of item length. Each distinct item
word missing from the text around a hit is also an error, so word bitsets reject nearly all the rest. Edit distances
are then computed in batches for the remaining candidate spans.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.llm.arrays import (
    ArrowCache,
    Words,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    row_slices,
    run_starts,
    window_hashes,
)
from cohortloom.llm.tasks import (
    select_id_and_text,
    unique_column_name,
    stored,
    text_digest,
    sanitize_text,
    with_text_columns,
)
from cohortloom.workspace import IterationCheckpoints

# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOOKUP_KEY_WORDS = 8
_BITMAP_SIZE = 1 << 22
_HITS_AT_ONCE = 1 << 15
_SLICE_BYTES = 4 << 20
_SCREENED_PIECES = (1, 3)
_SCREENED_WORDS_A_PIECE = 4
_SET_LANES, _WORDS_PER_SET = 16, 8
_LANE_BITS, _LANES_AT_ONCE = 64, 2048
# Below this many spans per lane, Python's arbitrary-precision integers are faster than NumPy.
_FEWEST_TOGETHER = 16
_MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 30,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a sorted ``matches`` array of (``item_id``, ``distance``) and a ``contaminated`` flag for rows with a match.

    A ``benchmark`` item (``item_id``, ``text``) matches if its word-level edit distance to some span of the text is
    at most ``error_percent`` of the item's word count, rounded down. Case, punctuation and spacing are ignored. Very
    short items therefore match wherever their words appear. Items with null text or no words never match.

    Items are broadcast in blocks of about ``block_bytes``. Each block requires one pass over the documents, which are
    checkpointed between passes and never shuffled. Null or empty texts have no matches. Matching depends only on a
    row's full text, not its id. Duplicate items are listed once, and null item ids are preserved. Existing ``matches``
    and ``contaminated`` columns are overwritten, and either input may be empty.
    """
    require_columns(docs, ["text"], "the corpus")
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    if not 0 <= error_percent < 100:
        raise InputError("the error budget is a percentage below 100")
    matched = docs.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    checkpoints = IterationCheckpoints("matches")
    for block_id, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        index = docs.sparkSession.sparkContext.broadcast(
            PieceIndex(items, error_percent)
        )
        block_matches_column = unique_column_name(matched, "found")
        matched = checkpoints.advance(matched) if block_id else matched
        matched = with_text_columns(
            matched,
            partial(_find_benchmark_matches, index),
            f"{block_matches_column} {_MATCHES_TYPE}",
            size=_SLICE_BYTES,
        )
        matched = matched.withColumn(
            "matches", sort_array(array_union("matches", block_matches_column))
        ).drop(block_matches_column)
    return matched.withColumn("contaminated", F.size("matches") > 0)


def with_residual_contamination(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame, ngram_size: int = 8
) -> DataFrame:
    """Add ``has_remnant`` to texts that were trimmed from ``originals`` with the same id and may no longer match.

    The flag is true if the text still shares ``ngram_size`` consecutive words with an item that its original matches,
    so it is false for a null id or text. Other edge cases are handled as in ``with_benchmark_matches``.
    """
    matched = with_benchmark_matches(select_id_and_text(originals), benchmark)
    doc_item_pairs = matched.select(
        "doc_id", explode("matches.item_id").alias("found_id")
    )
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    items_by_doc = doc_item_pairs.join(
        items, col("found_id").eqNullSafe(col("item_id"))
    ).groupBy("doc_id")
    item_texts = stored(
        items_by_doc.agg(
            array_join(sort_array(collect_set("text")), "\n").alias("items")
        ),
        "wordings",
    )

    # Materialize the results so this Python worker does not run alongside the one for the caller's next step.
    candidates = select_id_and_text(docs).join(item_texts, "doc_id")
    flagged = with_text_columns(
        candidates,
        partial(_has_shared_ngram, ngram_size),
        "shared boolean",
        col("items"),
    )
    id_column, digest_column = join_keys = [
        unique_column_name(docs, name) for name in ("remnant_id", "digest")
    ]
    residual_matches = stored(
        flagged.filter("shared")
        .select("doc_id", text_digest())
        .toDF(*join_keys)
        .distinct(),
        "remnants",
    )
    joined = docs.join(
        residual_matches,
        (col("doc_id") == col(id_column)) & (text_digest() == col(digest_column)),
        "left",
    )
    return joined.withColumn("has_remnant", col(id_column).isNotNull()).drop(*join_keys)


def min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any contiguous span of ``text``.

    Uses the standard notation for Myers' algorithm: bit ``i`` of ``vp`` and ``vn`` marks a positive or negative
    vertical delta at row ``i`` of the distance matrix's current column. ``hp`` and ``hn`` are the horizontal deltas,
    and ``d0`` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        eq = symbol_masks.get(symbol, 0) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | ~(d0 | vp), d0 & vp
        if hp & last_bit:
            distance += 1
        elif hn & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
    return min_distance


def least_distances(
    patterns: np.ndarray, lengths: np.ndarray, columns: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute ``min_edit_distance`` for a batch of patterns.

    Each pattern is left-aligned in a row of 64-symbol lanes and must end in the last lane. ``columns`` yields the
    next symbol of each pattern's text. Exhausted texts must be padded with a symbol that appears in no pattern.
    """
    distances = lengths.astype(np.uint64)
    last_bit_index = ((lengths - 1) % _LANE_BITS).astype(np.uint64)
    vn = np.zeros((patterns.shape[1] // _LANE_BITS, len(patterns)), np.uint64)
    vp, min_distances = ~vn, distances
    for symbols in columns:
        lanes = (
            np.packbits(patterns == symbols[:, None], bitorder="little")
            .view("<u8")
            .reshape(len(patterns), -1)
        )
        hp_carry, hn_carry = 0, 0
        for lane, eq in enumerate(lanes.T):
            eq = eq | vn[lane] | hn_carry
            d0 = ((eq & vp[lane]) + vp[lane]) ^ vp[lane] | eq
            hp = vn[lane] | ~(d0 | vp[lane])
            hn = d0 & vp[lane]
            hp_shifted = hp << 1 | hp_carry
            hn_shifted = hn << 1 | hn_carry
            vp[lane], vn[lane] = hn_shifted | ~(d0 | hp_shifted), d0 & hp_shifted
            hp_carry = hp >> _LANE_BITS - 1
            hn_carry = hn >> _LANE_BITS - 1
        distances = distances + (hp >> last_bit_index & 1) - (hn >> last_bit_index & 1)
        min_distances = np.minimum(min_distances, distances)
    return min_distances.astype(np.int64)


class PieceIndex:
    """An index over a block of benchmark items, split into pieces and sorted by piece hash."""

    def __init__(self, items: pa.Table, error_percent: int):
        self.item_ids = items["item_id"].combine_chunks()
        hashes, self._offsets = _hash_words(items["text"].combine_chunks())
        self._vocabulary = pc.unique(hashes)
        self._words = self._coded(hashes)
        self._lengths = np.diff(self._offsets)
        self._budgets = self._lengths * error_percent // 100

        piece_counts = np.minimum(self._budgets + 1, self._lengths)
        item_indices = sizes_to_run_ids(piece_counts)
        piece_indices = ranges(0, piece_counts)
        starts = self._piece_starts(item_indices, piece_indices)
        stops = self._piece_starts(item_indices, piece_indices + 1)
        widths = np.minimum(stops - starts, _LOOKUP_KEY_WORDS)
        keys = np.empty(len(item_indices), np.uint64)
        self._widths = np.unique(widths).tolist()
        for width in self._widths:
            keys[widths == width] = window_hashes(hashes, width)[
                (self._offsets[item_indices] + starts)[widths == width]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_indices[order]
        self._numbers = piece_indices[order]
        self._filter = np.zeros(_BITMAP_SIZE, bool)
        self._filter[_bitmap_indices(keys)] = True
        self._word_sets = _build_word_bitsets(
            hashes, sizes_to_run_ids(self._lengths), len(self._lengths)
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return the row index, item index and minimum edit distance of each match."""
        hashes, offsets = _hash_words(texts)
        words = self._coded(hashes)
        word_sets = _WordSets(hashes)
        min_distances: dict[tuple[int, int], int] = {}
        for hits in _pooled(self._hits(hashes, words), _HITS_AT_ONCE):
            rows, items, starts, stops = self._surroundings(word_sets, offsets, *hits)
            distances = self._distances(words, items, starts, stops)
            within_budget = np.column_stack([rows, items, distances])[
                distances <= self._budgets[items]
            ]
            for row, item, distance in within_budget.tolist():
                min_distances[row, item] = min(
                    distance, min_distances.get((row, item), distance)
                )
        return ((*pair, distance) for pair, distance in min_distances.items())

    def _coded(self, hashes: np.ndarray) -> np.ndarray:
        """Encode word hashes as vocabulary ids in the smallest dtype that fits, using 0 for out-of-vocabulary words."""
        vocab_indices = (
            pc.index_in(hashes, value_set=self._vocabulary).fill_null(-1).to_numpy()
        )
        return (vocab_indices + 1).astype(np.min_scalar_type(len(self._vocabulary)))

    def _piece_starts(self, items: np.ndarray, piece_indices: np.ndarray) -> np.ndarray:
        return piece_indices * self._lengths[items] // (self._budgets[items] + 1)

    def _hits(self, hashes: np.ndarray, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the item indices, piece indices and word positions of exact hits that pass the lookahead filter."""
        positions = [np.empty(0, np.int64)]
        keys = [words[:0]]
        for width in self._widths:
            windows = window_hashes(hashes, width)
            positions.append(
                np.flatnonzero(self._filter.take(_bitmap_indices(windows)))
            )
            keys.append(windows[positions[-1]])
        order = np.argsort(np.concatenate(positions), kind="stable")
        positions = np.concatenate(positions)[order]
        keys = np.concatenate(keys)[order]
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - key_starts

        for batch in row_slices(sizes_to_offsets(counts), _HITS_AT_ONCE):
            pieces = ranges(key_starts[batch], counts[batch])
            hits = np.stack(
                [
                    self._items[pieces],
                    self._numbers[pieces],
                    np.repeat(positions[batch], counts[batch]),
                ]
            )
            for n_pieces in _SCREENED_PIECES:
                hits = hits[:, self._may_go_on(words, n_pieces, *hits)]
            yield hits

    def _may_go_on(
        self,
        words: np.ndarray,
        n_pieces: int,
        items: np.ndarray,
        piece_indices: np.ndarray,
        places: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that rejects hits whose next pieces (up to ``n_pieces``) must average more than one error each.

        Within that budget, no word can shift by more than ``n_pieces`` positions, so any word not found within that
        range counts as an error.
        """
        n_following = np.minimum(n_pieces, self._budgets[items] - piece_indices)
        hit_start, lookahead_start, lookahead_stop = (
            self._piece_starts(items, piece_indices + offset)
            for offset in (0, 1, 1 + n_following)
        )
        width = n_pieces * _SCREENED_WORDS_A_PIECE
        steps = np.arange(width + 2 * n_pieces)[:, None]
        expected_words = self._words.take(
            self._offsets[items] + lookahead_start + steps[:width], mode="clip"
        )
        context_words = words.take(
            places + lookahead_start - hit_start - n_pieces + steps, mode="clip"
        )
        is_missing = steps[:width] < lookahead_stop - lookahead_start
        for shift in range(2 * n_pieces + 1):
            is_missing &= expected_words != context_words[shift : shift + width]
        return is_missing.sum(axis=0) <= n_following

    def _surroundings(
        self,
        word_sets: "_WordSets",
        offsets: np.ndarray,
        items: np.ndarray,
        piece_indices: np.ndarray,
        places: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the row, item, start and stop of each candidate span around the hits, merging overlapping spans."""
        rows = np.searchsorted(offsets, places, "right") - 1
        item_starts = places - self._piece_starts(items, piece_indices)
        starts = np.maximum(item_starts - self._budgets[items], offsets[rows])
        stops = np.minimum(
            item_starts + self._lengths[items] + self._budgets[items], offsets[rows + 1]
        )
        missing_counts = np.bitwise_count(
            self._word_sets[items] & ~word_sets.between(starts, stops)
        ).sum(axis=1)
        order = np.flatnonzero(missing_counts <= self._budgets[items])
        order = order[np.lexsort((item_starts[order], items[order], rows[order]))]
        rows = rows[order]
        items = items[order]
        starts = starts[order]
        stops = stops[order]
        is_new_span = (
            run_starts(rows) | run_starts(items) | (starts > np.roll(stops, 1))
        )
        return (
            rows[is_new_span],
            items[is_new_span],
            starts[is_new_span],
            stops[np.roll(is_new_span, -1)],
        )

    def _distances(
        self,
        words: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Compute edit distances, batching spans of similar length whose items need the same number of lanes."""
        distances = np.empty(len(items), np.int64)
        sizes = stops - starts
        lengths = self._lengths[items]
        for n_lanes, batch in _batch_by_size(-(-lengths // _LANE_BITS), sizes):
            if len(batch) < _FEWEST_TOGETHER * n_lanes:
                for i in batch.tolist():
                    pattern = self._words[
                        self._offsets[items[i]] : self._offsets[items[i] + 1]
                    ]
                    distances[i] = min_edit_distance(
                        pattern.tolist(), words[starts[i] : stops[i]].tolist()
                    )
                continue
            symbol_indices = self._offsets[items[batch], None] + np.arange(
                n_lanes * _LANE_BITS
            )
            span_starts, span_sizes = starts[batch], sizes[batch]
            columns = (
                words.take(span_starts + step, mode="clip") * (step < span_sizes)
                for step in range(span_sizes.max())
            )
            distances[batch] = least_distances(
                self._words.take(symbol_indices, mode="clip"), lengths[batch], columns
            )
        return distances


class _WordSets:
    """A sparse table that gives the word bitset of any span as the union of two overlapping power-of-two ranges."""

    def __init__(self, hashes: np.ndarray):
        self._runs = [
            _build_word_bitsets(
                hashes,
                np.arange(len(hashes)) // _WORDS_PER_SET,
                len(hashes) // _WORDS_PER_SET + 1,
            )
        ]

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        set_starts = starts // _WORDS_PER_SET
        set_stops = -(-stops // _WORDS_PER_SET)
        levels = np.frexp(set_stops - set_starts)[1] - 1
        result = np.empty((len(starts), _SET_LANES), np.uint64)
        for level in range(levels.max(initial=0) + 1):
            if level == len(self._runs):
                self._runs.append(
                    self._runs[-1][: -(1 << level - 1)]
                    | self._runs[-1][1 << level - 1 :]
                )
            level_mask = levels == level
            bitsets = self._runs[level]
            result[level_mask] = (
                bitsets[set_starts[level_mask]]
                | bitsets[set_stops[level_mask] - (1 << level)]
            )
        return result


def _pooled(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``size`` columns. The last batch may be smaller."""
    buffer, num_columns = [], 0
    for array in arrays:
        buffer.append(array)
        num_columns += array.shape[1]
        if num_columns >= size:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if num_columns:
        yield np.hstack(buffer)


def _batch_by_size(
    lane_counts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows into bounded batches with the same lane count and sizes that differ by less than a factor of two."""
    order = np.lexsort((sizes, lane_counts))
    starts = np.flatnonzero(
        run_starts(lane_counts[order]) | run_starts(np.frexp(sizes[order])[1])
    )
    for rows in np.split(order, starts)[1:]:
        n_lanes = int(lane_counts[rows[0]])
        yield from (
            (n_lanes, batch)
            for batch in np.array_split(
                rows, math.ceil(len(rows) * n_lanes / _LANES_AT_ONCE)
            )
        )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct benchmark items into one or more blocks.

    No block exceeds ``block_bytes`` by more than the size of its longest item.
    """
    items = stored(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct(),
        "items",
    )
    item_bytes = octet_length("text") + 16
    num_blocks = max(
        math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes), 1
    )
    while True:
        block_expr = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_expr).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if block_sizes.filter(col("load") > block_bytes).isEmpty():
            return (
                items.filter(block_expr == block_id).toArrow()
                for block_id in range(num_blocks)
            )
        num_blocks += num_blocks // 4 + 1


def _find_benchmark_matches(index: Broadcast, texts: pa.Array) -> tuple:
    rows, items, distances = (
        np.array(sorted(index.value.matches(texts)), np.int64).reshape(-1, 3).T
    )
    matches = pa.StructArray.from_arrays(
        [index.value.item_ids.take(items), distances], ["item_id", "distance"]
    )
    return (
        pa.LargeListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), matches
        ),
    )


def _has_shared_ngram(width: int, texts: pa.Array, others: pa.Array) -> tuple:
    hashed_inputs = [_hash_words(array) for array in (texts, others)]
    has_overlap = np.zeros(len(texts), bool)
    for row in np.flatnonzero(np.diff(hashed_inputs[0][1])).tolist():
        ngram_hashes = (
            window_hashes(hashes[offsets[row] : offsets[row + 1]], width)
            for hashes, offsets in hashed_inputs
        )
        has_overlap[row] = np.isin(*ngram_hashes).any()
    return (has_overlap,)


def _bitmap_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_BITMAP_SIZE - 1)


def _build_word_bitsets(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build ``num_sets`` bitsets, setting one bit per word hash in the bitset given by ``set_ids``."""
    bitsets = np.zeros(num_sets * _SET_LANES, np.uint64)
    bit_indices = hashes.view(np.int64) & (64 * _SET_LANES - 1)
    np.bitwise_or.at(
        bitsets,
        set_ids * _SET_LANES + (bit_indices >> 6),
        np.uint64(1) << (hashes & np.uint64(63)),
    )
    return bitsets.reshape(num_sets, _SET_LANES)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all normalized words, and each text's offset into them."""
    tokens = Words.of(texts, _SEPARATORS)
    hashed = _get_normalization_cache().lookup(tokens.distinct).take(tokens.codes)
    return hashed.flatten().to_numpy(), hashed.offsets.to_numpy()[
        tokens.offsets
    ].astype(np.int64)


@lru_cache(maxsize=1)
def _get_normalization_cache() -> ArrowCache:
    def normalize_and_hash(token: str) -> list[int]:
        words = (
            [token.lower()]
            if token.isascii()
            else _WORD_PATTERN.findall(unicodedata.normalize("NFKC", token).casefold())
        )
        return [xxhash.xxh3_64_intdigest(word.encode()) for word in words]

    value_type = pa.list_(pa.uint64())
    return ArrowCache(
        lambda tokens: pa.array(
            map(normalize_and_hash, tokens.to_numpy(zero_copy_only=False)), value_type
        ),
        value_type,
    )

"""Deduplicate passages across documents using fixed-block anchors, keeping the earliest document's copy.

Based on Bentley and McIlroy, "Data Compression Using Long Common Strings" (DCC 1999). Any span of ``2b - 1`` words
fully contains one of its document's non-overlapping ``b``-word blocks, which gives this algorithm:

1. Index those blocks and probe the index with every rolling window of ``b`` words (see ``anchors``).
2. Extend each hit in both directions, word by word, against the earliest occurrence of its block.
3. Where an extension stops early, a later occurrence of the block may give a longer match. Comparing a hit with
   every occurrence would pair all documents that share a passage, so group the unresolved extensions by hash instead.
4. Merge the overlapping extensions of consecutive anchors into maximal duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.llm.anchors import find_block_hits, rolling_hashes
from cohortloom.llm.arrays import (
    WHITESPACE,
    Words,
    byte_class,
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    run_starts,
    run_sums,
)
from cohortloom.llm.tasks import (
    dropping_shuffle_files,
    doc_id_sort_key,
    map_batches,
    unique_column_name,
    text_slices,
    sanitize_text,
    with_text_columns,
)
from cohortloom.operators.joins import join_details
from cohortloom.workspace import IterationCheckpoints

_DOCUMENT_KEYS = ["doc_order", "text_key"]
_HALF_COLUMNS = ["head", "tail"]
_EXTENSION_SCHEMA = "doc_order long, text_key long, start int, stop int, outcome int, head long, tail long"
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, stop: long>>, kept string"

# Extension outcomes: confirmed duplicate, unresolved candidate, or only a potential source of other duplicates.
_REPEAT, _OPEN, _SOURCE = range(3)


def remove_shared_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``, the
    removed ``spans`` (``start`` and ``stop`` word offsets; never overlapping or adjacent) and the remaining text
    ``kept``, in which each word retains its trailing whitespace. Windows are evaluated on the original text and never
    cross document boundaries. In step 3, windows are compared by a 64-bit hash of each half.

    Null text is treated as empty, text shorter than the window is unchanged, and long text is never truncated. Rows
    with the same id are never deduplicated against each other, even if identical, and repeats within a single text
    are ignored. Null ids sort last. Existing columns with the four output names are overwritten. Empty input returns
    an empty DataFrame.
    """
    require_columns(docs, ["doc_id", "text"], "the corpus")
    if window < 1:
        raise InputError("the window needs at least one word")
    block = (window + 1) // 2
    text_key = xxhash64(sanitize_text())
    checkpoints = IterationCheckpoints("passages")
    texts = docs.select(doc_id_sort_key(), text_key, sanitize_text()).toDF(
        *_DOCUMENT_KEYS, "text"
    )
    texts = texts.withColumns(
        {"n_bytes": octet_length("text"), "node": monotonically_increasing_id()}
    )
    with dropping_shuffle_files(docs.sparkSession):
        hits = checkpoints.advance(
            find_block_hits(checkpoints.advance(texts), block, window)
        )
        repeats = checkpoints.advance(
            _collect_repeated_spans(
                checkpoints.advance(_extensions(hits, block, window))
            )
        )

    order_col, key_col, runs_col = temp_cols = [
        unique_column_name(docs, name) for name in (*_DOCUMENT_KEYS, "runs")
    ]
    joined = docs.join(
        repeats.toDF(*temp_cols),
        (doc_id_sort_key() == col(order_col)) & (text_key == col(key_col)),
        "left",
    )
    return with_text_columns(joined, _remove_spans, _RESULT_SCHEMA, col(runs_col)).drop(
        *temp_cols
    )


def _extensions(hits: DataFrame, block: int, window: int) -> DataFrame:
    """Extend each hit against the earliest block with the same anchor, found using partial aggregation."""
    occurrence = struct("doc_order", "lead", "text")
    earliest = (
        hits.filter("is_block").groupBy("anchor").agg(F.min(occurrence).alias("source"))
    )
    paired = join_details(hits, earliest, ["anchor"]).withColumn(
        "source", coalesce("source", occurrence)
    )
    return map_batches(paired, partial(_extend_hits, block, window), _EXTENSION_SCHEMA)


def _extend_hits(
    block: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for hits in text_slices(batches):
        n_hits, (source_order, source_lead, source_text) = (
            len(hits),
            hits["source"].flatten(),
        )
        words = Words.of(pa.concat_arrays([hits["text"], source_text]))
        anchor_offsets, base_offsets = (
            np.concatenate([hits["lead"], source_lead]),
            hits["start"].to_numpy(),
        )

        # Build a matrix of word codes for hits and sources, with their anchors aligned in the same columns.
        aligned = np.full((2 * n_hits, block - 1 + window), -1, np.int32)
        aligned[
            sizes_to_run_ids(words.counts),
            ranges(block - 1 - anchor_offsets, words.counts),
        ] = words.codes
        is_later = source_order.to_numpy() < hits["doc_order"].to_numpy()
        is_match = (
            (aligned[:n_hits] == aligned[n_hits:])
            & (aligned[:n_hits] >= 0)
            & is_later[:, None]
        )
        starts = anchor_offsets[:n_hits] - np.logical_and.accumulate(
            is_match[:, : block - 1][:, ::-1], axis=1
        ).sum(axis=1)
        stops = anchor_offsets[:n_hits] + np.logical_and.accumulate(
            is_match[:, block - 1 :], axis=1
        ).sum(axis=1)

        rows = np.flatnonzero(stops - starts >= window)
        bounds = (base_offsets[rows] + bound[rows] for bound in (starts, stops))
        null_hashes = pa.nulls(len(rows), pa.int64())
        yield *hits.select(_DOCUMENT_KEYS).take(rows), *bounds, np.full(
            len(rows), _REPEAT
        ), null_hashes, null_hashes

        n_windows = np.maximum(words.counts[:n_hits] - window + 1, 0)
        rows, positions = sizes_to_run_ids(n_windows), ranges(0, n_windows)
        is_unresolved = (positions < starts[rows]) | (positions + window > stops[rows])
        rows, positions, hashes = (
            rows[is_unresolved],
            positions[is_unresolved],
            rolling_hashes(words, block),
        )
        bounds = (base_offsets[rows] + positions + size for size in (0, window))
        outcomes = np.where(
            hits["is_hit"].to_numpy(zero_copy_only=False)[rows], _OPEN, _SOURCE
        )
        half_hashes = (
            hashes[words.offsets[rows] + positions + shift]
            for shift in (0, window - block)
        )
        yield *hits.select(_DOCUMENT_KEYS).take(rows), *bounds, outcomes, *half_hashes


def _collect_repeated_spans(extensions: DataFrame) -> DataFrame:
    """Collect each document's duplicate word spans into a sorted ``runs`` array. Spans may overlap."""
    outcome = col("outcome")
    doc_order = col("doc_order")
    windows = extensions.filter(outcome != _REPEAT).groupBy(*_HALF_COLUMNS)
    shared = windows.agg(
        F.min(doc_order).alias("first"), F.max(doc_order).alias("last")
    ).filter("first < last")
    confirmed = join_details(
        extensions.filter(outcome == _OPEN), shared, _HALF_COLUMNS, "inner"
    ).filter(doc_order > col("first"))
    repeats = extensions.filter(outcome == _REPEAT).union(
        confirmed.select(*extensions.columns)
    )
    return repeats.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("runs")
    )


def _remove_spans(texts: pa.Array, runs: pa.ListArray) -> tuple:
    data, offsets = to_flat_bytes(texts)
    is_word_byte = ~byte_class(WHITESPACE).take(data)
    follows_word = np.append(False, is_word_byte)
    follows_word[offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~follows_word[:-1])
    word_offsets = np.searchsorted(word_starts, offsets)

    rows = pc.list_parent_indices(runs).to_numpy()
    starts, stops = (
        bound.to_numpy() + word_offsets[rows] for bound in runs.flatten().flatten()
    )
    stops = np.maximum.accumulate(stops)
    is_new_span = run_starts(rows)
    is_new_span[1:] |= starts[1:] > stops[:-1]
    rows, starts, stops = (
        rows[is_new_span],
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
    )
    span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets[rows], stops - word_offsets[rows]], ["start", "stop"]
    )

    byte_starts = word_starts[starts]
    byte_stops = np.minimum(np.append(word_starts, len(data))[stops], offsets[rows + 1])
    segment_sizes = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)]
    return (
        np.diff(word_offsets),
        run_sums(stops - starts, span_offsets),
        pa.LargeListArray.from_arrays(span_offsets, spans),
        from_flat_bytes(
            kept_bytes,
            sizes_to_offsets(
                np.diff(offsets) - run_sums(byte_stops - byte_starts, span_offsets)
            ),
            pa.string(),
        ),
    )

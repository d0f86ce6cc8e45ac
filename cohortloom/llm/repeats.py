"""Corpus-wide exact substring deduplication using suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022), except that the first
occurrence is kept. A single suffix array over the whole corpus would have to be built on one machine, so the corpus
is first partitioned into shards such that duplicates always land in the same shard:

1. Split texts into overlapping segments so that equal windows have equal keys. A segment whose key occurs only once
   cannot contain a duplicate and is filtered out. This step shuffles only keys and positions.
2. Deduplicate identical segments with a partial aggregation, keeping the earliest, so the cost of a passage does not
   depend on how many documents contain it. Shard the remaining segments by key, skipping those whose key is now
   unique and whose windows have nothing left to be compared with.
3. Sort each shard's suffixes with external induced sorting. Suffixes with a common prefix of at least the window
   length end up adjacent, and the earliest in each such group is a first occurrence.
4. Treat all other windows in the segments from step 1 as duplicates and remove them from their documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    first,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.functions.logic import all_of
from cohortloom.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    ranges,
    run_starts,
    run_sums,
)
from cohortloom.llm.segments import MIN_GRAM_SIZE, Segments, find_segments
from cohortloom.llm.spill import PriorityQueue, SpillBuffer, Text
from cohortloom.llm.suffix_sort import MAX_DEPTH, SEPARATOR, sorted_suffixes
from cohortloom.llm.suspects import find_candidate_segments
from cohortloom.llm.task_files import TaskFolder
from cohortloom.llm.tasks import (
    group_batches_by,
    doc_id_sort_key,
    map_batches,
    unique_column_name,
    stored,
    get_shuffle_partitions,
    text_slices,
    sanitize_text,
    with_text_columns,
)
from cohortloom.operators.frames import stack
from cohortloom.workspace import new_scratch_path

# Texts are identified by a 128-bit hash, which also breaks ties between different texts with the same id.
_TEXT_KEYS = ["hash", "rehash"]
_DOCUMENT_KEYS = ["doc_order", *_TEXT_KEYS]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_POSITION_SCHEMA = "doc_order long, hash long, rehash long, start int"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, key long, recurring boolean, text binary"
_SEGMENT_DTYPE = np.dtype([(name, np.int64) for name in (*_POSITION_KEYS, "size")])
_SEGMENTS_PER_BATCH = 4096
_SMALL_LOAD_BYTES = 64 << 10
_SINGLETON_SHARD = -1


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller id or earlier in the same text.

    Adds ``n_bytes``, the removed ``spans`` (``start`` and ``stop`` byte offsets, never overlapping or adjacent) and
    the binary column ``kept``. With ``whole_characters``, spans are expanded to character boundaries so that ``kept``
    is valid UTF-8. Windows are matched against the original input and never cross document boundaries.

    Each shard holds about ``shard_bytes`` of text. A task keeps at most ``memory_bytes`` of sort queues in memory and
    spills the rest to the shared folder, so shards can be much larger than memory. Neither setting affects the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Exact duplicate rows count as one
    document and are not deduplicated against each other. Different texts with the same id are ordered by hash, and
    null ids sort last. The three output columns overwrite input columns of the same name. Empty input gives empty
    output.
    """
    require_columns(docs, ["doc_id", "text"], "the corpus")
    if not MIN_GRAM_SIZE <= window <= MAX_DEPTH:
        raise InputError(
            f"the window must have from {MIN_GRAM_SIZE} to {MAX_DEPTH} bytes"
        )
    text_hashes = xxhash64(sanitize_text()).alias("hash"), xxhash64(
        lit(1), sanitize_text()
    ).alias("rehash")
    texts = docs.select(
        doc_id_sort_key().alias("doc_order"),
        *text_hashes,
        sanitize_text().alias("text"),
    )

    candidates = stored(
        find_candidate_segments(texts.drop("doc_order"), window), "suspects"
    )
    distinct_texts = texts.groupBy(*_TEXT_KEYS).agg(
        F.min("doc_order").alias("doc_order"), first("text").alias("text")
    )
    segments = map_batches(
        distinct_texts.join(candidates, _TEXT_KEYS),
        partial(_extract_segments, window),
        _SEGMENT_SCHEMA,
    )
    shards = _assign_shards(
        stored(_deduplicate_segments(segments), "segments"), window, shard_bytes
    )
    folder = TaskFolder.at(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "queues")
    )
    first_runs = map_batches(
        shards,
        partial(_sort_shards, window, folder, memory_bytes),
        f"{_POSITION_SCHEMA}, stop int",
    )

    # Only the earliest document with a given text can contain first occurrences. These lie within the text's candidate
    # segments, so merging both sets of boundaries gives alternating runs of duplicate and non-duplicate windows.
    first_runs = first_runs.groupBy(*_TEXT_KEYS).agg(
        F.min("doc_order"), concat(collect_list("start"), collect_list("stop"))
    )
    candidate_edges = candidates.select(
        *_TEXT_KEYS, concat("segments.start", "segments.stop")
    )
    temp_names = [
        unique_column_name(docs, name)
        for name in (*_TEXT_KEYS, "suspect_ends", "earliest", "first_ends")
    ]
    edges_by_text = stored(
        candidate_edges.join(first_runs, _TEXT_KEYS, "left").toDF(*temp_names),
        "repeats",
    )
    *join_keys, candidate_edges, earliest_doc, first_edges = map(col, temp_names)
    joined = docs.join(
        edges_by_text,
        all_of(left == right for left, right in zip(text_hashes, join_keys)),
        "left",
    )
    edges = sort_array(
        when(
            doc_id_sort_key() == earliest_doc, concat(candidate_edges, first_edges)
        ).otherwise(candidate_edges)
    )
    schema = "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return with_text_columns(
        joined, partial(_remove_spans, window, whole_characters), schema, edges
    ).drop(*temp_names)


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            pc.list_parent_indices(batch["segments"]),
            *batch["segments"].flatten().flatten(),
        )
        segments = Segments(
            *(column.to_numpy(zero_copy_only=False) for column in columns)
        )
        yield from _segment_rows(batch, segments, segments.starts, window)


def _resplit_segments(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in text_slices(batches):
        segments = find_segments(batch["text"], window, gram)
        yield from _segment_rows(
            batch,
            segments,
            batch["start"].to_numpy()[segments.rows] + segments.starts,
            window,
        )


def _segment_rows(
    batch: pa.RecordBatch, segments: Segments, doc_offsets: np.ndarray, window: int
) -> Iterator[tuple]:
    """Copy each segment's bytes from the batch's texts. ``doc_offsets`` gives its start offset in its document."""
    data, offsets = to_flat_bytes(batch["text"])
    for chunk_start in range(0, len(doc_offsets), _SEGMENTS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SEGMENTS_PER_BATCH)
        rows, starts, stops, keys, recurring = (column[chunk] for column in segments)
        sizes = stops - starts + window - 1
        segment_texts = from_flat_bytes(
            data.take(ranges(offsets[rows] + starts, sizes)), sizes_to_offsets(sizes)
        )
        yield *batch.select(_DOCUMENT_KEYS).take(rows), doc_offsets[
            chunk
        ], keys, recurring, segment_texts


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    dedup_keys = "key", "recurring", "text"
    return (
        segments.groupBy(*dedup_keys)
        .agg(F.min(struct(*_POSITION_KEYS)).alias("first"))
        .select("first.*", *dedup_keys)
    )


def _assign_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Assign each segment a ``shard`` by key, and sort each shard's segments in corpus order.

    A short line that appears in many different contexts creates a hot key with too many segments for one shard or
    task. These segments are re-split with a longer n-gram, and finally with the full window, which leaves only one
    segment per key.
    """
    unskewed_parts = []
    total_bytes = 0
    n_partitions = get_shuffle_partitions(segments)
    for gram in (max(window - 15, MIN_GRAM_SIZE), window, None):
        key_stats = segments.groupBy("key").agg(
            F.sum(length("text")).alias("load"), count("*").alias("segments")
        )
        shared_keys = stored(key_stats.filter("segments > 1"), "keys")
        shared_bytes, max_key_bytes = (
            shared_keys.agg(F.sum("load"), F.max("load")).fillna(0).first()
        )
        total_bytes += shared_bytes
        skew_threshold = min(
            shard_bytes, max(2 * total_bytes // n_partitions, _SMALL_LOAD_BYTES)
        )
        if max_key_bytes <= skew_threshold or gram is None:
            break
        hot_keys = stored(shared_keys.filter(col("load") > skew_threshold), "keys")
        resplit = partial(_resplit_segments, window, gram)
        unskewed_parts.append(segments.join(hot_keys, "key", "anti"))
        segments = map_batches(
            segments.join(hot_keys, "key", "semi"), resplit, _SEGMENT_SCHEMA
        )
        segments = stored(_deduplicate_segments(segments), "segments")

    n_shards = (
        max(math.ceil(total_bytes / shard_bytes / n_partitions), 1) * n_partitions
    )
    shard_id = pmod(xxhash64("key"), lit(n_shards)).cast("int")
    sharded = (
        stack([segments, *unskewed_parts])
        .withColumn("shard", shard_id)
        .repartitionById(n_partitions, "shard")
    )
    may_repeat = col("recurring") | (
        count("*").over(Window.partitionBy("shard", "key")) > 1
    )
    sharded = sharded.select(
        when(may_repeat, col("shard")).otherwise(_SINGLETON_SHARD).alias("shard"),
        *_POSITION_KEYS,
        "text",
    )
    return sharded.sortWithinPartitions("shard", *_POSITION_KEYS)


def _sort_shards(
    window: int, folder: TaskFolder, memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for shard_id, shard in group_batches_by(batches, "shard"):
        if shard_id == _SINGLETON_SHARD:
            for batch in shard:
                n_windows = np.diff(to_flat_bytes(batch["text"])[1]) - window + 1
                yield *batch.select(_POSITION_KEYS), batch[
                    "start"
                ].to_numpy() + n_windows
        else:
            yield from _first_occurrences(shard, window, SpillBuffer(folder, memory))


def _first_occurrences(
    shard: Iterator[pa.RecordBatch], window: int, spill: SpillBuffer
) -> Iterator[tuple]:
    """Yield the document keys, start and stop of each run of window starts with no earlier match in the shard."""
    text = Text(spill, np.uint8)
    segment_queue = PriorityQueue(spill, _SEGMENT_DTYPE)
    batch_starts = []
    for batch_index, batch in enumerate(shard):
        data, offsets = to_flat_bytes(batch["text"])
        columns = [
            *(batch[name].to_numpy() for name in _POSITION_KEYS),
            np.diff(offsets),
        ]
        segment_queue.append(batch_index, np.rec.fromarrays(columns, _SEGMENT_DTYPE))
        batch_starts.append(len(text))
        text.append(np.insert(data, offsets[1:], SEPARATOR))

    duplicate_queue = PriorityQueue(spill, np.dtype(np.int64))
    for positions in _later_occurrences(text, window):
        duplicate_queue.push(
            np.searchsorted(batch_starts, positions, "right") - 1, positions
        )

    for batch_index, batch_start in enumerate(batch_starts):
        segments = segment_queue.pop_all(batch_index)
        offsets = sizes_to_offsets(segments["size"] + 1)
        is_first = np.zeros(offsets[-1], bool)
        is_first[ranges(offsets[:-1], segments["size"] - window + 1)] = True
        is_first[duplicate_queue.pop_all(batch_index) - batch_start] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = segments["start"][rows] - offsets[rows]
        yield *(
            segments[name][rows] for name in _DOCUMENT_KEYS
        ), starts + shift, stops + shift


def _later_occurrences(text: Text, window: int) -> Iterator[np.ndarray]:
    """For each group of suffixes with a common ``window``-byte prefix, yield all start offsets except the earliest."""
    earliest = np.array([len(text) - 1])
    for starts, lcp in sorted_suffixes(text, window):
        starts = np.append(earliest[-1], starts)
        group_starts = np.flatnonzero(np.append(True, lcp < window))
        earliest = np.minimum.reduceat(starts, group_starts)
        yield starts[
            starts != np.repeat(earliest, np.diff(group_starts, append=len(starts)))
        ]


def _remove_spans(
    window: int, whole_characters: bool, texts: pa.Array, edges: pa.ListArray
) -> tuple:
    """Remove duplicate spans from each text, returning the ``n_bytes``, ``spans`` and ``kept`` columns.

    ``edges`` holds the alternating start and stop offsets of each text's runs of duplicate window starts.
    """
    data, offsets = to_flat_bytes(texts)
    rows = pc.list_parent_indices(edges).to_numpy()[::2]
    starts, stops = edges.flatten().to_numpy().reshape(-1, 2).T + offsets[rows]
    rows, starts, stops = (
        values[starts < stops] for values in (rows, starts, stops + window - 1)
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        while is_continuation_byte[starts].any() or is_continuation_byte[stops].any():
            starts, stops = (
                starts - is_continuation_byte[starts],
                stops + is_continuation_byte[stops],
            )
    is_span_start = run_starts(rows)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    rows, starts, stops = (
        rows[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )

    span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
    )
    sizes = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    output_data = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    output_offsets = sizes_to_offsets(
        np.diff(offsets) - run_sums(stops - starts, span_offsets)
    )
    return (
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        from_flat_bytes(output_data, output_offsets),
    )

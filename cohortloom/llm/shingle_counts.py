"""Rank shingles by document frequency without broadcasting a lookup table or exploding to one row per shingle.

Texts are processed in blocks of consecutive node ids. Each block sends its distinct shingles and their local counts as
packed requests to the buckets that aggregate them, so a frequent shingle costs one entry per block. Each bucket
responds with the ranks of the non-unique shingles. Responses are joined back to their block by sorting them directly
before its first text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from cohortloom.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    run_starts,
    run_sums,
)
from cohortloom.llm.prefixes import RANK_BITS, frequency_ranks, shingle_sets
from cohortloom.llm.spill import SpillBuffer
from cohortloom.llm.task_files import TaskFolder
from cohortloom.llm.tasks import (
    compute_num_buckets,
    repartition_by_bucket,
    group_batches_by,
    map_batches,
    split_batch,
    get_shuffle_partitions,
    text_slices,
)
from cohortloom.operators.frames import stack, add_constant_columns
from cohortloom.workspace import new_scratch_path

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
MEMORY_BYTES = 32 << 20

# Node ids come from ``monotonically_increasing_id``, which stores the partition id above this many low bits.
_ROW_BITS = 33
_KEY_BITS = 32
_BITMAP_SIZE = 1 << 22
_REQUEST_SCHEMA = pa.schema({"node": pa.int64(), "keys": pa.binary()})

ShingleSetMapper = Callable[[pa.Array, np.ndarray, np.ndarray], tuple]


def map_ranked_sets(
    texts: DataFrame, width: int, describe: ShingleSetMapper, schema: str
) -> DataFrame:
    """Apply ``describe`` to each batch's node ids and ``shingle_sets``, ranked by global document frequency.

    ``texts`` must be a materialized table with ``node``, ``text`` and ``n_bytes`` columns.
    """
    buckets = compute_num_buckets(texts, col("n_bytes"), BUCKET_BYTES)
    texts = texts.select("node", "text")
    requests = map_batches(
        texts,
        partial(_emit_rank_requests, width, buckets),
        "bucket int, node long, keys binary, counts binary",
    )
    folder = TaskFolder.at(
        texts.sparkSession, new_scratch_path(texts.sparkSession, "questions")
    )
    responses = map_batches(
        repartition_by_bucket(requests),
        partial(_serve_rank_requests, folder, MEMORY_BYTES),
        "node long, ranks binary",
    )
    combined = stack(
        [
            add_constant_columns(responses, is_text=False, text=""),
            add_constant_columns(texts, is_text=True),
        ]
    )
    combined = combined.repartitionById(
        get_shuffle_partitions(texts), shiftright("node", _ROW_BITS).cast("int")
    )
    ordered = combined.sortWithinPartitions("node", "is_text")
    return map_batches(
        ordered, partial(_apply_rank_responses, width, buckets, describe), schema
    )


def _counter_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each hash's bucket into the high bits and its key into the low bits.

    Key collisions within a bucket are rare and only overestimate the frequency of the colliding shingles.
    """
    hashes = hashes.view(np.int64)
    return (hashes >> _KEY_BITS) % buckets << _KEY_BITS | hashes & (
        (1 << _KEY_BITS) - 1
    )


def _emit_rank_requests(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    slices = text_slices(batches, BLOCK_BYTES)
    for block in (
        run
        for rows in slices
        for run in split_batch(rows, rows["node"].to_numpy() - np.arange(len(rows)))
    ):
        hashes = np.concatenate(
            [shingle_sets(rows["text"], width)[0] for rows in text_slices([block])]
        )
        keys, counts = np.unique(_counter_keys(hashes, buckets), return_counts=True)
        bucket_starts = np.flatnonzero(run_starts(keys >> _KEY_BITS))
        packed = (
            from_flat_bytes(
                values.astype(np.uint32), 4 * np.append(bucket_starts, len(values))
            )
            for values in (keys, counts)
        )
        yield keys[bucket_starts] >> _KEY_BITS, pa.repeat(
            block["node"][0], len(bucket_starts)
        ), *packed


def _serve_rank_requests(
    folder: TaskFolder, memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Aggregate each bucket's counts, then respond to its requests with ranks.

    Only the bucket's distinct keys must fit in memory; pending requests can spill to disk.
    """
    for bucket, bucket_batches in group_batches_by(batches, "bucket"):
        spill = SpillBuffer(folder, memory)
        pending_chunks = []
        partial_counts = []
        unmerged_bytes = 0
        for requests in bucket_batches:
            partial_counts.append(
                [
                    to_flat_bytes(requests[name])[0].view(np.uint32)
                    for name in ("keys", "counts")
                ]
            )
            pending_chunks.append(
                spill.keep(
                    memoryview(
                        requests.select(_REQUEST_SCHEMA.names)
                        .cast(_REQUEST_SCHEMA)
                        .serialize()
                    )
                )
            )
            if (unmerged_bytes := unmerged_bytes + requests.nbytes) > memory:
                partial_counts = [_totals(partial_counts)]
                unmerged_bytes = 0
        keys, totals = _totals(partial_counts)
        packed_ranks = keys[totals > 1] << RANK_BITS | frequency_ranks(
            totals[totals > 1]
        )
        lookup_ranks = _build_rank_lookup(packed_ranks, buckets=1)

        for chunk in pending_chunks:
            requests = pa.ipc.read_record_batch(
                pa.py_buffer(chunk.read(0, chunk.size)), _REQUEST_SCHEMA
            )
            keys, offsets = to_flat_bytes(requests["keys"])
            keys = keys.view(np.uint32).astype(np.int64)
            ranks = lookup_ranks(keys)
            is_shared = ranks > 0
            responses = (bucket << _KEY_BITS | keys[is_shared]) << RANK_BITS | ranks[
                is_shared
            ]
            yield requests["node"], from_flat_bytes(
                responses,
                responses.itemsize
                * sizes_to_offsets(run_sums(is_shared, offsets // 4)),
            )


def _totals(
    partial_counts: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(keys, counts)`` pairs into the sorted distinct keys and the total count for each."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    indexed_keys = np.sort(
        keys.astype(np.uint64) << _KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    keys = (indexed_keys >> _KEY_BITS).view(np.int64)
    group_starts = np.flatnonzero(run_starts(keys))
    return keys[group_starts], np.add.reduceat(
        counts[indexed_keys.astype(np.uint32)], group_starts, dtype=np.int64
    )


def _apply_rank_responses(
    width: int,
    buckets: int,
    describe: ShingleSetMapper,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    lookup_ranks = _build_rank_lookup(np.empty(0, np.int64), buckets)
    for is_text, group in group_batches_by(batches, "is_text"):
        if is_text:
            for batch in text_slices(group):
                yield describe(
                    batch["node"], *shingle_sets(batch["text"], width, lookup_ranks)
                )
        else:
            responses = np.concatenate(
                [to_flat_bytes(batch["ranks"])[0] for batch in group]
            )
            lookup_ranks = _build_rank_lookup(responses.view(np.int64), buckets)


def _build_rank_lookup(
    answers: np.ndarray, buckets: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps hashes to ranks. A bitmap filter skips the binary search for most unique shingles."""
    answers, bitmap = np.sort(answers), np.zeros(_BITMAP_SIZE, bool)
    bitmap[answers >> RANK_BITS & (_BITMAP_SIZE - 1)] = True

    def lookup_ranks(hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            bitmap.take(hashes.view(np.int64) & (_BITMAP_SIZE - 1))
        )
        search_keys = _counter_keys(hashes[candidates], buckets) << RANK_BITS
        ranks = np.zeros(len(hashes), np.uint8)
        diff_bits = (
            answers.take(np.searchsorted(answers, search_keys), mode="clip")
            ^ search_keys
        )
        ranks[candidates] = np.where(diff_bits >> RANK_BITS == 0, diff_bits, 0)
        return ranks

    return lookup_ranks

"""Find candidate segments for duplicate substrings: those whose key occurs more than once.

There is roughly one segment per 30 bytes, too many to store one per row. They are shuffled as packed records, first
by segment key and then, for candidates only, by text hash. To prevent bucket skew, identical texts are deduplicated
and hot keys are salted before the shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cohortloom.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    mix_hash64,
    sizes_to_offsets,
    run_starts,
)
from cohortloom.llm.segments import MIN_GRAM_SIZE, find_segments
from cohortloom.llm.tasks import (
    compute_num_buckets,
    repartition_by_bucket,
    group_batches_by,
    map_batches,
    text_slices,
)

BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 24 << 20

_SEGMENT_FIELDS = {
    "start": np.int32,
    "stop": np.int32,
    "key": np.int64,
    "recurring": np.bool_,
}
_RECORD_DTYPE = np.dtype(
    [
        ("hash", np.int64),
        ("rehash", np.int64),
        *_SEGMENT_FIELDS.items(),
        ("certain", np.bool_),
    ]
)
_SCHEMA = "hash long, rehash long, segments array<struct<start: int, stop: int, key: long, recurring: boolean>>"

_KeyedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_candidate_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the candidate ``segments`` of each distinct ``text`` that has any, keyed by its ``hash`` and ``rehash``."""
    n_buckets = compute_num_buckets(texts_df, octet_length("text"), BUCKET_BYTES)

    def map_and_shuffle(
        df: DataFrame, mapper: Callable[[Iterator[pa.RecordBatch]], _KeyedBatches]
    ) -> DataFrame:
        return repartition_by_bucket(
            map_batches(
                df,
                lambda batches: _pack_by_bucket(mapper(batches), n_buckets),
                "bucket int, records binary",
            )
        )

    return map_batches(
        map_and_shuffle(
            map_and_shuffle(texts_df, partial(_emit_segment_records, window)),
            _filter_candidates,
        ),
        _group_by_text,
        _SCHEMA,
    )


class _DuplicateKeyTracker:
    """Tracks keys a task has emitted twice. Further records with them are known candidates and can go to any bucket."""

    def __init__(self) -> None:
        self._sent_twice = np.empty(0, np.int64)

    def spare(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys, sent_twice = keys[order], self._sent_twice
        is_known = (
            sent_twice.take(np.searchsorted(sent_twice, keys), mode="clip") == keys
            if len(sent_twice)
            else np.zeros(len(keys), bool)
        )
        new_duplicates = np.unique(keys[1:][(keys[1:] == keys[:-1]) & ~is_known[1:]])
        self._sent_twice = np.insert(
            sent_twice, np.searchsorted(sent_twice, new_duplicates), new_duplicates
        )
        is_known[2:] |= keys[2:] == keys[:-2]
        can_salt = np.empty(len(keys), bool)
        can_salt[order] = is_known
        return can_salt


def _emit_segment_records(
    window: int, batches: Iterator[pa.RecordBatch]
) -> _KeyedBatches:
    tracker = _DuplicateKeyTracker()
    for block in text_slices(batches, BLOCK_BYTES):
        hashes = np.column_stack([block["hash"], block["rehash"]])
        hashes, first_indices, counts = np.unique(
            hashes, axis=0, return_index=True, return_counts=True
        )
        segments = find_segments(
            block["text"].take(first_indices),
            window,
            max(window * 2 // 5, MIN_GRAM_SIZE),
        )
        hashes = hashes[segments.rows].T
        can_salt = tracker.spare(segments.keys)
        is_known_candidate = can_salt | segments.recurring | (counts > 1)[segments.rows]
        records = np.rec.fromarrays(
            [*hashes, *segments[1:], is_known_candidate], _RECORD_DTYPE
        )
        yield np.where(can_salt, hashes[0] + segments.starts, segments.keys), records


def _filter_candidates(batches: Iterator[pa.RecordBatch]) -> _KeyedBatches:
    for records in _unpack_buckets(batches):
        order = np.argsort(records["key"])
        is_first = run_starts(records["key"][order])
        candidates = _deduplicate_records(
            records.take(
                order[~(is_first & np.roll(is_first, -1)) | records["certain"][order]]
            )
        )
        yield candidates["hash"], candidates


def _group_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for records in map(_deduplicate_records, _unpack_buckets(batches)):
        group_starts = np.flatnonzero(
            run_starts(records["hash"]) | run_starts(records["rehash"])
        )
        segments = pa.StructArray.from_arrays(
            [records[name].copy() for name in _SEGMENT_FIELDS], list(_SEGMENT_FIELDS)
        )
        segment_lists = pa.LargeListArray.from_arrays(
            np.append(group_starts, len(records)), segments
        )
        yield records["hash"][group_starts], records["rehash"][
            group_starts
        ], segment_lists


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Return one record per text and segment, sorted by text hash and then segment start."""
    key_fields = "start", "rehash", "hash"
    records = records.take(np.lexsort([records[name] for name in key_fields]))
    return records.compress(
        np.logical_or.reduce([run_starts(records[name]) for name in key_fields])
    )


def _pack_by_bucket(keyed_batches: _KeyedBatches, n_buckets: int) -> Iterator[tuple]:
    for shuffle_keys, records in keyed_batches:
        bucket_ids = (mix_hash64(shuffle_keys) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
        sorted_records = np.asarray(records).take(np.argsort(bucket_ids, kind="stable"))
        yield nonempty_buckets, from_flat_bytes(
            sorted_records.view(np.uint8),
            sizes_to_offsets(counts) * _RECORD_DTYPE.itemsize,
        )


def _unpack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for _, bucket_batches in group_batches_by(batches, "bucket"):
        yield np.concatenate(
            [to_flat_bytes(batch["records"])[0] for batch in bucket_batches]
        ).view(_RECORD_DTYPE)

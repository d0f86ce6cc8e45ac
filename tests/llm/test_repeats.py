"""Tests for suffix sorting and repeated substring removal, validated against brute-force implementations."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.repeats import remove_repeats
from cohortloom.llm.segments import find_segments
from cohortloom.llm.spill import PriorityQueue, SpillBuffer, Text
from cohortloom.llm.suffix_sort import sorted_suffixes
from cohortloom.llm.task_files import TaskFolder
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@st.composite
def repetitive(draw, letters: bytes) -> bytes:
    chunks = draw(
        st.lists(
            st.lists(st.sampled_from(letters), max_size=30).map(bytes),
            min_size=1,
            max_size=3,
        )
    )
    return b"".join(draw(st.lists(st.sampled_from(chunks), max_size=12)))


def brute_force_deduplicate(rows, window: int):
    """Yield each row's ID, byte count, removed spans and retained bytes. ``rows`` must be in corpus order."""
    seen, results = set(), {}
    for row in rows:
        if row not in results:
            data = (row[1] or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                if data[start : start + window] in seen:
                    removal_mask[start : start + window] = b"x" * window
                seen.add(data[start : start + window])
            retained = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            results[row] = (
                row[0],
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained,
            )
        yield results[row]


def collect_results(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


@settings(max_examples=60, deadline=None)
@given(
    data=repetitive(b"ab") | repetitive(b"\x00ab \xff"),
    memory=st.sampled_from([4000, 1 << 17]),
    depth=st.integers(1, 40),
)
def test_suffix_order_and_lcp_lengths_match_brute_force(
    spill_folder, data, memory, depth
):
    data += b"\xff"
    text = Text(SpillBuffer(TaskFolder(spill_folder.as_uri()), memory), np.uint8)
    text.append(np.frombuffer(data, np.uint8))
    suffix_array, lcp_lengths = (
        np.concatenate(batches).tolist()
        for batches in zip(*sorted_suffixes(text, depth))
    )
    assert suffix_array == sorted(
        range(len(data)), key=lambda start: data[start:], reverse=True
    )
    prefixes = [
        data[start : start + depth].partition(b"\xff")[0] for start in suffix_array
    ]
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def test_priority_queue_preserves_insertion_order_within_each_priority(tmp_path):
    priorities = np.random.default_rng(1).integers(0, 300, 5000) ** 2
    queue = PriorityQueue(
        SpillBuffer(TaskFolder(tmp_path.as_uri()), 1 << 14), np.dtype(np.int64)
    )
    for indices in np.split(np.arange(len(priorities)), 20):
        queue.push(priorities[indices], indices)
    popped = np.concatenate(
        [batch for priority in np.unique(priorities) for batch in queue.drain(priority)]
    )
    assert popped.tolist() == np.argsort(priorities, kind="stable").tolist()


def test_shard_exceeding_memory_spills_to_disk_and_cleans_up(tmp_path):
    memory_bytes = 1 << 21
    data = np.frombuffer(generate_text("shard", 90_000).encode() + b"\xff", np.uint8)
    spill = SpillBuffer(TaskFolder(tmp_path.as_uri()), memory_bytes)
    text = Text(spill, np.uint8)
    text.append(data)
    tracemalloc.start()
    total = sum(int(starts.sum()) for starts, _ in sorted_suffixes(text, 100))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == len(data) * (len(data) - 1) // 2
    assert spill.files_written > 25 and peak_bytes < 4 * memory_bytes
    del text
    assert not list(tmp_path.iterdir())


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(repetitive(b"abc"), max_size=4),
    window=st.integers(8, 60),
    slack=st.integers(0, 52),
)
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(
    texts, window, slack
):
    key_by_ngram, covered = {}, []
    segments = find_segments(
        pa.array(texts, pa.binary()), window, max(window - slack, 8)
    )
    for row, start, stop, key, may_repeat in zip(*segments):
        ngrams = [texts[row][pos : pos + window] for pos in range(start, stop)]
        assert all(key_by_ngram.setdefault(ngram, key) == key for ngram in ngrams)
        assert may_repeat or len(set(ngrams)) == len(ngrams)
        covered += [(row, pos) for pos in range(start, stop)]
    assert covered == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_handles_exact_window_length_overlaps_and_document_boundaries(spark):
    passage = generate_text("passage", 40).encode("ascii", "ignore").decode()[:100]
    rows = [
        (5, f"[{passage}]"),
        (2, f"({passage})"),
        (6, f"<{passage[:99]}>"),
        (7, passage[:50]),
        (8, passage[50:]),
        (9, "z" * 101),
        (10, passage + passage + "|" + passage),
    ]
    spans = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_results(
            remove_repeats(documents(spark, rows))
        )
        if spans
    }
    assert spans == {5: [(1, 101)], 9: [(1, 101)], 10: [(0, 200), (201, 301)]}


def test_matches_brute_force_with_hot_keys_small_shards_and_low_memory(spark):
    rng = random.Random(1)
    line = generate_text("line", 7)
    passages = [generate_text(i, rng.randint(2, 20)) for i in range(12)] + [
        "ab" * 150,
        "é" * 30,
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text((doc_id, 0), 4),
                    line,
                    generate_text((doc_id, 1), 4),
                    *rng.sample(passages, doc_id % 3),
                ]
            ),
        )
        for doc_id in range(300)
    ]
    deduplicated_df = remove_repeats(
        documents(spark, rows), window=40, shard_bytes=600, memory_bytes=1 << 18
    )
    assert_rows_equal(
        collect_results(deduplicated_df), brute_force_deduplicate(rows, 40)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text("one id", 45)),
        (950, generate_text("twice", 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        collect_results(deduplicated_df),
        brute_force_deduplicate(
            sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), 100
        ),
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = documents(spark, [(1, "é shared words é"), (2, "x© shared words èy")])
    assert max(collect_results(remove_repeats(docs, 10))) == (
        2,
        20,
        [(2, 18)],
        b"x\xc2\xa8y",
    )
    assert max(collect_results(remove_repeats(docs, 10, whole_characters=True))) == (
        2,
        20,
        [(1, 19)],
        b"xy",
    )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(InputError, match="window"):
        remove_repeats(documents(spark, []), 300)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_deduplicate(
            sample_texts, 100
        )
    ]
    assert_rows_equal(queries.removed_repeats(spark, sample_dir), expected)

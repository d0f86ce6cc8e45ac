"""Tests for passage deduplication with fixed-block anchors, validated against a brute-force index of all windows."""

import random

import pyarrow as pa
import pytest

from cohortloom.definitions import build_sql_definition
from cohortloom.errors import InputError
from cohortloom.llm import anchors, passages, queries
from cohortloom.llm.arrays import Words
from cohortloom.llm.passages import remove_shared_passages
from cohortloom.llm.tasks import MAX_DOC_ID
from tests.builders import LARGE_DATA_CONF
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    max_partition_fraction,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_deduplicate(rows, window: int):
    tokenized = [
        (MAX_DOC_ID if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, tokens in sorted(tokenized):
        for pos in range(len(tokens) - window + 1):
            first_seen.setdefault(b" ".join(tokens[pos : pos + window]), sort_key)
    for (doc_id, _), (sort_key, tokens) in zip(rows, tokenized):
        starts = (
            pos
            for pos in range(len(tokens) - window + 1)
            if first_seen[b" ".join(tokens[pos : pos + window])] < sort_key
        )
        removed = {pos + offset for pos in starts for offset in range(window)}
        boundaries = [
            pos
            for pos in range(len(tokens) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        yield doc_id, len(tokens), len(removed), boundaries, [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def results(docs, window: int):
    for row in remove_shared_passages(docs, window).collect():
        boundaries = [boundary for span in row.spans for boundary in span]
        yield row.doc_id, row.n_words, row.n_removed, boundaries, row.kept.encode().split()


def test_rolling_hashes_are_equal_iff_ngrams_are_equal():
    tokens = random.Random(1).choices("ab", k=3000)
    hashes = anchors.rolling_hashes(Words.of(pa.array([" ".join(tokens)])), 9).tolist()
    ngrams = [tuple(tokens[pos : pos + 9]) for pos in range(len(tokens) - 8)]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_detects_full_window_at_every_block_offset_and_ignores_shorter_matches(spark):
    rows = []
    for offset in range(26):
        for size in (49, 50):
            passage = generate_text((offset, size), size)
            rows.append((len(rows), f"{'source ' * offset}{passage} ends"))
            rows.append((len(rows), f"quoted\n{passage}\t in  part "))
    actual = collect_sorted_rows(
        remove_shared_passages(documents(spark, rows)).filter("n_removed > 0"),
        "doc_id",
        "spans",
        "kept",
    )
    assert actual == [
        (doc_id, [(1, 51)], "quoted\nin  part ") for doc_id in range(3, len(rows), 4)
    ]


def test_match_extends_from_later_block_when_first_occurrence_diverges(spark):
    block = generate_text("block", 25)
    suffix = generate_text("tail", 25)
    rows = [
        (1, f"{block} {generate_text('other', 40)}"),
        (2, f"{block} {suffix}"),
        (3, f"so {block} {suffix} again"),
    ]
    assert collect_sorted_rows(
        remove_shared_passages(documents(spark, rows)), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0), (3, 50)]


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefgh"), (2, "abcdef"), (7, "abc"), (12, "ab")]
)
def test_matches_brute_force_on_random_texts_with_small_vocabulary(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(anchors, "BUCKET_BYTES", 500)
    rng = random.Random(window)
    rows = [
        (rng.randrange(200), " ".join(rng.choices(alphabet, k=rng.randint(0, 60))))
        for _ in range(150)
    ]
    assert_rows_equal(
        results(documents(spark, rows), window), brute_force_deduplicate(rows, window)
    )


def test_common_passage_in_distinct_contexts_scales_linearly_without_skew(
    spark, configure, monkeypatch
):
    configure(LARGE_DATA_CONF)
    passage = words("common", 60)
    metrics = []
    original_extensions = passages._extensions
    rows = [
        (doc_id, " ".join(words(doc_id, doc_id % 40) + passage + words(-doc_id, 9)))
        for doc_id in range(1500)
    ]

    def spy_extensions(*args):
        metrics.append(
            (
                original_extensions(*args).count(),
                max_partition_fraction(original_extensions(*args)),
            )
        )
        return original_extensions(*args)

    monkeypatch.setattr(passages, "_extensions", spy_extensions)
    assert_rows_equal(
        results(documents(spark, rows).repartition(16), 50),
        brute_force_deduplicate(rows, 50),
    )
    [(n_extensions, partition_fraction)] = metrics
    assert n_extensions < 100 * len(rows) and partition_fraction < 0.2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = generate_text(2499, 100)
    rows = [
        *edge_case_rows(),
        (None, generate_text("twice", 70)),
        (950, long_line),
        (5, long_line),
        (6, f"{generate_text(6, 60)} " * 3),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(results(docs, 20), brute_force_deduplicate(rows, 20))


def test_handles_empty_input_and_rejects_invalid_window(spark):
    deduplicated_df = remove_shared_passages(documents(spark, []))
    assert (
        deduplicated_df.columns
        == ["doc_id", "text", "n_words", "n_removed", "spans", "kept"]
        and deduplicated_df.collect() == []
    )
    with pytest.raises(InputError, match="at least one word"):
        remove_shared_passages(documents(spark, []), 0)


def test_query_matches_sql_definition(spark, sample_dir, sample_db):
    assert_matches_sql(
        queries.removed_passages(spark, sample_dir),
        sample_db,
        build_sql_definition("removed_passages"),
    )

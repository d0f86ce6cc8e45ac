"""Tests for rule statistics against a pure-Python reference, and for the isolation forest on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import queries
from cohortloom.llm.isolation import IsolationForest
from cohortloom.llm.labels import is_held_out
from cohortloom.llm.quality import QualityModel, with_rule_statistics
from cohortloom.llm.text_statistics import STATISTICS, text_statistics
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\n\r\v\x1c\xa0#|<é😀",
    "a ",
    "a ",
    "a a a a ",
    "b",
    "a b c d e f g h ",
]


def brute_force_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, doc_id="long", quality="int")
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_statistics_match_brute_force(texts):
    actual = zip(*text_statistics(pa.array(texts, pa.string()))[:5])
    assert list(actual) == [brute_force_metrics(text)[:5] for text in texts]


def test_isolation_forest_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(5)
    forest = IsolationForest(rng.normal(size=(64, 3)), trees=7)
    points = rng.normal(0, 3, (40, 3))

    def compute_path_length(point, tree: int, node: int = 1) -> float:
        index = tree, node
        if np.isinf(forest._split[index]):
            return forest._length[index]
        value = point[forest._feature[index]]
        width = 2 * forest._radius[index]
        distance_to_range = max(abs(value - forest._centre[index]) - width / 2, 0)
        return 1 + width / (width + distance_to_range) * compute_path_length(
            point, tree, 2 * node + int(value > forest._split[index])
        )

    avg_path_length = 2 * sum(1 / i for i in range(1, 64)) - 2 * 63 / 64
    expected = [
        2
        ** (
            -np.mean([compute_path_length(point, tree) for tree in range(7)])
            / avg_path_length
        )
        for point in points
    ]
    assert np.allclose(forest.scores(points), expected)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(f"w{i}" for i in [*range(n_distinct), *range(n_repeated)])

    rows = enumerate(
        [make_text(19, 0), make_text(20, 0), make_text(51, 9), make_text(50, 9)]
    )
    actual = with_rule_statistics(documents(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert_rows_equal(actual, enumerate([True, False, False, True]))


def test_anomaly_scores_increase_with_distance_from_training_data():
    forest = IsolationForest(np.random.default_rng(1).normal(size=(1000, 3)))
    scores = forest.scores(
        np.array([[distance, 0, 0] for distance in (0, 2, 5, 50)], float)
    )
    assert scores[0] < 0.45 and (np.diff(scores) > 0).all() and scores[-1] > 0.7


def test_handles_edge_case_rows_and_labels(spark):
    good_rows = [(i, generate_text(i, 60 + i)) for i in range(100)]
    # Synthetic low-quality documents that pass the base rules.
    junk_rows = [
        (100 + i, generate_text(i, 60).upper().replace(" ", "$$ | ")) for i in range(10)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 110, 2)] * 2 + [
        (1, 0),
        (1, 1),
        (3, None),
        (None, 0),
    ]
    rows = good_rows + junk_rows + edge_case_rows()
    stats_df = with_rule_statistics(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    predictions_df = QualityModel.fit(stats_df, make_labels_df(spark, labels)).judge(
        stats_df
    )
    expected = [
        (
            row[0],
            *brute_force_metrics(row[1]),
            row not in junk_rows and not brute_force_metrics(row[1])[-1],
        )
        for row in rows
    ]
    assert_rows_equal(
        predictions_df.select("doc_id", *STATISTICS[:5], "base_failed", "kept"),
        expected,
    )

    no_label_predictions_df = QualityModel.fit(
        stats_df, make_labels_df(spark, [])
    ).judge(stats_df)
    assert no_label_predictions_df.filter("kept = base_failed").isEmpty()


def test_handles_empty_input(spark):
    stats_df = with_rule_statistics(documents(spark, []))
    assert (
        QualityModel.fit(stats_df, make_labels_df(spark, [(1, 1)]))
        .judge(stats_df)
        .collect()
        == []
    )


def test_isolation_forest_outperforms_base_rules_on_held_out_labels(spark, data_root):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    stats_df = with_rule_statistics(docs).drop("text").cache()
    predictions_df = QualityModel.fit(stats_df, labels.filter(~is_held_out())).judge(
        stats_df
    )
    rows = predictions_df.join(labels.filter(is_held_out()), "doc_id").collect()
    assert np.mean([row.kept == row.quality for row in rows]) > 0.96
    assert np.mean([row.base_failed != row.quality for row in rows]) < 0.92


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    actual = queries.document_quality(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:7] for row in actual],
        [(doc_id, *brute_force_metrics(text)) for doc_id, text in sample_texts],
    )
    assert not any(row.kept and row.base_failed for row in actual)

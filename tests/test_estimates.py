"""Compare sketch estimates and iterative results with exact values computed in Python."""

import bisect
import itertools
import random
import statistics
from collections import defaultdict

import pytest

from cohortloom.definitions import build_sql_definition
from cohortloom.plans.cohorts import feasibility
from cohortloom.plans.cohorts.queries import (
    approx_concept_overlap,
    approx_feasibility_counts,
)
from cohortloom.plans.quality.outliers import compute_plausible_ranges
from cohortloom.plans.quality.queries import approx_result_quantiles, outlier_trimming
from cohortloom.plans.quality.values import QUANTILES
from cohortloom.sources.sinks import write_parquet
from tests.builders import CONCEPTS, table
from tests.compare import assert_rows_equal, collect_sorted_rows


def collect_values_by_group(
    db, definition: str, group_cols: str, value_col: str, where: str = "true"
) -> dict[tuple, list]:
    sql = f"SELECT {group_cols}, list({value_col}) FROM ({build_sql_definition(definition)}) WHERE {where} GROUP BY ALL"
    return {row[:-1]: sorted(row[-1]) for row in db.sql(sql).fetchall()}


def test_feasibility_counts(spark, sample_dir, sample_db):
    by_period = collect_values_by_group(
        sample_db,
        "event_rows",
        "source_table, item, period",
        "empi",
        "item IS NOT NULL",
    )
    expected = defaultdict(list, by_period)
    for (source, item, _), subjects in by_period.items():
        expected[source, item, None] += subjects

    actual = {
        row[:3]: row[3:]
        for row in approx_feasibility_counts(spark, sample_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (n_rows, estimate) in actual.items():
        assert n_rows == len(expected[key]) and estimate == pytest.approx(
            len(set(expected[key])), rel=0.05, abs=2
        )


def test_stored_sketches_count_distinct_subjects_across_items_and_periods(
    chart, tmp_path
):
    chart.lab("1", "1/1/2003", "GLU", "1").lab("1", "1/1/2005", "K", "1").drug(
        "1", None, "Aspirin"
    )
    chart.lab("", "1/1/2005", "GLU", "1").lab("3", "1/1/2020", "GLU", "1").lab(
        "4", None, None, "1"
    )
    sketches_df = feasibility.item_sketches(
        {name: chart[name] for name in ("labs", "medications")}
    )
    stored_df = write_parquet(sketches_df, str(tmp_path / "out"))
    items = {"labs": ["GLU", "K"], "medications": ["Aspirin"]}
    assert collect_sorted_rows(
        feasibility.count_subjects(stored_df, items, periods=[1, 2, 3])
    ) == [(4, 2)]
    assert collect_sorted_rows(
        feasibility.count_subjects(stored_df, {"labs": ["absent"]})
    ) == [(0, 0)]


def test_concept_overlap(spark, sample_dir, sample_db):
    subjects = {
        name: set(empis)
        for (name,), empis in collect_values_by_group(
            sample_db, "concept_rows", "concept", "empi"
        ).items()
    }
    actual = collect_sorted_rows(approx_concept_overlap(spark, sample_dir))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(subjects), 2)
    )
    for concept_a, concept_b, *estimates in actual:
        expected = [
            len(subjects[concept_a] | subjects[concept_b]),
            len(subjects[concept_a] & subjects[concept_b]),
        ]
        assert estimates == pytest.approx(expected, abs=0.05 * expected[0] + 2)


def test_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    medication_expr = "concat_ws(' ', IF(id < 200000, 'metformin', NULL), IF(id >= 150000, 'fenofibrate', NULL)) AS medication"
    medications_df = spark.range(300_000).selectExpr(
        "string(id) AS empi", medication_expr
    )
    overlap_df = feasibility.estimate_concept_overlap(
        {"medications": medications_df}, CONCEPTS
    )
    pair = overlap_df.filter(
        "concept_a = 'lipid_drug' AND concept_b = 't2_drug'"
    ).first()
    assert (pair.approx_either, pair.approx_both) == pytest.approx(
        (300_000, 50_000), abs=9_000
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, sample_db
):
    values_by_group = collect_values_by_group(
        sample_db, "measurements", "concept, period", "amount", "amount IS NOT NULL"
    )
    actual = {
        row[:2]: row for row in approx_result_quantiles(spark, sample_dir).collect()
    }
    assert actual.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        assert actual[key].n_values == len(values)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect.bisect_left(values, actual[key][name]),
                bisect.bisect_right(values, actual[key][name]),
            )
            assert any(
                abs(rank + 1 - quantile * len(values)) <= 0.002 * len(values) + 1
                for rank in ranks
            )


def expected_trimmed_stats(concept: str, values: list[float]) -> tuple:
    retained, n_iterations = values, 0
    while len(retained) > 1:
        mean, std_dev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 5 * std_dev]
        if len(inliers) == len(retained):
            break
        retained, n_iterations = inliers, n_iterations + 1
    return (
        concept,
        len(values),
        len(retained),
        n_iterations,
        min(retained),
        max(retained),
        statistics.mean(retained),
    )


def test_outlier_trimming(spark, sample_dir, sample_db):
    by_concept = collect_values_by_group(
        sample_db, "measurements", "concept", "amount", "amount IS NOT NULL"
    )
    assert_rows_equal(
        outlier_trimming(spark, sample_dir),
        [
            expected_trimmed_stats(name, values)
            for (name,), values in by_concept.items()
        ],
    )


def test_trimming_handles_masked_outliers_extreme_values_and_degenerate_groups(spark):
    rng = random.Random(1)
    inliers = [round(rng.gauss(100, 5), 1) for _ in range(400)]
    groups = {
        "nested": [*inliers, 1e3, 1e5, -1e8, 1e30],
        "too large to square": [*inliers, 1e200],
        "far from zero": [1e12 + value for value in [*inliers, 500]],
        "equal": [0.1] * 50,
        "equal but one": [0.1] * 50 + [9.0],
        "single": [3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("unreadable", None)]
    actual_df = compute_plausible_ranges(
        table(spark, "concept string, value double", rows)
    )
    assert_rows_equal(
        actual_df,
        [expected_trimmed_stats(name, values) for name, values in groups.items()],
    )

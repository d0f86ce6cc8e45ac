"""Test that cohorts too large to broadcast still filter rows at each scan and produce exact results."""

import re

import pytest

from cohortloom.operators.joins import semi_join
from cohortloom.operators.membership import build_bloom_filter
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.phenotypes.table import phenotypes
from cohortloom.sources.study import ClinicalRecords, StudyData
from tests.builders import ids
from tests.compare import assert_rows_equal, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(("max_words", "most_passing"), [(1 << 20, 0.01), (100, 1)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_passing
):
    subjects_df = spark.range(300_000).selectExpr(
        "string(id) AS empi", "id % 3 = 0 AS member"
    )
    counts_df = (
        subjects_df.filter(
            build_bloom_filter(subjects_df.filter("member"), "empi", max_words)
        )
        .groupBy("member")
        .count()
    )
    counts = dict(counts_df.collect())
    assert counts[True] == 100_000 and counts[False] <= most_passing * 200_000


def test_semi_join_after_bloom_filter_is_exact(spark, configure):
    configure(NO_BROADCAST_CONF)
    df = spark.range(50_000).selectExpr("IF(id = 0, NULL, string(id % 25000)) AS empi")
    assert collect_sorted_rows(semi_join(df, ids(spark, "7", "7", "07", None))) == [
        ("7",),
        ("7",),
    ]
    assert semi_join(df, ids(spark)).isEmpty()
    assert semi_join(df, spark.range(1, 4).toDF("empi")).count() == 6


@pytest.mark.parametrize("job", ["status", "phenotypes"])
def test_cohort_filter_is_pushed_down_to_every_scan(
    spark, sample_dir, configure, plan_of, job
):
    study = StudyData(spark, sample_dir)

    def build_query():
        if job == "status":
            return compute_period_status(
                study.records, study.concepts, study.members("cardio_study")
            )
        return phenotypes(
            study["demographics"],
            study.records,
            study.members("cardio_study"),
            study.concepts,
        )

    expected = build_query().collect()
    configure(NO_BROADCAST_CONF)
    actual_df = build_query()
    filtered_scan_pattern = (
        r"Filter [^\n]*Subquery(?:(?!Aggregate).)*?FileScan [^\n]*?/(\w+)\.parquet\]"
    )
    assert set(re.findall(filtered_scan_pattern, plan_of(actual_df), re.DOTALL)) >= set(
        ClinicalRecords._fields
    )
    assert_rows_equal(actual_df, expected)

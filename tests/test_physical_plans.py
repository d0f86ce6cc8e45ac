"""Test physical plan properties that matter at scale: scan and shuffle counts, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from cohortloom.catalog import all_queries
from cohortloom.operators import joins
from cohortloom.operators.asof import asof_join
from cohortloom.operators.medians import aggregate_with_median
from cohortloom.plans.diabetes.cohort import build_cohort_table
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.phenotypes.filtration import build_egfr_series
from cohortloom.plans.phenotypes.legacy import build_legacy_phenotypes
from cohortloom.plans.phenotypes.table import phenotypes
from cohortloom.plans.results.data_request import requested_rows
from cohortloom.plans.subjects.rosters import contact_list, roster
from cohortloom.sources.sinks import write_parquet
from cohortloom.sources.stored import UpsertTable
from cohortloom.sources.study import ClinicalRecords, StudyData
from tests.builders import LARGE_DATA_CONF, CONCEPTS, ids
from tests.compare import count_table_scans

QUERIES = all_queries()


def test_cohort_and_phenotype_tables_scan_each_event_extract_once(
    spark, sample_dir, plan_of
):
    study = StudyData(spark, sample_dir)
    sources = study.records, study.members("cardio_study"), study.concepts
    for df in (
        build_cohort_table(study["crosswalk"], *sources),
        phenotypes(study["demographics"], *sources),
    ):
        plan = plan_of(df)
        assert [count_table_scans(plan)[name] for name in ClinicalRecords._fields] == [
            1,
            1,
            1,
            1,
        ]
        assert "result_text" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("lab_encounter_link", ["labs", "encounters"]),
        ("measurement_extract", ["crosswalk", "vitals", "labs", "cohort_lists"]),
        ("delivery_quality_report", ["encounters", *ClinicalRecords._fields]),
        ("matched_scan_to_table", ["labs"]),
        ("cohort_characteristics", ClinicalRecords._fields),
        ("phenotype_legacy_changes", ClinicalRecords._fields),
        ("variable_file_export", ["encounters", "vitals", "labs"]),
        ("contact_last_visit", ["encounters"]),
        ("contact_last_clinic_visit", ["encounters"]),
        ("variable_period_summary", ["variable_rows"]),
    ],
)
def test_multi_step_jobs_scan_each_table_once(
    spark, sample_dir, all_plans_of, name, tables
):
    scan_counts = count_table_scans(
        all_plans_of(lambda: QUERIES[name](spark, sample_dir))
    )
    assert {table: scan_counts[table] for table in tables} == dict.fromkeys(tables, 1)


def test_median_scans_input_once_for_large_groups(spark, tmp_path, all_plans_of):
    df = spark.range(250_001).selectExpr("id % 2 = 0 AS even", "double(id) AS x")
    df, results = write_parquet(df, f"{tmp_path}/numbers.parquet"), []
    plans = all_plans_of(
        lambda: results.append(aggregate_with_median(df, ["even"], "x", [F.max("x")]))
        or results[0]
    )
    assert count_table_scans(plans)["numbers"] == 1 and "median-ranges" in plans
    assert sorted(results[0].collect()) == [
        (False, 249_999, 125_000),
        (True, 250_000, 125_000),
    ]


def test_small_cohort_in_large_list_table_filters_before_aggregation(
    spark, sample_dir, plan_of, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    cohort_lists = spark.range(100_000).selectExpr(
        "IF(id < 50, 'small', 'other') AS cohort", "string(id) AS listed_id"
    )
    study = StudyData(
        spark, sample_dir, cohort_lists=write_parquet(cohort_lists, str(tmp_path))
    )
    plan = plan_of(
        compute_period_status(study.records, study.concepts, study.members("small"))
    )
    post_agg_plan, _, pre_agg_plan = plan.rpartition("partial_")
    assert "LeftSemi" not in post_agg_plan and "LeftSemi" in pre_agg_plan


def test_diabetes_status_uses_two_shuffles_and_pushes_down_exact_terms(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["diabetes_status_wide"](spark, sample_dir))
    assert plan.count("Exchange ") == 2 and "Join" not in plan
    assert re.search(r"PushedFilters: \[In\(group_id, \[.*HBA1C", plan)


@pytest.mark.parametrize(
    "name",
    [
        "lab_encounter_link",
        "drug_episodes",
        "time_to_diabetes",
        "unmatched_items",
        "approx_concept_overlap",
        "egfr_decline",
    ],
)
def test_queries_do_not_force_single_partition_or_broadcast(
    spark, sample_dir, all_plans_of, configure, name
):
    configure(LARGE_DATA_CONF)
    plan = all_plans_of(lambda: QUERIES[name](spark, sample_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|collect_", plan)


def test_top_items_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .*Partial",
        plan_of(QUERIES["unmatched_items"](spark, sample_dir)),
    )


def test_read_after_small_upsert_does_not_shuffle_base_table(spark, tmp_path, plan_of):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for size in (50_000, 1):
        table.merge(spark.range(size).withColumn("size", lit(size)))
    unchanged_rows_node = plan_of(table.read()).partition("Union")[2].splitlines()[1]
    assert re.search("BroadcastHashJoin .* LeftAnti", unchanged_rows_node)


@pytest.fixture
def skewed(spark, configure):
    """Return skewed events (one subject has a third of the rows) and an aggregate with one row per subject."""
    configure(LARGE_DATA_CONF)
    events = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 5000)) AS empi", "id"
    )
    return events, events.groupBy("empi").agg(F.min("id").alias("first_id"))


def max_partition_fraction(df) -> float:
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    return max(sizes) / sum(sizes)


def test_plain_join_leaves_hot_key_in_one_partition(skewed):
    events, subjects = skewed
    assert max_partition_fraction(events.join(subjects, "empi", "left")) > 0.33


def test_join_helpers_split_hot_key_across_partitions(skewed):
    events, subjects = skewed
    assert max_partition_fraction(joins.join_details(events, subjects)) < 0.1
    assert max_partition_fraction(joins.cohort_left_join(subjects, events)) < 0.1
    assert (
        max_partition_fraction(
            joins.outer_join_subjects([subjects, events], large_key_rows=1000)
        )
        < 0.1
    )


def test_skew_join_detects_and_splits_hot_key_without_aqe(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert max_partition_fraction(joins.skew_join(skewed, ["empi"], "left")) < 0.1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "job", ["roster", "contacts", "filtration", "request", "legacy phenotypes"]
)
def test_join_fan_out_from_duplicates_is_split_across_partitions(
    spark, chart, configure, job, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    for empi in ("large", "small"):
        chart.person(empi).add("crosswalk", empi).add("contacts", empi).visit(
            empi, "1/1/2018"
        )
        chart.lab(empi, "1/1/2018", "CREAT", "1").lab(empi, "1/1/2018", "HBA1C", "7")

    def add_skew(name: str, n_copies: int):
        copy_index = explode(
            sequence(lit(1), when(col("empi") == "large", n_copies).otherwise(1))
        )
        return chart.ordered(name).select("*", copy_index).drop("col").coalesce(1)

    members = ids(spark, "large", "small")
    visits = chart["encounters"]
    records = ClinicalRecords(
        *(add_skew(name, 2000) for name in ClinicalRecords._fields)
    )
    build, n_rows = {
        "roster": (
            lambda: roster(
                add_skew("crosswalk", 50),
                add_skew("contacts", 400),
                add_skew("demographics", 3),
            ),
            60_001,
        ),
        "contacts": (
            lambda: contact_list(
                add_skew("crosswalk", 400), add_skew("contacts", 90), visits
            ),
            36_001,
        ),
        "filtration": (
            lambda: build_egfr_series(
                add_skew("demographics", 30), *records[:2], CONCEPTS
            ),
            60_001,
        ),
        "request": (
            lambda: requested_rows(
                add_skew("crosswalk", 9), *records[:2], members, CONCEPTS
            ),
            18_021,
        ),
        "legacy phenotypes": (
            lambda: build_legacy_phenotypes(
                add_skew("demographics", 6), records, members, CONCEPTS
            ),
            72_001,
        ),
    }[job]
    sizes = [
        size for _, size in build().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == n_rows and max(sizes) < 0.15 * n_rows


def test_asof_join_splits_duplicates_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    events, visits = (
        df.select("empi", expr("timestamp_ntz'2018-01-01'").alias("at"))
        for df in skewed
    )
    assert (
        max_partition_fraction(
            asof_join(events, "at", visits.toDF("empi", "visit_at"), "visit_at")
        )
        < 0.15
    )


def test_salting_preserves_column_pruning(spark, sample_dir, all_plans_of):
    plans = all_plans_of(lambda: QUERIES["egfr_series"](spark, sample_dir))
    assert count_table_scans(plans)["labs"] == 1 and "result_text" not in plans


def test_skew_handling_applies_when_join_is_followed_by_subject_aggregation(
    skewed, plan_of
):
    totals = (
        joins.join_details(*skewed)
        .groupBy("empi")
        .agg(F.sum(col("id") - col("first_id")))
    )
    totals.collect()
    assert "skew=true" in plan_of(totals)

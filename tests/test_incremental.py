"""Tests for incremental tables: out-of-order merges, idempotent reruns and recovery from partial failures."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from cohortloom.definitions import build_sql_definition
from cohortloom.errors import InputError
from cohortloom.plans.diabetes.queries import diabetes_status_refresh
from cohortloom.plans.diabetes.refresh import StatusTable
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.ingest.current import CurrentDemographics, CurrentLabResults
from cohortloom.sources.stored import AppendTable, UpsertTable
from tests.builders import CONCEPTS, Chart, table
from tests.compare import assert_rows_equal, connect, collect_sorted_rows

FIRST, SECOND, THIRD = (dt.datetime(2020, month, 15) for month in (1, 4, 7))


def delivery(df, delivered_at):
    return df.filter(F.month("delivered_at") == delivered_at.month)


def inject_failure_before_commit(monkeypatch, table_type):
    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(table_type, "_commit", fail_commit)


def test_out_of_order_merges_keep_entire_latest_demographics_row(
    spark, chart, tmp_path
):
    chart.person("1", "Male", "50", delivered_at=FIRST).person(
        "1", None, "51", delivered_at=SECOND
    )
    chart.person("2", "F", "9", delivered_at=FIRST).person(
        "2", "F", "10", delivered_at=FIRST
    )
    demographics = CurrentDemographics(spark, str(tmp_path))
    for delivered_at in (SECOND, FIRST, FIRST):
        demographics.merge(delivery(chart["demographics"], delivered_at))
    assert collect_sorted_rows(demographics.read(), "empi", "gender", "age") == [
        ("1", None, "51"),
        ("2", "F", "9"),
    ]


def test_out_of_order_merges_apply_lab_corrections_and_cancellations(
    spark, chart, tmp_path
):
    def add_lab_result(test_id, result, delivered_at, date="1/2/2003", **kwargs):
        chart.lab(
            "1",
            date,
            "GLU",
            result,
            test_id=test_id,
            delivered_at=delivered_at,
            **kwargs,
        )

    add_lab_result("corrected", "9", FIRST)
    add_lab_result("corrected", "1", FIRST, "2003-01-02T00:00:00", correction_flag="C")
    add_lab_result("cancelled", "2", FIRST)
    add_lab_result("cancelled", "2", SECOND, test_status="Cancelled")
    add_lab_result("revived", "3", SECOND, test_status="Cancelled")
    add_lab_result("revived", "4", THIRD)
    add_lab_result(None, "5", FIRST)
    add_lab_result("undated", "6", SECOND, "unknown")

    lab_results = CurrentLabResults(spark, str(tmp_path))
    for delivered_at in (THIRD, SECOND, FIRST, FIRST):
        lab_results.merge(delivery(chart["labs"], delivered_at))
        lab_results.table.compact()
    assert collect_sorted_rows(lab_results.read(), "test_id", "result_value") == [
        ("corrected", "1"),
        ("revived", "4"),
    ]
    assert collect_sorted_rows(
        lab_results.quarantined(), "seq_date_time", "delivered_at"
    ) == [("1/2/2003", FIRST), ("unknown", SECOND)]


def test_failed_merge_leaves_last_committed_version_readable(
    spark, tmp_path, monkeypatch
):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"])
    with pytest.raises(InputError, match="no table"):
        upsert_table.read()
    upsert_table.merge(spark.range(2).withColumn("v", lit("old")))
    updates_df = spark.range(1, 3).withColumn("v", lit("new"))

    with pytest.raises(PySparkException, match="lost disk"):
        upsert_table.merge(
            updates_df.repartition(1).filter(raise_error("lost disk").isNull())
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, UpsertTable)
        upsert_table.merge(updates_df)
    assert collect_sorted_rows(upsert_table.read()) == [(0, "old"), (1, "old")]

    upsert_table.merge(updates_df)
    assert collect_sorted_rows(upsert_table.read()) == [
        (0, "old"),
        (1, "new"),
        (2, "new"),
    ]


def test_small_merges_are_compacted_without_rewriting_base_table(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"], max_folders=2)
    upsert_table.merge(spark.range(20_000).withColumn("v", lit(0)))
    for version in (1, 2, 3):
        upsert_table.merge(
            table(spark, "id long, v int", [(0, version), (version, version)])
        )
    assert collect_sorted_rows(upsert_table.read().filter("v > 0")) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert upsert_table.read().count() == 20_000
    assert [folder[-1] for folder in upsert_table.superseded()] == ["2", "3", "4", "5"]


def test_append_is_idempotent_and_rejects_batch_from_another_checkpoint(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        append_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(append_table.read()) == [(0,), (1,)]
    with pytest.raises(InputError, match="another checkpoint"):
        append_table.append(spark.range(1), 0)


def test_late_arriving_row_updates_other_periods_exactly_once(
    spark, chart, tmp_path, monkeypatch
):
    chart.diagnosis("1", "1/1/2010", "E11", delivered_at=FIRST).lab(
        "1", "1/1/2010", "HBA1C", "7", delivered_at=FIRST
    )
    chart.lab("untouched", "1/1/2010", "HBA1C", "6", delivered_at=FIRST)
    status_table = StatusTable(spark, str(tmp_path))
    status_table.refresh(chart.records, CONCEPTS)
    initial_rows = collect_sorted_rows(status_table.read())

    chart.diagnosis("1", "1/1/2003", "E10", delivered_at=SECOND).diagnosis(
        "1", "1/1/2010", "E11", delivered_at=SECOND
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch, UpsertTable)
        status_table.refresh(chart.records, CONCEPTS)
    assert collect_sorted_rows(status_table.read()) == initial_rows

    assert collect_sorted_rows(status_table.refresh(chart.records, CONCEPTS)) == [
        ("1", 2, None, None, 1.5, 2),
        ("1", 5, 2.0, 8, 1.5, 1),
    ]
    assert status_table.refresh(chart.records, CONCEPTS).isEmpty()
    assert_rows_equal(
        status_table.read(), compute_period_status(chart.records, CONCEPTS)
    )


def test_refresh_rejects_different_rows_for_already_applied_delivery(
    spark, chart, tmp_path
):
    chart.lab("1", "1/1/2010", "HBA1C", "7", delivered_at=FIRST).lab(
        "2", "1/1/2010", "HBA1C", "6", delivered_at=None
    )
    status_table = StatusTable(spark, str(tmp_path))
    status_table.refresh(chart.records, CONCEPTS)
    conflicting_chart = Chart(spark).lab(
        "3", "1/1/2010", "HBA1C", "7", delivered_at=FIRST
    )
    with pytest.raises(
        InputError,
        match="labs delivery of 2020-01-15 00:00:00 was applied with other rows",
    ):
        status_table.refresh(conflicting_chart.records, CONCEPTS)
    assert status_table.refresh(chart.records, CONCEPTS).isEmpty()
    assert_rows_equal(
        status_table.read(), compute_period_status(chart.records, CONCEPTS)
    )


def test_reported_changes_match_diff_of_two_full_builds(spark, sample_dir, sample_db):
    def fetch_statuses(db):
        return {
            row[:2]: row[-2:]
            for row in db.sql(build_sql_definition("diabetes_period_status")).fetchall()
        }

    old = fetch_statuses(connect(sample_dir, "delivered_at < '2020-01-01'"))
    new = fetch_statuses(sample_db)
    expected = [
        (*key, *old.get(key, (None, None)), *status)
        for key, status in new.items()
        if old.get(key) != status
    ]
    assert_rows_equal(diabetes_status_refresh(spark, sample_dir), expected)

"""Test streaming jobs on synthetic late, duplicate and malformed deliveries, including mid-batch failure recovery."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from cohortloom.definitions import build_sql_definition
from cohortloom.layouts import LABS
from cohortloom.streaming.kidney_alerts import KidneyAlerts
from cohortloom.streaming.lab_files import LabFileIngest
from cohortloom.streaming.prescriptions import NewPrescriptions
from cohortloom.streaming.queries import stream_extract_ingest
from cohortloom.streaming.running_totals import VisitCohorts
from tests.builders import CONCEPTS, Chart, write_files
from tests.compare import assert_matches_sql, connect, collect_sorted_rows

Q1, Q2, Q3, Q4 = (dt.datetime(2020, month, 15) for month in (1, 4, 7, 10))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


def run_and_fail_after(
    target, method_name: str, job, landing: str, monkeypatch
) -> None:
    """Run the job and inject a failure after ``method_name`` returns, before Spark commits the micro-batch."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(target, method_name, call_then_fail)
        job.catch_up(landing)


def test_visits_count_once_after_restart_and_late_data_keeps_latest_date(
    spark, tmp_path, landing, monkeypatch
):
    job = VisitCohorts(spark, str(tmp_path / "job"), CONCEPTS)
    job.replay(
        Chart(spark).visit("1", "1/1/2010").visit("2", None)["encounters"],
        landing=landing,
    )
    Chart(spark).visit("1", "1/1/1998").visit("3", None, "Cardiology")[
        "encounters"
    ].write.parquet(f"{landing}/late")
    run_and_fail_after(job, "store", job, landing, monkeypatch)
    job.catch_up(landing)
    assert collect_sorted_rows(job.read()) == [
        ("1", 2, True, dt.datetime(2010, 1, 1)),
        ("2", 1, False, None),
    ]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, landing):
    for name in ("first", "second"):
        Chart(spark).visit("1", "1/1/2010")["encounters"].coalesce(1).write.parquet(
            f"{landing}/{name}"
        )
    job = VisitCohorts(spark, str(tmp_path / "job"), CONCEPTS)
    job.batch_bytes = 1
    query = job.start(landing)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert collect_sorted_rows(job.read(), "n_visits") == [(2,)]


def test_prescriptions_are_deduplicated_keeping_first_delivery(
    spark, tmp_path, landing, monkeypatch
):
    job = NewPrescriptions(spark, str(tmp_path / "job"))
    first = (
        Chart(spark)
        .drug("1", "1/2/2003", "A", delivered_at=Q2)
        .drug("1", "1/2/2003", "A", delivered_at=Q1)
    )
    first.drug("1", None, None, delivered_at=Q2)["medications"].write.parquet(
        f"{landing}/first"
    )
    run_and_fail_after(job, "store", job, landing, monkeypatch)

    second = (
        Chart(spark)
        .drug("1", "01/02/2003", "A", delivered_at=Q3)
        .drug("1", None, None, delivered_at=Q3)
    )
    second["medications"].write.parquet(f"{landing}/second")
    job.catch_up(landing)
    actual = collect_sorted_rows(job.read(), "medication_date", "first_delivered_at")
    assert actual == [(None, Q2), ("01/02/2003", Q3), ("1/2/2003", Q1)]


@pytest.mark.parametrize(("table", "step"), [("alerts", "append"), ("watch", "merge")])
def test_alert_is_emitted_once_by_first_qualifying_delivery(
    spark, tmp_path, landing, monkeypatch, table, step
):
    job = KidneyAlerts(spark, str(tmp_path / "job"), CONCEPTS)
    job.replay(
        Chart(spark).lab("1", "3/1/2019", "EGFR", "40", delivered_at=Q1)["labs"],
        landing=landing,
    )
    assert job.read().isEmpty()

    late_chart = Chart(spark).lab("1", "1/1/2019", "EGFR", "50", delivered_at=Q2)
    late_chart.lab("1", "3/2/2019", "EGFR", "40", delivered_at=Q3)[
        "labs"
    ].write.parquet(f"{landing}/late")
    run_and_fail_after(getattr(job, table), step, job, landing, monkeypatch)
    Chart(spark).lab("1", "9/1/2019", "EGFR", "20", delivered_at=Q4)[
        "labs"
    ].write.parquet(f"{landing}/last")
    job.catch_up(landing)
    assert collect_sorted_rows(job.read()) == [
        ("1", 45, Q4, dt.datetime(2019, 3, 1), dt.datetime(2019, 9, 1)),
        ("1", 60, Q2, dt.datetime(2019, 1, 1), dt.datetime(2019, 3, 1)),
    ]


def test_files_are_ingested_once_and_malformed_input_is_reported(
    spark, tmp_path, landing, monkeypatch
):
    job = LabFileIngest(spark, str(tmp_path / "job"), CONCEPTS)
    valid_text = (
        Chart(spark)
        .lab("01", "1/2/2003", "HBA1C", "7.2%")
        .lab("2", None, "GLU", "90")
        .as_text(LABS)
    )
    write_files(
        tmp_path / "landing",
        {
            "a/Lab_1.txt": f"{valid_text}3|ragged|HBA1C\n{valid_text}",
            "a/Phy_1.txt": valid_text,
        },
    )
    run_and_fail_after(job.quarantine, "append", job, landing, monkeypatch)
    write_files(
        tmp_path / "landing",
        {"b/Lab/rest.txt": valid_text, "b/Lab_2.txt": f"\n{valid_text}"},
    )
    # A file moved into the landing directory keeps its original modification time.
    os.utime(tmp_path / "landing/b/Lab/rest.txt", (Q1.timestamp(), Q1.timestamp()))
    job.catch_up(landing)
    job.catch_up(landing)

    assert (
        collect_sorted_rows(job.read())
        == [("01", dt.datetime(2003, 1, 2), "HBA1C", "7.2%", 7.2)] * 3
    )
    assert collect_sorted_rows(job.quarantine.read(), "line_text") == [
        ("3|ragged|HBA1C",)
    ]
    statuses = [
        status
        for _, status in collect_sorted_rows(job.files.read(), "file_path", "status")
    ]
    assert statuses == ["loaded", "loaded", "rejected"]


def test_archive_replay_matches_sql_over_parsed_lab_rows(spark, sample_dir):
    db = connect(sample_dir)
    fields = ", ".join(
        f"nullif(fields[{index}], '') AS {name}"
        for index, name in enumerate(LABS.columns, start=1)
    )
    db.execute(
        f"""CREATE OR REPLACE VIEW labs AS SELECT {fields}, NULL::TIMESTAMP AS delivered_at
        FROM ({build_sql_definition("split_lines")})
        WHERE kind = 'good' AND extract_name = 'Lab' AND file_path LIKE 'landing/%Lab%'"""
    )
    expected_sql = f"""SELECT empi, event_time AS measured_at, group_id, result_value, amount AS result_number
        FROM ({build_sql_definition("measurements")}) WHERE concept = 'hba1c' AND source_table = 'labs'"""
    assert_matches_sql(stream_extract_ingest(spark, sample_dir), db, expected_sql)

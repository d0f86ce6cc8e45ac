"""Test single-pass ingestion of raw text, partitioning by year and bucketing by subject. All files are synthetic."""

import datetime as dt
import re
import shutil

import pytest

from cohortloom.layouts import LABS, MEDICATIONS, VITALS
from cohortloom.plans.ingest.bucketing import ROSTER_TABLES, bucket_by_subject
from cohortloom.plans.ingest.loading import ingest_extract
from cohortloom.plans.results.data_request import (
    REQUEST_END,
    REQUEST_START,
    requested_rows,
)
from cohortloom.plans.subjects.rosters import contact_list, roster
from cohortloom.sources.lines import archive_to_lines, get_first_lines
from cohortloom.sources.sinks import write_parquet
from cohortloom.sources.study import StudyData
from tests.builders import CONCEPTS, ids, write_files
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def ingest(spark, tmp_path):
    def ingest_text(layout, text: str):
        write_files(tmp_path, {layout.name: text, "list": layout.name})
        return ingest_extract(
            spark, layout, [f"{tmp_path}/list"], f"{tmp_path}/data", str(tmp_path)
        )

    return ingest_text


def test_raw_text_is_read_once_and_malformed_lines_are_excluded(
    spark, tmp_path, ingest, all_plans_of, bytes_read
):
    text = (
        f"{MEDICATIONS.header}\nshort|line\n"
        + f"1|1/2/2003|{'long name ' * 1000}||\n" * 1000
    )
    plans = []
    assert (
        len(text)
        < bytes_read(
            lambda: plans.append(all_plans_of(lambda: ingest(MEDICATIONS, text).table))
        )
        < 1.2e7
    )
    assert len(re.findall(r"FileScan text [^\n]*/Med\]", plans[0])) == 1
    assert spark.read.parquet(f"{tmp_path}/data/medications.parquet").count() == 1000


def test_first_line_filter_is_pushed_down_to_archive_scan(spark, sample_dir, plan_of):
    assert "(line_no,1)" in plan_of(
        get_first_lines(archive_to_lines(StudyData(spark, sample_dir)["extract_lines"]))
    )


def test_request_prunes_year_partitions_without_changing_results(
    spark, tmp_path, chart, ingest, all_plans_of
):
    dates = [
        "1/1/2019",
        "12/31/2018 23:59",
        None,
        "2018-01-01",
        "12/31/2017 23:59",
        "5.1.2018",
        "1/1/0201",
    ]
    for date in dates:
        chart.vital("1", date, "BMI", "30").lab("1", date, "HBA1C", "7")
    for layout in (VITALS, LABS):
        ingest(layout, chart.as_text(layout))
    study = StudyData(spark, f"{tmp_path}/data")
    crosswalk = chart.add("crosswalk", "1")["crosswalk"]

    def run_request(tables):
        return requested_rows(
            crosswalk, tables["vitals"], tables["labs"], ids(spark, "1"), CONCEPTS
        )

    study_2018 = study.during(REQUEST_START, REQUEST_END)
    plans = all_plans_of(lambda: run_request(study_2018))
    assert (
        len(re.findall(r"PartitionFilters: \[[^\]]*filed_year#\d+ >= 2018", plans)) == 2
    )
    assert_rows_equal(run_request(study_2018), run_request(chart))
    assert study_2018["labs"].count() == 2 and study["labs"].columns == LABS.columns
    assert [
        row.chart_date
        for row in study.in_file_order("vitals").orderBy("row_order").collect()
    ] == dates

    custom_format_study = StudyData(spark, f"{tmp_path}/data", ["d.M.yyyy"]).during(
        REQUEST_START, REQUEST_END
    )
    assert run_request(custom_format_study).filter("measure = 'bmi'").count() == 3


@pytest.mark.parametrize("lines", ["", "1||Undated||\n"])
def test_ingest_without_dated_rows_overwrites_existing_partitions(
    spark, tmp_path, ingest, lines
):
    ingest(MEDICATIONS, f"{MEDICATIONS.header}\n1|1/2/2003|Dated||\nragged\n")
    assert (
        ingest(MEDICATIONS, f"{MEDICATIONS.header}\n{lines}").report["ragged_lines"]
        == 0
    )
    study = StudyData(spark, f"{tmp_path}/data")
    assert collect_sorted_rows(study["medications"], "medication") == [
        ("Undated",)
    ] * bool(lines)
    assert study.during(dt.date(2003, 1, 1), None)["medications"].isEmpty()


def test_bucketed_tables_join_without_shuffle_and_stale_buckets_are_ignored(
    spark, sample_dir, tmp_path, all_plans_of
):
    for name in ROSTER_TABLES:
        write_parquet(
            StudyData(spark, sample_dir)[name], f"{tmp_path}/first/{name}.parquet"
        )
    assert all(
        stats["bucketed"]
        for stats in bucket_by_subject(spark, f"{tmp_path}/first", 4).values()
    )

    # Simulate a new session: tables in a copied directory are not registered in the catalog.
    study_dir = shutil.copytree(tmp_path / "first", tmp_path / "Ann's study")
    study = StudyData(spark, str(study_dir))
    for job, third_table in ((roster, "demographics"), (contact_list, "encounters")):
        names = "crosswalk", "contacts", third_table
        plans = all_plans_of(lambda: job(*map(study.by_subject, names)))
        assert "Bucketed: true" in plans and "Exchange" not in plans
        assert_rows_equal(
            job(*map(study.by_subject, names)), job(*(study[name] for name in names))
        )

    write_parquet(ids(spark, "new"), f"{study_dir}/crosswalk.parquet")
    assert collect_sorted_rows(
        StudyData(spark, str(study_dir)).by_subject("crosswalk")
    ) == [("new",)]


def test_skewed_table_is_not_bucketed(spark, tmp_path):
    visits = spark.range(90_000).selectExpr("string(IF(id % 3 = 0, 0, id)) AS empi")
    write_parquet(visits, f"{tmp_path}/encounters.parquet")
    report = bucket_by_subject(spark, str(tmp_path), 16, ["encounters"])
    assert report == {
        "encounters": {
            "n_rows": 90_000,
            "rows_of_largest_subject": 30_000,
            "bucketed": False,
        }
    }
    assert StudyData(spark, str(tmp_path)).by_subject("encounters").count() == 90_000

"""Test writing and reading the timeline against hand-computed expected rows."""

import datetime as dt
import re

import pytest

from cohortloom.errors import InputError
from cohortloom.layouts import EVENT_LAYOUTS
from cohortloom.plans.subjects.timeline import read_timeline, write_timeline
from tests.builders import CONCEPTS, Chart, ids
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    chart = Chart(spark)
    path = tmp_path_factory.mktemp("timeline")
    write_timeline(
        Chart(spark).visit("earlier run", "1/1/1999").extracts(EVENT_LAYOUTS),
        CONCEPTS,
        str(path),
    )
    chart.visit("1", "12/31/2017 23:00").vital("1", "1/1/2018 1:00", "Pulse", "60").lab(
        "1", "never", "HDL", "50"
    )
    chart.drug("1", "1/1/2018", "Insulin").drug("1", "1/1/2018", "Insulin").visit(
        "1", "3/1/2018 9:30", None
    )
    return path, write_timeline(
        chart.visit("2", "2/1/2018").extracts(EVENT_LAYOUTS), CONCEPTS, str(path)
    )


def test_timeline_keeps_all_rows_with_concept_tags_and_day_ranks(stored):
    path, result = stored
    expected = [
        ("1", "encounters", 2017, "Internal Medicine", None, "listed_clinic", 1, None),
        ("1", "vitals", 2018, "Pulse", "60", None, 2, 1),
        *[
            (
                "1",
                "medications",
                2018,
                "Insulin",
                None,
                "diabetes_drug,insulin,t1_drug",
                2,
                1,
            )
        ]
        * 2,
        ("1", "encounters", 2018, None, None, None, 3, 59),
        ("1", "labs", None, "HDL", "50", "hdl", None, None),
        ("2", "encounters", 2018, "Internal Medicine", None, "listed_clinic", 1, None),
    ]
    assert_rows_equal(result.table.drop("event_at"), expected)
    assert result.report["encounters"] == {"n_rows": 3, "n_subjects": 2}
    assert result.report["diagnoses"] == {"n_rows": 0, "n_subjects": 0}
    assert len(list(path.glob("event_year=*"))) == 3


def test_read_timeline_prunes_year_partitions(spark, stored, plan_of):
    events = read_timeline(
        spark,
        str(stored[0]),
        ids(spark, "1", "1"),
        dt.date(2018, 1, 2),
        dt.date(2018, 3, 1),
    )
    assert collect_sorted_rows(events, "empi", "event_at") == [
        ("1", dt.datetime(2018, 3, 1, 9, 30))
    ]
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2018[^\]]*<= 2018", plan_of(events))


def test_missing_timeline_raises_but_empty_timeline_is_valid(spark, chart, tmp_path):
    with pytest.raises(InputError, match="no timeline"):
        read_timeline(spark, f"{tmp_path}/timeline")
    assert write_timeline(
        chart.extracts(EVENT_LAYOUTS), CONCEPTS, f"{tmp_path}/timeline"
    ).table.isEmpty()

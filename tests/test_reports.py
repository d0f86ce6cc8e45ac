"""Test quality reports, catalogs and lists against hand-computed expected rows."""

import datetime as dt

from cohortloom.layouts import ALL_LAYOUTS, EVENT_LAYOUTS, MEDICATIONS
from cohortloom.operators.measurements import measurements
from cohortloom.plans.ingest.loading import build_file_audit, parse_manifest_entries
from cohortloom.plans.quality import extracts, values
from cohortloom.plans.quality.dates import count_date_formats
from cohortloom.plans.results.data_request import requested_rows
from cohortloom.plans.results.trajectories import build_long_trajectory
from cohortloom.plans.results.typed import build_typed_results
from cohortloom.plans.subjects.follow_up import summarize_follow_up
from cohortloom.plans.variables.summaries import build_file_catalog
from cohortloom.plans.vocabulary.coverage import get_top_unmatched_items
from cohortloom.plans.vocabulary.items import export_item_lists
from tests.builders import CONCEPTS, VARIABLES_SCHEMA, archive, ids, table
from tests.compare import assert_rows_equal, lines_of

at = dt.datetime
FIRST = at(2020, 1, 15)
SECOND = at(2020, 4, 15)
THIRD = at(2020, 7, 15)


def test_delivery_quality_counts_late_undated_and_new_rows(chart):
    for date in ("1/15/2019", "1/14/2019 0:01", "1/14/2019", "1/14/2019", None):
        chart.drug("1", date, "A", delivered_at=FIRST)
    chart.drug("1", "1/14/2019", "A", delivered_at=SECOND).drug(
        "1", "2019-01-14", "A", delivered_at=SECOND
    )
    chart.drug("1", None, None, clinic="A", delivered_at=SECOND).drug(
        "1", None, "A", delivered_at=THIRD
    )
    chart.visit("1", "2/1/2020", delivered_at=SECOND)
    expected = [
        ("medications", FIRST, 5, 1, 2, 4, at(2019, 1, 14), at(2019, 1, 15)),
        ("medications", SECOND, 3, 1, 2, 2, at(2019, 1, 14), at(2019, 1, 14)),
        ("medications", THIRD, 1, 1, 0, 0, None, None),
        ("encounters", SECOND, 1, 0, 0, 1, at(2020, 2, 1), at(2020, 2, 1)),
    ]
    assert_rows_equal(
        extracts.summarize_delivery_quality(chart.extracts(EVENT_LAYOUTS)), expected
    )


def test_coverage_counts_duplicates_and_compares_ids_as_strings(chart):
    chart.add("crosswalk", "7").add("contacts", "7").person("7").lab(
        "7", None, None, None
    ).lab("7", None, None, None)
    chart.visit("007", None).vital("007", None, None, None).drug(
        "007", None, None
    ).diagnosis("8", None, None)
    expected = [
        ("7", 1, 1, 1, 0, 0, 2, 0, 0, False),
        ("007", 0, 0, 0, 1, 1, 0, 1, 0, True),
        ("8", 0, 0, 0, 0, 0, 0, 0, 1, True),
    ]
    assert_rows_equal(
        extracts.count_rows_per_subject(chart.extracts(ALL_LAYOUTS)), expected
    )


def test_results_are_counted_under_first_matching_parse_status(chart):
    for result in (None, " \t", "7.2%", "1e2", " >60", "<", "NaN"):
        chart.lab("1", None, "HBA1C", result).vital("1", None, "eGFR", result)
    actual = values.count_results_by_parse_status(
        measurements(chart["vitals"], chart["labs"], CONCEPTS)
    )
    assert_rows_equal(
        actual, [("hba1c", "Lab", 7, 2, 2, 2, 1), ("egfr", "Phy", 7, 2, 1, 2, 2)]
    )


def test_cross_source_duplicates_require_same_day_and_value(chart):
    chart.vital("1", "1/2/2003", "HbA1c", "7").vital(
        "1", "1/2/2003", "HbA1c", "8"
    ).vital("1", None, "HbA1c", "9")
    for date, result in [
        ("1/2/2003 23:59", "7.0%"),
        ("2003-01-02", "7"),
        ("1/3/2003", "8"),
        (None, "9"),
    ]:
        chart.lab("1", date, "HBA1C", result)
    chart.lab("2", "1/2/2003", "HBA1C", "8").lab("1", "1/2/2003", "EGFR", "8")
    actual = values.find_cross_source_duplicates(
        measurements(chart["vitals"], chart["labs"], CONCEPTS)
    )
    assert_rows_equal(actual, [("1", "hba1c", dt.date(2003, 1, 2), 7.0, 1, 2)])


def test_dates_are_counted_under_fully_matching_format(spark):
    valid = {
        " 1/02/2003\t": (1, at(2003, 1, 2)),
        "3/11/2018 2:30": (2, at(2018, 3, 11, 2, 30)),
        "12/31/1500 23:59:59": (3, at(1500, 12, 31, 23, 59, 59)),
        "1/2/2003 12:00:01 AM": (4, at(2003, 1, 2, 0, 0, 1)),
        "2004-02-29": (5, at(2004, 2, 29)),
        "2018-11-04 01:30": (6, at(2018, 11, 4, 1, 30)),
        "2003-01-02 03:04:05": (7, at(2003, 1, 2, 3, 4, 5)),
        "2003-01-02T03:04:05": (8, at(2003, 1, 2, 3, 4, 5)),
        "2003-01-02 03:04:05.060": (9, at(2003, 1, 2, 3, 4, 5, 60_000)),
        "7/2003": (10, at(2003, 7, 1)),
    }
    invalid = [
        "2/29/2003",
        "001/2/2003",
        "1/2/03",
        "1/2/2003 24:00",
        "1/2/2003 0:00:00 AM",
        "1/2/2003 13:00:00 PM",
    ]
    invalid += [
        "1/2/2003 1:00:00 pm",
        "2003-1-02",
        "2003-01-02 03:04:05.6",
        "13/2003",
        "1/2/2003 x",
        "1/2/0000",
    ]
    dates = table(
        spark, "day string", [(text,) for text in [*valid, *invalid, None, " "]]
    )
    expected = [
        ("day", format_id, 1, timestamp, timestamp)
        for format_id, timestamp in valid.values()
    ]
    assert_rows_equal(
        count_date_formats(dates, ["day"]),
        [*expected, ("day", 0, 2, None, None), ("day", -1, 12, None, None)],
    )


def test_file_audit(spark):
    header = MEDICATIONS.header
    landing_files = {
        "good": [
            f"{header}\r",
            "1||||",
            " ",
            "EMPI|other",
            "EMPIRIC||||",
            "2|",
            "3|||||",
            "3|||||",
        ],
        "late header": ["", header, "1||||"],
        "note": ["call me"],
    }
    manifest = parse_manifest_entries(
        archive(spark, {"one": [" good ", "good", "", "gone"], "two": ["note"]})
    )
    expected = [
        ("good", "Med", 1, 2, 0, 1, 2, 2, 2),
        ("late header", None, 1, 1, 1, 0, 0, 0, 0),
        ("note", None, 0, 0, 1, 0, 0, 0, 1),
    ]
    assert_rows_equal(
        build_file_audit(archive(spark, landing_files), manifest), expected
    )


def test_variable_file_catalog(spark):
    included = [
        "clinical/old/Gluc_a_b.csv",
        "survey/Sleep.csv",
        "demographic/Dob_gluc_bsl.csv",
    ]
    excluded = [
        "Clinical/Gluc_a.csv",
        "demographic/Dob_other.csv",
        "last_records/lastclinical_gluc_bsl.csv",
    ]
    rows = [
        (path, "1", None, None, None) for path in [*included, *excluded, included[0]]
    ] + [(included[0], "01", 1990, 0.0, 1.0)]
    expected = [
        (included[0], "clinical", "Gluc_a_b.csv", "Gluc", 3, 2),
        (included[1], "survey", "Sleep.csv", "Sleep.csv", 1, 1),
        (included[2], "demographic", "Dob_gluc_bsl.csv", "Dob", 1, 1),
    ]
    assert_rows_equal(
        build_file_catalog(table(spark, VARIABLES_SCHEMA, rows)), expected
    )


def test_typed_results_keep_unparseable_rows_and_convert_only_kilograms(chart):
    chart.vital("1", "3/4/2005 6:07", "Weight", "100", units="KiloGrams").vital(
        "1", "?", "Weight", "100", units="kg"
    )
    chart.vital("1", "12/31/2002", "BMI", "20", units="kilogram").lab(
        "1", "2003-01-01", "HBA1C", "7.5% H"
    )
    chart.lab("1", "1/1/2021", "EGFR", ">60").lab("1", "1/1/2021", "NA", "140")
    expected = [
        ("1", "weight", "Phy", at(2005, 3, 4, 6, 7), "03/04/2005", 3, "100", 220.46),
        ("1", "weight", "Phy", None, None, 1, "100", 100.0),
        ("1", "bmi", "Phy", at(2002, 12, 31), "12/31/2002", 1, "20", 20.0),
        ("1", "hba1c", "Lab", at(2003, 1, 1), "01/01/2003", 2, "7.5% H", 7.5),
        ("1", "egfr", "Lab", at(2021, 1, 1), "01/01/2021", 11, ">60", None),
    ]
    assert_rows_equal(
        build_typed_results(chart["vitals"], chart["labs"], CONCEPTS), expected
    )


def test_long_trajectory_keeps_null_statistics(chart):
    results = [
        ("1/1/2000", "20"),
        ("12/31/2002", "24"),
        ("1/1/2001", "Refused"),
        ("1/1/2003", "30"),
    ]
    for date, result in [
        *results,
        ("1/1/2005", None),
        ("12/31/1999", "99"),
        (None, "99"),
    ]:
        chart.vital("1", date, "BMI", result).vital("1", date, "bmi", "99")
    stats_by_period = {
        1: (22.0, 8**0.5, 20.0, 24.0, 3.0),
        2: (30.0, None, 30.0, 30.0, 1.0),
        3: (None, None, None, None, 1.0),
    }
    expected = [
        ("1", period, f"Period_{period}", attr, value)
        for period, stats in stats_by_period.items()
        for attr, value in zip(["Mean", "SD", "Min", "Max", "Nobs"], stats)
    ]
    assert_rows_equal(build_long_trajectory(chart["vitals"]), expected)


def test_unmatched_items_are_ranked_by_row_count_then_name(chart):
    for empi, item in [
        ("1", "k"),
        ("1", "k"),
        ("1", "NA"),
        ("2", "NA"),
        ("1", "ZN"),
        ("1", None),
        ("1", "HDL"),
    ]:
        chart.lab(empi, None, item, "1")
    chart.lab("1", None, "GLU", "1", specimen_type="urine").lab(
        "2", None, "GLU", "1", specimen_type="blood"
    )
    chart.drug("1", None, "Aspirin").drug("1", None, "Metformin")
    actual = get_top_unmatched_items(
        {name: chart[name] for name in ("labs", "medications")}, CONCEPTS, size=3
    )
    expected = [
        ("labs", 1, "NA", 2, 2),
        ("labs", 2, "k", 2, 1),
        ("labs", 3, "GLU", 1, 1),
    ]
    assert_rows_equal(actual, [*expected, ("medications", 1, "Aspirin", 1, 1)])


def test_item_lists_are_written_per_table_and_report_omitted_items(chart, tmp_path):
    for item in ("Aspirin", "Aspirin", " aspirin", None, "two\nlines"):
        chart.drug("1", None, item)
    result = export_item_lists(
        {name: chart[name] for name in ("labs", "medications")}, str(tmp_path)
    )
    assert sorted(lines_of(tmp_path / "source_table=medications")) == [
        " aspirin",
        "Aspirin",
    ]
    assert (tmp_path / "source_table=labs").is_dir() and lines_of(
        tmp_path / "source_table=labs"
    ) == []
    assert result.table.count() == 4 and result.report == {"unlisted_items": 2}


def test_follow_up_counts_full_days_and_breaks_ties_by_table_name(chart):
    chart.visit("1", "1/1/2010 12:00").vital("1", "1/3/2010 11:59", "BMI", "1").lab(
        "1", "1/3/2010 11:59", "K", "1"
    )
    chart.drug("1", "1/3/2010", "A").diagnosis("1", None, "A").diagnosis(
        "2", "5/6/2007", "A"
    ).drug("undated", "?", "A")
    expected = [
        ("1", at(2010, 1, 1, 12), at(2010, 1, 3, 11, 59), "labs", 1, 2),
        ("2", at(2007, 5, 6), at(2007, 5, 6), "diagnoses", 0, 1),
    ]
    assert_rows_equal(summarize_follow_up(chart.extracts(EVENT_LAYOUTS)), expected)


def test_request_ending_at_midnight_excludes_rest_of_last_day(spark, chart):
    chart.add("crosswalk", "1", subject_id="S1").add(
        "crosswalk", "2", subject_id="S2"
    ).add("crosswalk", "unlisted")
    dates = [
        ("1", "12/31/2018"),
        ("2", "12/31/2018 0:01"),
        ("2", "12/31/2017"),
        ("unregistered", "1/1/2018"),
    ]
    for empi, date in dates:
        chart.lab(empi, date, "HBA1C", date)
    sources = (
        chart["crosswalk"],
        chart["vitals"],
        chart["labs"],
        ids(spark, "1", "1", "2", "unregistered"),
        CONCEPTS,
    )
    for end, last_result in [
        (dt.date(2018, 12, 31), "12/31/2018 0:01"),
        (at(2018, 12, 31), None),
    ]:
        actual = requested_rows(*sources, ["hba1c"], end=end).select(
            "measure", "subject_id", "result_value"
        )
        assert_rows_equal(
            actual, [("hba1c", "S1", "12/31/2018"), ("hba1c", "S2", last_result)]
        )

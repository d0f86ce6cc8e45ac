"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortloom.errors import InputError
from cohortloom.functions import clinical, logic, numbers, terms, text, times
from tests.builders import table

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(value,) for value in values])
        .select(function("x"))
        .collect()
    ]


def assert_column_results(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_to_number_parses_only_finite_decimal_strings(spark):
    valid = {
        "7.1": 7.1,
        "1e2": 100.0,
        "-7.": -7.0,
        ".5": 0.5,
        " \t+3\r\n": 3.0,
        "0": 0.0,
    }
    invalid = [
        ">60",
        "7d",
        "7f",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        ".",
        "1.2.3",
        "0x10",
        "٣",
        "7 1",
        "",
        None,
    ]
    assert_column_results(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_clean_number_strips_letters_and_percent_signs(spark):
    expected = {
        "7.2%": 7.2,
        "6.5 H": 6.5,
        ">14": None,
        "A1c": 1.0,
        "A1c 6.5": None,
        "1e2": 12.0,
        "Refused": None,
    }
    assert_column_results(spark, numbers.clean_number, expected)


def test_clamp_preserves_null(spark):
    assert_column_results(
        spark,
        lambda x: numbers.clamp(x, 1.0, 2.0),
        {0.0: 1.0, 1.5: 1.5, 3.0: 2.0, None: None},
        "double",
    )


def test_parse_time_accepts_us_and_iso_formats(spark):
    valid = {
        "1/2/2003": dt.datetime(2003, 1, 2),
        " 01/02/2003 4:05\t": dt.datetime(2003, 1, 2, 4, 5),
        "12/31/2018 23:59:58": dt.datetime(2018, 12, 31, 23, 59, 58),
        "2/29/2020": dt.datetime(2020, 2, 29),
        "2003-01-02": dt.datetime(2003, 1, 2),
        "2003-01-02T04:05:06": dt.datetime(2003, 1, 2, 4, 5, 6),
        "2003-01-02 04:05:06\r": dt.datetime(2003, 1, 2, 4, 5, 6),
    }
    out_of_range = [
        "2/30/2003",
        "2/29/2019",
        "13/25/2016",
        "00/00/0000",
        "1/1/0000",
        "1/2/2003 24:00",
        "1/2/2003 1:60",
    ]
    unsupported = [
        "06/2014",
        "1/2/03",
        "2003-1-2",
        "2003-01-02 04:05",
        "2003-01-02T04:05:06Z",
        "2003",
        "today",
        "",
    ]
    assert_column_results(
        spark,
        times.parse_time,
        valid | dict.fromkeys([*out_of_range, *unsupported, "1/2/2003\nx", None]),
    )


def test_custom_formats_are_tried_in_order_and_override_defaults(spark):
    formats = ["d/M/yyyy", "M/d/yyyy", "dd MMM yyyy h:mm a", "yyyyMMdd"]
    expected = {
        "1/5/2018": dt.datetime(2018, 5, 1),
        "1/15/2018": dt.datetime(2018, 1, 15),
        "11 Mar 2018 2:30 AM ": dt.datetime(2018, 3, 11, 2, 30),
        "20180105": dt.datetime(2018, 1, 5),
        "2018-01-05": None,
    }
    assert_column_results(
        spark, lambda column: times.parse_time(column, formats), expected
    )
    expected_normalized = {
        "1/5/2018": "2018-05-01 00:00:00",
        "2018-01-05": "2018-01-05",
        "unknown": "unknown",
    }
    assert_column_results(
        spark,
        lambda column: times.normalize_timestamp_string(column, formats),
        expected_normalized,
    )
    expected_formatted = {
        dt.datetime(2018, 3, 11, 2, 30): "11 Mar 2018 2:30 AM",
        None: None,
    }
    assert_column_results(
        spark,
        lambda column: times.format_time(column, formats[2]),
        expected_formatted,
        "timestamp_ntz",
    )
    for invalid_format in ("M/d/yy", "HH:mm"):
        with pytest.raises(InputError, match="date format"):
            times.parse_time("text", [invalid_format])


def test_parse_time_preserves_time_in_session_time_zone_dst_gap(spark):
    assert_column_results(
        spark, times.parse_time, {"3/11/2018 2:30": dt.datetime(2018, 3, 11, 2, 30)}
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.datetimes(dt.datetime(1000, 1, 1)), min_size=30, max_size=60))
def test_timestamps_round_trip_through_strings(spark, timestamps):
    timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    month_first = [
        f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M:%S}" for ts in timestamps
    ]
    assert (
        apply_column_function(
            spark,
            times.parse_time,
            [*month_first, *(ts.isoformat() for ts in timestamps)],
        )
        == timestamps * 2
    )


def test_full_days_between_counts_24_hour_intervals_across_dst(spark):
    start = times.timestamp_ntz_literal(dt.datetime(2018, 3, 11, 2, 30))
    expected = {
        "4/10/2018 2:29": 29,
        "4/10/2018 2:30": 30,
        "3/11/2018 2:30": 0,
        "never": None,
    }
    assert_column_results(
        spark, lambda x: times.full_days_between(start, times.parse_time(x)), expected
    )


def test_is_before_is_strict_and_false_for_null(spark):
    cutoff = times.timestamp_ntz_literal(dt.date(2010, 1, 1))
    expected = {"12/31/2009": True, "1/1/2010": False, None: False}
    assert_column_results(
        spark, lambda x: times.is_before(times.parse_time(x), cutoff), expected
    )


def test_periods(spark):
    expected = {
        None: 1,
        -2_147_483_648: 1,
        1999: 1,
        2002: 1,
        2003: 2,
        2004: 2,
        2005: 3,
        2020: 10,
        2021: 11,
    }
    assert_column_results(spark, times.period_of_year, expected, "int")
    assert_column_results(
        spark,
        lambda x: times.period_of_year(x, origin=2010, width=5),
        {2015: 1, 2016: 2},
        "int",
    )
    assert_column_results(spark, times.period_label, {3: "Period_3"}, "int")
    assert_column_results(
        spark,
        times.period_number,
        {"r_period_10": 10, "Period_2_of_3": 2, "none": None},
    )
    assert_column_results(
        spark,
        lambda x: times.date_text(times.parse_time(x)),
        {"1/2/2003 23:59": "01/02/2003", "x": None},
    )


def test_only_spelled_out_kilograms_are_converted(spark):
    units = ["Kilograms", "KILOGRAM", "kg", "kilogram ", None]
    pounds = apply_column_function(
        spark, lambda x: clinical.to_pounds(lit(120.0), x), units
    )
    assert pounds == pytest.approx([264.552, 264.552, 120, 120, 120])


def test_hba1c_bands(spark):
    assert_column_results(
        spark, clinical.hba1c_band, {5.6: 0, 5.7: 1, 6.4: 1, 6.5: 2, None: -9}, "double"
    )


def test_egfr_matches_reference_values(spark):
    cases = {
        ("Male", "White", 50.0, 0.9): 99.2388,
        ("Male", "White", 50.0, 0.5): 126.3568,
        ("Male", "BLACK or other", 50.0, 0.9): 115.0178,
        ("Female", "Black", 50.0, 0.9): 86.4086,
        ("Female", "White", 50.0, 0.9): 74.5545,
        ("Female", None, 50.0, 0.5): 112.8510,
        ("female", "Black", 50.0, 0.9): 99.2388,
        (None, "Black", 50.0, 0.9): 99.2388,
        ("Male", "White", None, 0.9): None,
        ("Male", "White", 50.0, None): None,
        ("Male", "White", 50.0, 0.0): None,
        ("Male", "White", 50.0, -1.0): None,
    }
    subjects_df = table(
        spark, "gender string, race string, age double, creatinine double", cases
    )
    actual = subjects_df.select(
        F.round(clinical.egfr("creatinine", "age", "gender", "race"), 4)
    ).collect()
    assert [row[0] for row in actual] == list(cases.values())


def test_flag_treats_null_as_false(spark):
    assert_column_results(
        spark,
        lambda x: logic.flag(col(x) >= 30, col(x) < 10),
        {30.0: 1, 29.9: 0, 9.0: 1, None: 0},
        "double",
    )


def test_text_helpers(spark):
    assert_column_results(
        spark, text.strip, {" \t a b\r\n\f\v": "a b", "\xa0a": "\xa0a", None: None}
    )
    assert_column_results(spark, text.is_blank, {" \t": True, None: True, " a": False})
    expected_matches = {"A.B": True, "axb": False, "a.b\n": False, None: False}
    assert_column_results(
        spark, lambda x: text.equals_ignoring_case(x, ["a.b"]), expected_matches
    )
    assert_column_results(
        spark,
        text.file_label,
        {"a_b/Gluc_x_y.csv": "Gluc", "a_b/Pulse.csv": "Pulse.csv"},
    )


def test_exact_terms_match_the_whole_field(spark):
    assert_column_results(
        spark,
        lambda x: terms.match_exact(x, {"BMI"}),
        {"BMI": True, "bmi": False, "BMI ": False, "BMI pct": False},
    )
    assert_column_results(spark, lambda x: terms.match_exact(x, set()), {"BMI": False})


@pytest.mark.parametrize(
    "patterns",
    [
        ["insulin", "aspart"],
        [r"\w+gliptin", "(sim|pra)vastatin", "métformine"],
        ["pro|lin", "aspartame"],
        ["(?:sita|lina)gliptin", "pravastatin (2.)", "[(]x|nsulin[)]?"],
        [r"(a)\1", r"(b)\1", "(?-i:ASPART)"],
        [],
    ],
)
def test_combined_regex_is_equivalent_to_individual_patterns(spark, patterns):
    fields = [
        "INSULIN ASPART",
        "Insulin-free aspartame",
        "Proinsulin",
        "éinsulin",
        "insulin_x",
        "aspart",
    ]
    fields += [
        "Sitagliptin",
        "gliptin",
        "PRAVASTATIN 20",
        "MÉTFORMINE",
        "aa",
        "bb",
        "ba",
        "a\ninsulin",
    ]
    expected = [
        any(re.search(rf"\b{term}\b", field, re.IGNORECASE) for term in patterns)
        for field in fields
    ]
    assert (
        apply_column_function(spark, lambda x: terms.match_pattern(x, patterns), fields)
        == expected
    )


def test_pattern_matches_at_end_of_long_field(spark):
    assert apply_column_function(
        spark,
        lambda x: terms.match_pattern(x, ["insulin"]),
        ["note " * 50_000 + "insulin"],
    ) == [True]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0123456789.eE+- ", max_size=6), min_size=100, max_size=200))
def test_to_number_matches_python_float_on_numeric_characters(spark, values):
    def parse_finite_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert apply_column_function(spark, numbers.to_number, values) == [
        parse_finite_float(value) for value in values
    ]

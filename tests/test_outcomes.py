"""Test population summaries and analysis tables against hand-computed expected rows."""

import datetime as dt
import hashlib
import math
import random

import pytest
from pyspark.sql.functions import rand

from cohortloom.functions.probability import chi_square_p_value
from cohortloom.plans.cohorts.sampling import stratified_sample
from cohortloom.plans.diabetes.evidence import build_period_evidence
from cohortloom.plans.diabetes.status import (
    unpivot_carried_status,
    count_by_rule,
    summarize_status_by_subject,
    pivot_status,
)
from cohortloom.plans.outcomes import population
from cohortloom.plans.outcomes.associations import (
    compute_code_associations,
    with_q_values,
)
from cohortloom.plans.variables import panel
from cohortloom.plans.variables.subjects import select_subject_rows, build_subject_table
from cohortloom.plans.variables.summaries import select_study_rows
from tests.builders import CONCEPTS, VARIABLES_SCHEMA, table
from tests.compare import assert_rows_equal, lines_of, collect_sorted_rows

HISTORIES = {
    "onset": {1: 0.0, 2: 1.0, 3: 2.0, 4: 1.5},
    "case from the start": {2: 2.0, 3: 2.0},
    "gap": {1: 1.5, 4: 1.0},
    "once": {3: 0.0},
    "after the study": {11: 0.0, 12: 2.0},
}


def make_status_df(spark, histories: dict[str, dict[int, float]]):
    rows = [
        (empi, period, code)
        for empi, codes in histories.items()
        for period, code in codes.items()
    ]
    return table(spark, "empi string, period int, t2dcase double", rows)


def clinical(spark, rows):
    return select_study_rows(
        table(
            spark,
            VARIABLES_SCHEMA,
            [(f"clinical/{label}_a.csv", *rest) for label, *rest in rows],
        )
    )


@pytest.fixture
def status(spark):
    return make_status_df(spark, HISTORIES)


def test_prevalence_is_cumulative_and_uses_latest_gender(status, chart):
    chart.person("onset", "Male", delivered_at=dt.datetime(2019, 1, 1)).person(
        "onset", "Female"
    ).person("onset", None)
    chart.person("gap", "F").person("gap", "Female").person("once", None)
    expected = [
        (1, True, None, 2, 0, 0.0),
        (1, False, "Female", 2, 0, 0.0),
        (2, True, None, 3, 1, 1 / 3),
        (2, False, "Female", 2, 0, 0.0),
        (2, False, None, 1, 1, 1.0),
        (3, True, None, 4, 2, 0.5),
        (3, False, "Female", 2, 1, 0.5),
        (3, False, None, 2, 1, 0.5),
    ]
    assert_rows_equal(
        population.prevalence(status, chart["demographics"], n_periods=3), expected
    )


def test_incidence_counts_from_period_after_first_evidence(status):
    assert_rows_equal(
        population.incidence(status),
        [(2, 2, 0, 0.0), (3, 2, 1, 0.5), (4, 1, 0, 0.0), (12, 1, 1, 1.0)],
    )


def test_transitions_skip_gaps_and_count_distinct_subjects(spark):
    histories = {
        "1": {1: 0.0, 2: 0.0, 7: 0.0, 8: 2.0},
        "2": {3: 0.0, 4: 0.0},
        "3": {1: 2.0, 9: 1.5},
        "4": {1: 1.0},
    }
    expected = [(0.0, 0.0, 3, 2, 0.75), (0.0, 2.0, 1, 1, 0.25), (2.0, 1.5, 1, 1, 1.0)]
    assert_rows_equal(
        population.count_status_transitions(make_status_df(spark, histories)), expected
    )


def test_characteristics_ignore_null_flags_and_values(spark, status):
    rows = [
        ("onset", 7.0, 1, 1, None),
        ("case from the start", 12.0, 0, None, 1),
        ("after the study", 8.0, 1, None, 1),
    ]
    rows += [
        ("gap", None, None, None, None),
        ("no status", 5.0, 1, None, None),
        ("none either", 5.5, 0, None, None),
    ]
    phenotypes_df = table(
        spark,
        "empi string, max_a1c double, obese int, ckd_60 int, statin_ever int",
        rows,
    )
    expected = [
        (2.0, 3, 2, 1, 2, 9.0, 8.0),
        (1.5, 1, 0, 0, 0, None, None),
        (None, 2, 1, 0, 0, 5.25, 5.25),
    ]
    assert_rows_equal(
        population.summarize_characteristics(phenotypes_df, status), expected
    )


def test_pivot_status_and_unpivot_carried_status(status):
    observed_and_carried = {
        "onset": ((0.0, 1.0, 2.0, 1.5), (0.0, 1.0, 2.0, 2.0)),
        "case from the start": ((None, 2.0, 2.0, None), (None, 2.0, 2.0, 2.0)),
        "gap": ((1.5, None, None, 1.0), (1.5, 1.5, 1.5, 1.5)),
        "once": ((None, None, 0.0, None), (None, None, 0.0, 0.0)),
        "after the study": ((None,) * 4, (None,) * 4),
    }
    wide_df = pivot_status(status, n_periods=4)
    assert_rows_equal(
        wide_df,
        [
            (empi, *observed, *carried)
            for empi, (observed, carried) in observed_and_carried.items()
        ],
    )
    expected_long = [
        (empi, *period_status)
        for empi, (_, carried) in observed_and_carried.items()
        for period_status in enumerate(carried, 1)
    ]
    assert_rows_equal(unpivot_carried_status(wide_df), expected_long)


def test_rule_counts(chart):
    for date in ("1/1/2003", "1/1/2005"):
        chart.lab("by drug", date, "HBA1C", "7").drug("by drug", date, "Metformin")
    chart.lab("by two", "1/1/2003", "HBA1C", "7").drug(
        "by two", "1/1/2003", "Metformin"
    )
    chart.lab("by two", "1/1/2005", "HBA1C", "6.5").diagnosis(
        "by two", "1/1/2005", "E11"
    )
    chart.lab("by drug", "1/1/2001", "HBA1C", "5.7").lab(
        "by none", "1/1/2001", "HBA1C", "5.6"
    )
    expected = [
        (1, 2.0, 0, 0, 0),
        (2, 2.0, 0, 0, 0),
        (3, 2.0, 1, 1, 0),
        (4, 2.0, 3, 2, 1),
        (5, 1.0, 1, 1, 1),
    ]
    assert_rows_equal(
        count_by_rule(build_period_evidence(chart.records, CONCEPTS)), expected
    )


def test_stratified_sample_is_reproducible_from_subject_ids(spark):
    case_ids = [str(number) for number in range(30)]
    subjects_df = summarize_status_by_subject(
        make_status_df(
            spark, dict.fromkeys(case_ids, {1: 2.0, 2: 0.0}) | {"alone": {1: 1.0}}
        )
    )
    sampled_ids = sorted(
        case_ids, key=lambda empi: hashlib.sha256(f"review:{empi}".encode()).hexdigest()
    )[:25]
    expected = [(2.0, rank, empi, 30) for rank, empi in enumerate(sampled_ids, 1)]
    assert_rows_equal(
        stratified_sample(subjects_df, "top_status"), [*expected, (1.0, 1, "alone", 1)]
    )


def test_analysis_table_carries_status_forward_from_periods_without_variables(
    spark, status
):
    rows = [
        ("Gluc", "onset", 2001, -5.0, 90.0),
        ("Gluc", "onset", 2002, 5.0, 100.0),
        ("BMI", "onset", 2002, 0.0, None),
    ]
    rows += [
        ("HDL", "onset", 2009, None, 40.0),
        ("hdl", "onset", 2005, 0.0, 1.0),
        ("Gluc", "onset", 1999, 0.0, 1.0),
    ]
    rows += [("Trig", "once", 2004, 0.0, 150.0)]
    expected = [
        ("onset", 1, 95.0, None, None, None, None, 3, 2001, 0.0),
        ("onset", 5, None, None, None, 40.0, None, 1, 2001, 2.0),
        ("once", 2, None, None, None, None, 150.0, 1, None, None),
    ]
    assert_rows_equal(
        panel.build_analysis_table(clinical(spark, rows), status), expected
    )


def test_assigns_case_groups_and_exports_id_lists(spark, status, tmp_path):
    baseline_years = {
        "onset": 2004,
        "case from the start": 2003,
        "once": 2000,
        "no status": 2010,
    }
    clinical_df = clinical(
        spark,
        [("Gluc", empi, year, 0.0, 90.0) for empi, year in baseline_years.items()],
    )
    expected = [
        ("onset", 2, 3, "incident"),
        ("case from the start", 2, 2, "prevalent"),
        ("once", 1, None, "noncase"),
        ("no status", 5, None, "noncase"),
    ]
    assert_rows_equal(
        panel.export_case_groups(clinical_df, status, str(tmp_path)).table, expected
    )
    exported_ids = [
        sorted(lines_of(tmp_path / f"case_group={group}"))
        for group in panel.CASE_GROUPS
    ]
    assert exported_ids == [
        ["case from the start"],
        ["onset"],
        [],
        ["no status", "once"],
    ]
    suspicious_df = panel.case_groups(
        clinical(spark, [("Gluc", "gap", 2020, 0.0, 90.0)]), status
    )
    assert collect_sorted_rows(suspicious_df) == [("gap", 10, None, "suspicious")]


def test_trajectories_span_baseline_to_onset_or_last_record(spark):
    groups = [
        ("a", 2, 4, "incident"),
        ("b", 1, 3, "incident"),
        ("c", 1, None, "noncase"),
        ("p", 2, 2, "prevalent"),
    ]
    groups += [("never seen", 1, None, "noncase")]
    groups = table(
        spark,
        "empi string, baseline_period int, first_case_period int, case_group string",
        groups,
    )
    record_times_df = table(
        spark,
        "empi string, time timestamp_ntz",
        [("c", dt.datetime(year, 1, 1)) for year in (2001, 2006)],
    )
    measurements = [
        ("a", 2001, 1.0),
        ("a", 2003, 20.0),
        ("a", 2007, 30.0),
        ("a", 2008, 34.0),
        ("a", 2009, 1.0),
    ]
    measurements += [
        ("b", 2003, None),
        ("b", 2005, 26.0),
        ("c", 2003, 22.0),
        ("c", 2007, 1.0),
    ]
    measurements += [("p", 2003, 1.0), ("never seen", 2001, 1.0)]
    clinical_df = clinical(
        spark, [("BMI", empi, year, 0.0, value) for empi, year, value in measurements]
    )
    expected = [
        ("BMI", "incident", 0, 2, 29.0, 18**0.5, 29.0),
        ("BMI", "incident", 2, 1, 20.0, None, 20.0),
        ("BMI", "noncase", 1, 1, 22.0, None, 22.0),
    ]
    assert_rows_equal(
        panel.summarize_pre_onset_trajectories(clinical_df, groups, record_times_df),
        expected,
    )


def test_subject_table_selects_whole_records_and_breaks_ties_nulls_last(spark):
    files = {
        "demographic/Dob_gluc_bsl.csv": [
            (None, -99.0, None),
            (1950, None, None),
            (1950, 7.0, None),
            (1951, 1.0, None),
        ],
        "demographic/Dod_gluc_bsl.csv": [(1940, None, None)],
        "demographic/Dod_other.csv": [(1900, 0.0, None)],
        "last_records/LastClinical_gluc_bsl.csv": [
            (2020, None, None),
            (2020, -1.0, None),
            (2019, 9.0, None),
        ],
        "survey/Exercise_a.csv": [
            (2001, 0.0, None),
            (2001, None, 1.0),
            (None, 2.0, 1.0),
            (2005, 2.0, 3.0),
        ],
        "survey/Exercise_b.csv": [
            (2005, -2.0, 5.0),
            (2005, -2.0, 4.0),
            (2002, 3.0, 1.0),
        ],
    }
    rows = [
        (path, "1", *record) for path, records in files.items() for record in records
    ]
    rows += [
        ("survey/Diet_a.csv", "2", 2001, 0.0, 1.0),
        ("clinical/Sleep_a.csv", "3", 2001, 0.0, 1.0),
    ]
    expected = [
        ("1", 1950, 7.0, 1940, None, 2020, -1.0, 2005, -2.0, 4.0, None, None, None),
        ("2", *[None] * 12),
    ]
    assert_rows_equal(
        build_subject_table(select_subject_rows(table(spark, VARIABLES_SCHEMA, rows))),
        expected,
    )


def test_chi_square_p_value(spark):
    statistics = [0.0, 1e-12, 0.3, 3.841458820694124, 8.999, 9.0, 25.0, 400.0, 1e9]
    p_values_df = table(spark, "x double", [(x,) for x in [*statistics, None]]).select(
        "x", chi_square_p_value("x")
    )
    expected = {
        x: pytest.approx(math.erfc((x / 2) ** 0.5), rel=1e-11, abs=0)
        for x in statistics
    }
    assert dict(p_values_df.collect()) == expected | {None: None}


def test_q_values_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    p_values = sorted(round(rng.random() ** 3, 2) for _ in range(300))
    scaled_p_values = [
        p_value * len(p_values) / rank for rank, p_value in enumerate(p_values, 1)
    ]
    expected = [
        (p_value, min(scaled_p_values[index:]))
        for index, p_value in enumerate(p_values)
    ] + [(None, None)] * 50
    p_values_df = table(spark, "p_value double", [row[:1] for row in expected]).orderBy(
        rand(1)
    )
    assert_rows_equal(with_q_values(p_values_df), expected)


def test_associations_are_pooled_over_strata(spark, chart):
    # 2x2 contingency table per stratum: cases with and without the code, then controls with and without it.
    counts = {
        ("Female", "50"): (3, 1, 1, 3),
        ("Male", "59"): (1, 1, 1, 2),
        ("Male", "60"): (1, 0, 0, 0),
    }
    histories = {"doubtful": {1: 1.5}, "undiagnosed": {1: 2.0}}
    for (gender, age), cell_counts in counts.items():
        for cell, empi in (
            (cell, f"{gender} {age} {cell} {i}")
            for cell in range(4)
            for i in range(cell_counts[cell])
        ):
            chart.person(empi, gender, age).diagnosis(empi, None, "everyone")
            for _ in range(2):
                chart.diagnosis(empi, None, None if cell % 2 else "I10")
            histories[empi] = [{1: 2.0, 2: 0.0}, {1: 2.0}, {1: 0.0}, {}][cell]
    chart.person("doubtful").diagnosis("doubtful", None, "theirs")
    chart.person("undiagnosed").diagnosis("no age", None, "I10")

    chi_square = (1 + 1 / 5) ** 2 / (
        4 * 4 * 4 * 4 / (64 * 7) + 2 * 3 * 2 * 3 / (25 * 4)
    )
    p_value = math.erfc((chi_square / 2) ** 0.5)
    expected_i10 = (
        "I10",
        5,
        2,
        (9 / 8 + 2 / 5) / (1 / 8 + 1 / 5),
        chi_square,
        p_value,
        p_value,
    )
    associations_df = compute_code_associations(
        chart["demographics"], chart["diagnoses"], make_status_df(spark, histories)
    )
    assert_rows_equal(
        associations_df, [expected_i10, ("everyone", 7, 7, None, None, None, None)]
    )

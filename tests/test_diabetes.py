"""Synthetic patient histories with hand-computed results for every status rule and reason code."""

import csv
import datetime as dt

import pytest
from pyspark.sql.functions import col

from cohortloom.errors import InputError
from cohortloom.operators.concepts import Concepts
from cohortloom.plans.diabetes.cohort import build_cohort_table, deliver_cohort
from cohortloom.plans.diabetes.evidence import build_period_evidence
from cohortloom.plans.diabetes.status import (
    RULES,
    TYPE_2,
    Rule,
    compare_with_legacy,
    compute_period_status,
)
from tests.builders import CONCEPTS, TERMS, Chart, ids
from tests.compare import lines_of, collect_sorted_rows

# Two dates in period 3 (the period under test) and two in period 2.
DAY = "1/1/2005"
LATER = "6/1/2006"
PAST = "1/1/2003"
PAST_LATER = "6/1/2004"

# Each value holds the events, the expected (status, reason) and the expected legacy (status, reason).
HISTORIES = {
    "both drugs, type 2 first": (
        [("dx2", DAY), ("rx2", DAY), ("rx1", LATER)],
        (2, 8),
        (2, 8),
    ),
    "both drugs on one day": (
        [("dx2", DAY), ("rx2", DAY), ("rx1", DAY)],
        (2, 8),
        (2, 8),
    ),
    "confirmed by physician": (
        [("physician", DAY), ("physician", DAY), ("rx1", DAY)],
        (2, 8),
        (1.5, 3),
    ),
    "one physician entry": (
        [("physician", DAY), ("dx2", DAY), ("rx1", DAY)],
        (1.5, 3),
        (1.5, 3),
    ),
    "diagnosis and HbA1c": ([("dx2", DAY), ("6.5", DAY)], (2, 8), (2, 8)),
    "drug and HbA1c": ([("rx2", DAY), ("7.0%", DAY)], (2, 8), (1.5, 1)),
    "prediabetic": ([("5.7", DAY)], (1, 8), (1.5, 1)),
    "type 1 diagnosis only": ([("dx1", DAY), ("6.0", DAY)], (1, 8), (1, 8)),
    "normal": ([("5.0", DAY)], (0, 8), (1.5, 6)),
    "unreadable": ([("Refused", DAY)], (0, 8), (1.5, 6)),
    "typical type 2": ([("dx2", DAY), ("rx2", DAY), ("8.0", DAY)], (1.5, 1), (1.5, 1)),
    "type 1 diagnosed first": ([("dx1", DAY), ("dx2", LATER)], (1.5, 2), (1.5, 2)),
    "type 1 drug first": (
        [("dx2", DAY), ("rx1", DAY), ("rx2", LATER)],
        (1.5, 3),
        (1.5, 3),
    ),
    "type 1 drug only": ([("rx1", DAY)], (1.5, 4), (1.5, 4)),
    "type 2 drug only": ([("rx2", DAY)], (1.5, 5), (1.5, 5)),
    "earlier diagnoses": (
        [("dx1", PAST), ("dx2", PAST_LATER), ("5.0", DAY)],
        (1.5, 6),
        (1.5, 6),
    ),
    "earlier drugs": (
        [("rx1", PAST), ("rx2", PAST_LATER), ("5.0", DAY)],
        (1.5, 7),
        (1.5, 6),
    ),
    "excluded insulin": (
        [("emergency", DAY), ("sweetener", DAY), ("5.0", DAY)],
        (0, 8),
        (1.5, 6),
    ),
}


@pytest.fixture(scope="module")
def histories(spark):
    chart = Chart(spark)
    drugs = {
        "rx1": "Insulin",
        "rx2": "Metformin",
        "emergency": "Insulin",
        "sweetener": "Insulin-free ASPARTAME",
    }
    diagnoses = {
        "dx1": ("E10", "ICD"),
        "dx2": ("E11", "ICD"),
        "physician": ("E11", "Oncall"),
    }
    for empi, (events, _, _) in HISTORIES.items():
        for event, date in events:
            if event in drugs:
                chart.drug(
                    empi,
                    date,
                    drugs[event],
                    clinic="EMERGENCY" if event == "emergency" else None,
                )
            elif event in diagnoses:
                chart.diagnosis(
                    empi, date, diagnoses[event][0], code_type=diagnoses[event][1]
                )
            else:
                chart.lab(empi, date, "HBA1C", event)
    return chart.records


def collect_period_3(df, *columns):
    return {
        empi: tuple(values)
        for empi, *values in collect_sorted_rows(
            df.filter("period = 3"), "empi", *columns
        )
    }


def test_status_and_reason(histories):
    actual = collect_period_3(
        compute_period_status(histories, CONCEPTS), "t2dcase", "suspicious_unknown"
    )
    assert actual == {empi: expected for empi, (_, expected, _) in HISTORIES.items()}


def test_legacy_status_and_reason(histories):
    actual = collect_period_3(
        compare_with_legacy(build_period_evidence(histories, CONCEPTS)),
        "legacy_t2dcase",
        "legacy_reason",
    )
    assert actual == {
        empi: expected_legacy for empi, (_, _, expected_legacy) in HISTORIES.items()
    }


def test_custom_rule_is_applied(histories):
    rules = [
        *RULES,
        Rule(TYPE_2, present=["t2_diagnosis", "t2_drug"], absent=["t1_drug"]),
    ]
    assert collect_period_3(
        compute_period_status(histories, CONCEPTS, rules=rules), "t2dcase"
    )["typical type 2"] == (2,)


def test_undated_rows_map_to_first_period_and_are_not_counted(chart):
    chart.diagnosis("1", None, "E11", code_type="lmr").diagnosis(
        "1", "soon", "E11", code_type="LMR"
    )
    chart.diagnosis("1", "1/1/1997", "E11", code_type="LMR ").lab(
        "1", None, "HBA1C", "see note"
    )
    evidence_df = build_period_evidence(chart.records, CONCEPTS)
    columns = (
        "period",
        "t2ddx_count",
        "physcndia_sum",
        "physcn_flg",
        "hba1c_count",
        "hba1c_flg",
        "t2ddxdt_min",
    )
    assert collect_sorted_rows(evidence_df, *columns) == [
        (1, 1, 2, True, 0, -9, dt.datetime(1997, 1, 1))
    ]


@pytest.fixture
def study(spark, chart):
    chart.lab("9", PAST, "HBA1C", "6.0").lab("9", DAY, "HBA1C", "5.0").drug(
        "9", "1/1/2010", "Metformin"
    )
    chart.lab("10", "1/1/2021", "HBA1C", "6.0").lab("outsider", DAY, "HBA1C", "6.0")
    for empi, subject_id in [
        ("9", "S2"),
        ("9", None),
        ("9", "S1"),
        ("outsider", "S3"),
        ("no evidence", "S4"),
    ]:
        chart.add("crosswalk", empi, subject_id=subject_id)
    return chart["crosswalk"], chart.records, ids(spark, "9", "9", "10", "no evidence")


def test_cohort_output_is_dense_sorted_and_limited_to_members(study, tmp_path):
    result = deliver_cohort(*study, CONCEPTS, str(tmp_path / "out"))
    rows = list(csv.DictReader(lines_of(tmp_path / "out")))

    expected_keys = [("10", period) for period in range(1, 12)] + [
        ("9", period) for period in range(1, 11)
    ]
    assert [(row["empi"], int(row["period"])) for row in rows] == expected_keys
    assert [row["rt2dcase"] for row in rows] == [""] * 12 + ["1.0"] * 3 + ["1.5"] * 6
    assert [int(row["period"]) for row in rows if row["subject_id"] == "S1"] == [
        2,
        3,
        5,
    ]
    assert result.report["t2dcase"]["by_code"] == {0: 1, 1: 2, 1.5: 1}
    assert result.report["rt2dcase"]["known_by_period"] == {
        1: 0,
        **dict.fromkeys(range(2, 11), 1),
        11: 0,
    }


def test_legacy_table_includes_non_members_with_null_subject_id(study):
    legacy_df = build_cohort_table(*study, CONCEPTS, legacy=True).filter(
        col("empi") == "outsider"
    )
    assert collect_period_3(legacy_df, "subject_id", "dxout", "t2dcase") == {
        "outsider": (None, None, 1.5)
    }


def test_missing_concept_raises(study, tmp_path):
    with pytest.raises(InputError, match="t2_drug"):
        deliver_cohort(
            *study,
            Concepts(row for row in TERMS if row[0] != "t2_drug"),
            str(tmp_path / "out")
        )

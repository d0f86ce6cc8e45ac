import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cohortloom.definitions import build_sql_definition
from cohortloom.errors import InputError
from cohortloom.plans.cohorts import attrition, queries, sampling
from cohortloom.plans.cohorts.clinic_study import run_clinic_study
from cohortloom.plans.cohorts.visits import deliver_visit_cohorts
from cohortloom.plans.outcomes import survival, treatment
from cohortloom.plans.subjects.rosters import roster
from tests.builders import CONCEPTS, table
from tests.compare import assert_rows_equal, lines_of, collect_sorted_rows


def test_visit_cohorts_count_rows_not_distinct_days(chart, tmp_path):
    chart.visit("01", None).visit("01", None).visit("1", "1/1/2010")
    chart.visit("1", None, "Cardiology").visit("2", None, None)
    result = deliver_visit_cohorts(
        chart["encounters"], CONCEPTS, str(tmp_path / "one"), str(tmp_path / "two")
    )
    assert (sorted(lines_of(tmp_path / "one")), lines_of(tmp_path / "two")) == (
        ["01", "1"],
        ["01"],
    )
    assert result.report == {
        "matched_rows": 3,
        "matched_subjects": 2,
        "subjects_with_two_visits": 1,
    }


def test_interrupted_study_resumes_from_first_incomplete_stage(spark, chart, tmp_path):
    chart.visit("1", None, "North").visit("1", None, "(101)").visit(
        "2", None, "North (101)"
    ).visit("2", None, "north")
    chart.lab("1", "1/1/2005", "HBA1C", "7").drug("1", "1/1/2005", "Metformin")
    directory_df = table(spark, "line string", [("North (101) ",)])

    def run_study(records):
        return run_clinic_study(
            directory_df, chart["encounters"], records, CONCEPTS, str(tmp_path)
        )

    failing_labs_df = (
        chart["labs"].repartition(1).filter(raise_error("lost disk").isNull())
    )
    with pytest.raises(PySparkException, match="lost disk"):
        run_study(chart.records._replace(labs=failing_labs_df))
    # Simulate partial output left by an interrupted write.
    (tmp_path / "status").mkdir(exist_ok=True)
    (tmp_path / "status/part-00009.csv").write_text(
        "empi,n_visits,rt2dcase,first_case_period\nhalf,9,,\n"
    )

    resumed = run_study(chart.records)
    assert resumed.report == {"stages_run": ["status"]} and collect_sorted_rows(
        resumed.table
    ) == [("1", 2, 2.0, 3)]
    assert run_study(chart.records).report == {"stages_run": []}
    (tmp_path / "visits/_FINISHED").unlink()
    assert run_study(chart.records).report == {
        "stages_run": ["visits", "ids", "status"]
    }


def test_attrition_excludes_one_subject_per_step(chart, tmp_path):
    for empi, n_visits in {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 2,
        "e": 2,
        "unregistered": 2,
    }.items():
        for _ in range(n_visits):
            chart.visit(empi, None)
        chart.lab(empi, "12/31/1999" if empi == "c" else "1/1/2000", "HBA1C", "5")
        if empi != "unregistered":
            chart.add("crosswalk", empi)
    chart.diagnosis("d", None, "E10")
    extracts = (
        chart[name]
        for name in ("crosswalk", "encounters", "vitals", "labs", "diagnoses")
    )
    attrition_df = attrition.deliver_attrition(
        attrition.steps_passed(*extracts, CONCEPTS), str(tmp_path / "ids")
    ).table
    assert collect_sorted_rows(attrition_df) == [
        (1, 5, 0),
        (2, 4, 1),
        (3, 3, 1),
        (4, 2, 1),
        (5, 1, 1),
    ]
    assert lines_of(tmp_path / "ids") == ["e"]


def test_roster_fails_on_missing_required_column(chart):
    with pytest.raises(InputError, match="contacts has no column insurance_2"):
        roster(
            chart["crosswalk"],
            chart["contacts"].drop("insurance_2"),
            chart["demographics"],
        )


def test_matching_handles_insufficient_controls_and_excludes_type_1_only_subjects(
    chart,
):
    for empi in ("case 1", "case 2", "control", "type 1"):
        chart.person(empi, "Female", "59.9")
    chart.person(
        "control", "Female", ">89", delivered_at=dt.datetime(2023, 1, 1)
    ).person("alone", "female", "55")
    chart.diagnosis("case 1", None, "E11").diagnosis("case 2", None, "E11").diagnosis(
        "case 2", None, "E10"
    )
    chart.diagnosis("type 1", None, "E10").diagnosis("alone", None, "E11").diagnosis(
        "no details", None, "E11"
    )
    pairs_df = sampling.match_controls(
        sampling.cases_and_controls(chart["demographics"], chart["diagnoses"], CONCEPTS)
    )
    expected = [
        ("Female", 5, 1, None),
        ("Female", 5, 1, "control"),
        ("female", 5, 0, None),
    ]
    assert collect_sorted_rows(pairs_df.drop("case_empi")) == expected


def test_matched_controls_are_valid_complete_and_deterministic(
    spark, sample_dir, sample_db
):
    strata = sample_db.sql(
        r"""SELECT empi, gender, floor(TRY_CAST(age AS DOUBLE) / 10)::INTEGER FROM demographics
        WHERE gender IS NOT NULL AND TRY_CAST(age AS DOUBLE) BETWEEN 0 AND 120
        ORDER BY delivered_at, TRY_CAST(age AS DOUBLE), gender"""
    )
    stratum_by_empi = {
        empi: (gender, decade) for empi, gender, decade in strata.fetchall()
    }
    subject_concepts = set(
        sample_db.sql(
            f"SELECT empi, concept FROM ({build_sql_definition('concept_rows')})"
        ).fetchall()
    )
    cases = {
        empi for empi in stratum_by_empi if (empi, "t2_diagnosis") in subject_concepts
    }
    controls = {
        empi
        for empi in stratum_by_empi.keys() - cases
        if (empi, "t1_diagnosis") not in subject_concepts
    }
    control_counts, case_counts = (
        Counter(stratum_by_empi[empi] for empi in group) for group in (controls, cases)
    )

    pairs = collect_sorted_rows(queries.matched_controls(spark, sample_dir))
    assert [pair[:4] for pair in pairs] == sorted(
        (empi, *stratum_by_empi[empi], control_counts[stratum_by_empi[empi]])
        for empi in cases
    )
    matched_pairs = [(case, control) for case, *_, control in pairs if control]
    assert all(
        control in controls and stratum_by_empi[control] == stratum_by_empi[case]
        for case, control in matched_pairs
    )
    assert (
        Counter(
            stratum_by_empi[control]
            for control in {control for _, control in matched_pairs}
        )
        == control_counts & case_counts
    )
    assert collect_sorted_rows(queries.matched_controls(spark, sample_dir)) == pairs


def test_treatment_episode_allows_gaps_up_to_90_days(chart):
    for date in ("1/1/2010", "1/1/2010", "4/1/2010 23:00", "7/1/2010", None):
        chart.drug("1", date, "Atorvastatin")
    assert collect_sorted_rows(
        treatment.build_treatment_episodes(
            chart["medications"], CONCEPTS, ["statin"]
        ).drop("empi", "concept")
    ) == [
        (1, dt.date(2010, 1, 1), dt.date(2010, 4, 1), 3),
        (2, dt.date(2010, 7, 1), dt.date(2010, 7, 1), 1),
    ]


def test_drug_response_window_bounds_are_inclusive(chart):
    chart.drug("1", "1/1/2010", "Metformin").drug("1", "1/1/2010", "Metformin").drug(
        "undated", None, "Metformin"
    )
    results = {
        "12/31/2008": "1",
        "1/1/2009": "8",
        "1/1/2010 9:00": "9",
        "1/1/2011": "6",
        "1/2/2011": "1",
    }
    for date, result in results.items():
        chart.lab("1", date, "HBA1C", result)
    response_df = treatment.compute_drug_response(
        chart["medications"], chart["vitals"], chart["labs"], CONCEPTS
    )
    assert collect_sorted_rows(response_df) == [
        ("1", dt.date(2010, 1, 1), 2, 8.5, 1, 6.0)
    ]


def test_kaplan_meier_keeps_subjects_at_risk_until_censored_and_can_reach_zero(spark):
    outcomes = [(10, True), (10, False), (15, False), (20, True), (30, True)]
    subjects_df = table(
        spark,
        "g int, follow_up_days int, had_event boolean",
        [(0, *outcome) for outcome in outcomes],
    )
    assert_rows_equal(
        survival.kaplan_meier(subjects_df, "g"),
        [(0, 10, 5, 1, 0.8), (0, 20, 2, 1, 0.4), (0, 30, 1, 1, 0.0)],
    )

"""Test each phenotype on synthetic, hand-computed cases, and the legacy table against a row-by-row reference."""

import datetime as dt
import random

from cohortloom.operators.concepts import Concepts
from cohortloom.plans.phenotypes import filtration, kidney, medication, queries
from cohortloom.plans.phenotypes.extremes import (
    ObesityThresholds,
    compute_lab_extremes,
    compute_obesity_flags,
)
from cohortloom.plans.phenotypes.legacy import build_legacy_phenotypes
from cohortloom.plans.phenotypes.table import (
    PHENOTYPE_COLUMNS,
    deliver_phenotypes,
    phenotypes,
)
from cohortloom.plans.subjects.rosters import get_last_visit_dates
from cohortloom.sources.study import ClinicalRecords, StudyData
from tests.builders import CONCEPTS, TERMS, ids
from tests.compare import assert_rows_equal, lines_of, collect_sorted_rows

KIDNEY_COLUMNS = ("empi", "ckd_60", "ckd_45", "ckd_30", "esrd", "ckd_control")


def legacy_table(spark, chart, *members):
    records = ClinicalRecords(*map(chart.ordered, ClinicalRecords._fields))
    return build_legacy_phenotypes(
        chart["demographics"], records, ids(spark, *members), CONCEPTS
    )


def test_obesity_thresholds(chart):
    chart.vital("260 lb", None, "Weight", "260").vital("345 lb", None, "Weight", "345")
    chart.vital("kilograms", None, "Weight", "120", units="Kilograms").vital(
        "kg", None, "Weight", "120", units="kg"
    )
    chart.vital("BMI 30", None, "BMI", "30").vital("unreadable", None, "BMI", "NaN")

    def get_flags(*thresholds):
        return {
            row.empi: row[3:]
            for row in compute_obesity_flags(
                chart["vitals"], CONCEPTS, *thresholds
            ).collect()
        }

    by_weight = {
        "260 lb": (1, 0),
        "345 lb": (1, 1),
        "kilograms": (1, 0),
        "kg": (0, 0),
        "unreadable": (0, 0),
    }
    assert get_flags() == {**by_weight, "BMI 30": (1, 1)}
    assert get_flags(ObesityThresholds(morbid_bmi=40)) == {
        **by_weight,
        "BMI 30": (1, 0),
    }


def test_ckd_stages(chart):
    chart.lab("30 days", "1/31/2010", "EGFR", "44").vital(
        "30 days", "1/1/2010", "eGFR", "20"
    )
    chart.lab("30 days", "1/15/2010", "EGFR", "95")
    chart.lab("an hour short", "1/1/2010 9:00", "EGFR", "10").lab(
        "an hour short", "1/31/2010 8:00", "EGFR", "10"
    )
    chart.lab("at the limit", "1/1/2010", "EGFR", "60").lab(
        "at the limit", "1/1/2011", "EGFR", ">60"
    )
    chart.diagnosis(
        "renal", None, None, diagnosis_name="Acute RENAL failure"
    ).diagnosis("end stage", None, "N18.6")
    for empi in ("no age", "two versions"):
        chart.lab(empi, "1/1/2010", "CREAT", "1.2").lab(
            empi, "1/1/2011", "CREAT", "1.2"
        )
    chart.person("no age", age=">89").person("two versions", "Male").person(
        "two versions", "Female"
    )

    actual = kidney.compute_ckd_stages(
        chart["demographics"],
        chart["vitals"],
        chart["labs"],
        chart["diagnoses"],
        CONCEPTS,
    )
    assert collect_sorted_rows(actual) == [
        ("30 days", 1, 1, None, None, 1),
        ("an hour short", None, None, None, None, 1),
        ("at the limit", None, None, None, None, 0),
        ("end stage", None, 1, 1, 1, None),
        ("no age", None, None, None, None, 0),
        ("renal", 1, None, None, None, 1),
        ("two versions", 1, None, None, None, 1),
    ]


def test_egfr_slope_weights_each_day_equally(chart):
    chart.lab("1", "1/1/2000", "EGFR", "100").lab(
        "1", "1/1/2000 8:00", "EGFR", "80"
    ).lab("1", "1/1/2004", "EGFR", "70")
    chart.lab("1", "1/1/2008", "CREAT", "0").lab("1", None, "EGFR", "5").person(
        "1"
    ).lab("2", "1/1/2000", "EGFR", "50")
    actual = filtration.compute_egfr_slope(
        chart["demographics"], chart["vitals"], chart["labs"], CONCEPTS
    )
    assert_rows_equal(
        actual, [("1", 2, dt.date(2000, 1, 1), dt.date(2004, 1, 1), 80.0, -5.0)]
    )


def test_current_exposure_and_latest_drug(chart):
    chart.drug("before", "3/2/2019 23:59", "Atorvastatin").drug(
        "before", None, "Simvastatin"
    )
    chart.drug("on the day", "3/3/2019", "Fenofibrate").drug(
        "on the day", "3/3/2019", "Atorvastatin"
    )
    chart.drug("ward", "1/1/2020", "Insulin", inpatient_outpatient="Inpatient")
    chart.drug("home", None, "Insulin", inpatient_outpatient="OUTPATIENT")
    columns = (
        "empi",
        "lipid_now_max",
        "lipidmed_name",
        "diamed_ever",
        "insulin_ever",
        "insulin_now_max",
    )
    assert collect_sorted_rows(
        medication.profile(chart["medications"], CONCEPTS), *columns
    ) == [
        ("before", 0, "Atorvastatin", None, None, None),
        ("home", None, None, 1, 1, 0),
        ("on the day", 1, "Fenofibrate", None, None, None),
        ("ward", None, None, 1, None, None),
    ]
    legacy = medication.profile(
        chart.ordered("medications"), CONCEPTS, legacy=True
    ).filter("lipid_ever = 1")
    assert collect_sorted_rows(legacy, "empi", "lipidmed_name") == [
        ("before", "Simvastatin"),
        ("on the day", "Atorvastatin"),
    ]


def test_undated_visit_nulls_last_visit_only_in_legacy_mode(chart):
    visits = (
        chart.visit("1", "9/1/2010")
        .visit("1", "10/1/2010")
        .visit("1", "unknown")["encounters"]
    )
    assert collect_sorted_rows(get_last_visit_dates(visits)) == [
        ("1", dt.datetime(2010, 10, 1))
    ]
    assert collect_sorted_rows(get_last_visit_dates(visits, legacy=True)) == [
        ("1", None)
    ]


def test_delivered_table_has_nulls_for_missing_records(spark, chart, tmp_path):
    chart.person("1").vital("2", None, "BMI", "22").vital("2", None, "BMI", "23")
    chart.drug("3", None, "Fenofibrate, 1 a day")
    chart.person("outsider").vital("outsider", None, "BMI", "40")
    sources = (
        chart["demographics"],
        chart.records,
        ids(spark, "1", "2", "3", "3", "no record"),
        CONCEPTS,
    )
    result = deliver_phenotypes(*sources, str(tmp_path / "out"), header=False)

    assert tuple(result.table.columns) == PHENOTYPE_COLUMNS
    expected = [
        "1" + "," * 25,
        "2,0,0" + "," * 23,
        "3" + "," * 16 + '1,0,"Fenofibrate, 1 a day"' + "," * 7,
    ]
    assert sorted(lines_of(tmp_path / "out")) == expected
    assert result.report["bmi"] == {"n_rows": 2, "n_subjects": 1}
    assert result.report["statin"] == {"n_rows": 0, "n_subjects": 0}


def test_phenotypes_are_invariant_to_duplicates_and_row_order(spark, data_root):
    study = StudyData(spark, str(data_root / "sf0.001"))
    members = study.members("cardio_study")
    demographics, *records = (
        df.union(df).repartition(3) for df in (study["demographics"], *study.records)
    )
    assert_rows_equal(
        phenotypes(demographics, ClinicalRecords(*records), members, study.concepts),
        phenotypes(study["demographics"], study.records, members, study.concepts),
    )


def test_legacy_table_reproduces_known_defects(spark, chart):
    for date in ("1/10/2010", "6/1/2010", "1/20/2010"):
        chart.lab("file order", date, "EGFR", "50")
    chart.lab("outsider", "1/1/2010", "CREAT", "0.9").lab(
        "outsider", "1/1/2011", "CREAT", "0.9"
    ).person("outsider")
    chart.lab("woman", "1/1/2010", "CREAT", "1.2").person("woman", "Female")
    assert collect_sorted_rows(
        legacy_table(spark, chart, "woman"), *KIDNEY_COLUMNS
    ) == [
        *[("file order", None, None, None, None, 1)] * 3,
        *[("outsider", 1, 1, 1, 1, 1)] * 2,
        ("woman", None, None, None, None, 0),
    ]


def test_legacy_changes_match_cell_level_diff(spark, sample_dir):
    current = {
        row.empi: row for row in queries.phenotype_table(spark, sample_dir).collect()
    }
    legacy = (
        queries.phenotype_legacy_table(spark, sample_dir)
        .orderBy("ckd_control")
        .collect()
    )
    expected = [
        (
            empi,
            feature,
            *(
                None if value is None else str(value)
                for value in (old[feature], current[empi][feature])
            ),
        )
        for empi, old in {
            row.empi: row for row in legacy if row.empi in current
        }.items()
        for feature in PHENOTYPE_COLUMNS
        if old[feature] != current[empi][feature]
    ]
    assert {feature for _, feature, *_ in expected} <= {
        *KIDNEY_COLUMNS,
        "lipidmed_name",
        "oad_names",
    }
    assert expected
    assert_rows_equal(queries.phenotype_legacy_changes(spark, sample_dir), expected)


def test_legacy_kidney_columns_on_random_histories(spark, chart):
    rng, expected = random.Random(3), []
    members = [str(i) for i in range(45)]
    sources = [
        (chart.vital, "eGFR"),
        (chart.lab, "EGFR"),
        (chart.vital, "Creatinine"),
        (chart.lab, "CREAT"),
    ]
    for empi in map(str, range(60)):
        demo_rows = [
            (rng.choice(["Female", "Male", None]), rng.choice([40, 80, None]))
            for _ in range(rng.randrange(3))
        ]
        for gender, age in demo_rows:
            chart.person(empi, gender, age and str(age), "Black")
        demo_rows = demo_rows if empi in members else []
        has_renal_dx = rng.random() < 0.2
        if has_renal_dx:
            chart.diagnosis(empi, None, "N19")

        readings = []
        for add_record, item in sources:
            is_reported = item.lower() == "egfr"
            for _ in range(rng.randrange(3)):
                day = rng.choice(
                    [None, *[dt.date(2010, 1, 1) + dt.timedelta(rng.randrange(90))] * 5]
                )
                value = rng.choice(
                    [None, 10, 40, 55, 90] if is_reported else [None, 0.6, 1.4, 5.0]
                )
                add_record(empi, day and day.isoformat(), item, value and str(value))
                joined_rows = (
                    [(None, None)] if is_reported else demo_rows or [(None, None)]
                )
                readings += [
                    (day, _legacy_egfr(value, *demo_row)) for demo_row in joined_rows
                ]

        def flag_persistent(threshold):
            days = [day for day, egfr in readings if day and egfr and egfr < threshold]
            return 1 if days and abs(days[-1] - days[0]).days >= 30 else None

        stages = (
            1 if has_renal_dx else flag_persistent(60),
            flag_persistent(45),
            flag_persistent(30),
            flag_persistent(15),
        )
        controls = [
            int(has_renal_dx or bool(egfr and egfr < 60)) for _, egfr in readings
        ] or [1 if has_renal_dx else None]
        if demo_rows or readings or has_renal_dx:
            expected += [(empi, *stages, control) for control in controls] * max(
                len(demo_rows), 1
            )
    assert_rows_equal(
        legacy_table(spark, chart, *members).select(*KIDNEY_COLUMNS), expected
    )


def _legacy_egfr(value, gender, age):
    if value is None or age is None:
        return value
    kappa, alpha, factor = {
        "Female": (0.7, -0.329, 1.018 * 1.159),
        "Male": (0.9, -0.411, 1.159),
    }.get(gender, (0.9, -0.411, 1))
    return (
        141
        * (value / kappa) ** (alpha if value < kappa else -1.209)
        * 0.993**age
        * factor
    )


def test_lab_extremes_compare_numerically_across_vitals_and_labs(chart):
    chart.lab("1", None, "HBA1C", "9.5").vital("1", None, "HbA1c", "10.1%").vital(
        "1", None, "Microalbumin", "-3"
    )
    for result in ("9", "100", "100", ">200"):
        chart.lab("1", None, "HDL", result)
    chart.lab("2", None, "TRIG", "1e3").lab("unreadable", None, "TRIG", "1,200").vital(
        "other", None, "BMI", "30"
    )
    expected = [
        ("1", 10.1, -3.0, 100.0, 9.0, None, None),
        ("2", None, None, None, None, 1000.0, 1000.0),
        ("unreadable", *[None] * 6),
    ]
    assert_rows_equal(
        compute_lab_extremes(chart["vitals"], chart["labs"], CONCEPTS), expected
    )


def test_diagnosis_can_match_by_name_and_code_and_for_both_diseases(chart):
    chart.diagnosis(
        "1", None, "N19", diagnosis_name="End stage renal failure"
    ).diagnosis("1", "1/1/2010", "N19")
    chart.diagnosis("2", None, "N18.6").diagnosis("2", None, "N18.6")
    chart.diagnosis("3", None, "n19", diagnosis_name="Adrenal failure")
    expected = [("1", "renal", 1, 2), ("1", "esrd", 1, None), ("2", "esrd", None, 2)]
    assert_rows_equal(
        kidney.aggregate_diagnosis_evidence(chart["diagnoses"], CONCEPTS), expected
    )


def test_egfr_series_has_one_computed_value_per_demographics_row(chart):
    chart.person("1", "Female", "0").person("1", "Female", "0", "BLACK")
    chart.person("1", "F", "1", "Black").person("1", age=">89")
    chart.lab("1", "1/2/2003", "CREAT", "0.7").lab("1", None, "EGFR", "55").vital(
        "1", None, "eGFR", ">60"
    )
    chart.lab("unknown", None, "CREAT", "1").person("zero").lab(
        "zero", None, "CREAT", "0"
    )
    computed = [
        141 * 1.018,
        141 * 1.018 * 1.159,
        141 * (0.7 / 0.9) ** -0.411 * 0.993,
        None,
    ]
    expected = [("1", dt.datetime(2003, 1, 2), "computed", value) for value in computed]
    expected += [("1", None, "reported", 55.0), ("1", None, "reported", None)]
    expected += [("unknown", None, "computed", None), ("zero", None, "computed", None)]
    assert_rows_equal(
        filtration.build_egfr_series(
            chart["demographics"], chart["vitals"], chart["labs"], CONCEPTS
        ),
        expected,
    )


def test_persistent_low_egfr_requires_30_full_days_and_values_strictly_below_threshold(
    chart,
):
    results = {
        "1/1/2010 12:00": "44",
        "1/15/2010": "90",
        "1/31/2010 11:59": "30",
        "1/31/2010 12:00": "45",
        None: "5",
    }
    for date, result in results.items():
        chart.lab("1", date, "EGFR", result)
    chart.lab("at the limit", "1/1/2010", "EGFR", "60")
    first = dt.datetime(2010, 1, 1, 12)
    day_29 = dt.datetime(2010, 1, 31, 11, 59)
    day_30 = dt.datetime(2010, 1, 31, 12)
    actual = filtration.find_persistent_low_egfr(
        chart["demographics"], chart["vitals"], chart["labs"], CONCEPTS
    )
    assert_rows_equal(
        actual,
        [("1", 60, first, day_30, 30, True), ("1", 45, first, day_29, 29, False)],
    )


def test_non_outpatient_insulin_counts_as_match_but_not_exposure(
    spark, chart, tmp_path
):
    chart.drug("1", None, "Insulin", inpatient_outpatient="Outpatient")
    chart.drug("1", None, "Insulin").drug("ward", None, "Insulin")
    # Override the diabetes_drug terms so insulin is not also counted under that class.
    concepts = Concepts(
        (*term[:4], "metformin") if term[0] == "diabetes_drug" else term
        for term in TERMS
    )
    result = deliver_phenotypes(
        chart["demographics"],
        chart.records,
        ids(spark, "1", "ward"),
        concepts,
        str(tmp_path),
    )
    assert result.report["insulin"] == {"n_rows": 3, "n_subjects": 2}
    assert collect_sorted_rows(result.table, "empi", "insulin_ever") == [("1", 1)]

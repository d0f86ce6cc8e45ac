"""Test model invariants and accuracy on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortloom.errors import InputError
from cohortloom.functions.text import strip
from cohortloom.layouts import ITEM_LAYOUTS
from cohortloom.models import hazard, onset_risk, queries
from cohortloom.models.bmi_courses import cluster_trajectories
from cohortloom.models.bmi_imputation import impute_gaps
from cohortloom.models.bmi_periods import aggregate_bmi_by_period
from cohortloom.models.term_suggestions import suggest_terms
from cohortloom.operators.concepts import Concepts
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.subjects.follow_up import get_record_times
from cohortloom.plans.variables.summaries import select_study_rows
from cohortloom.sources.study import StudyData
from tests.builders import CONCEPTS, table
from tests.compare import assert_rows_equal, collect_sorted_rows

PANEL_SCHEMA = "empi string, period int, bmi double, nobs long"


@pytest.fixture(scope="module")
def periods(spark, sample_dir):
    study = StudyData(spark, sample_dir)
    return aggregate_bmi_by_period(study["vitals"], study.concepts)


def test_bmi_panel_keeps_only_plausible_dated_values(chart):
    results = {
        "1/1/2000": "10",
        "1/1/2002": "100",
        "1/1/2001": "250",
        "1/1/1999": "30",
        None: "30",
    }
    for date, result in results.items():
        chart.vital("1", date, "BMI", result)
    assert collect_sorted_rows(aggregate_bmi_by_period(chart["vitals"], CONCEPTS)) == [
        ("1", 1, 55.0, 2)
    ]


def test_trajectory_clusters_are_a_deterministic_k_means_solution(periods):
    result_pdf = cluster_trajectories(periods).toPandas()
    points = result_pdf[["first_bmi", "last_bmi"]].to_numpy()
    assigned_centroids = result_pdf[["centre_first", "centre_last"]].to_numpy()
    cluster_means = result_pdf.groupby("cluster_no").mean(numeric_only=True)
    centroids = cluster_means[["centre_first", "centre_last"]].to_numpy()

    assert (
        len(result_pdf) == periods.groupBy("empi").count().where("count >= 2").count()
    )
    assert (
        list(cluster_means.index) == [1, 2, 3, 4]
        and cluster_means.centre_first.is_monotonic_increasing
    )
    assert (
        np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) + 1
        == result_pdf.cluster_no
    ).all()
    assert (
        np.abs(cluster_means[["first_bmi", "last_bmi"]].to_numpy() - centroids).max()
        < 0.05
    )
    quartiles = np.array_split(points[points.sum(axis=1).argsort()], 4)
    assert np.square(points - assigned_centroids).sum() <= sum(
        np.square(quartile - quartile.mean(axis=0)).sum() for quartile in quartiles
    )
    assert_rows_equal(
        cluster_trajectories(periods.repartition(5)), result_pdf.itertuples(index=False)
    )


@pytest.mark.parametrize(
    ("first_bmis", "n_groups"),
    [([], 0), ([20.1, 20.1, 30.7], 2), ([20.0, 20.01, 20.02, 20.03], 4)],
)
def test_no_empty_clusters_with_few_or_close_points(spark, first_bmis, n_groups):
    rows = [
        (str(n), period, bmi, 1)
        for n, first_bmi in enumerate(first_bmis)
        for period, bmi in ((1, first_bmi), (4, 25.0))
    ]
    cluster_ids = {
        cluster_id
        for cluster_id, in collect_sorted_rows(
            cluster_trajectories(table(spark, PANEL_SCHEMA, rows)), "cluster_no"
        )
    }
    assert cluster_ids == set(range(1, n_groups + 1))


def test_imputation_outperforms_subject_mean_without_holdout_leakage(periods):
    result = impute_gaps(periods)
    imputed_pdf = result.table.toPandas()
    holdout_pdf = imputed_pdf[imputed_pdf.held_out]
    train_pdf = imputed_pdf[~imputed_pdf.held_out]
    mae = (holdout_pdf.estimated_bmi - holdout_pdf.observed_bmi).abs().mean()
    assert len(holdout_pdf) > 100 and imputed_pdf.estimated_bmi.between(10, 100).all()
    assert (
        mae
        < 0.9
        * (
            holdout_pdf.empi.map(train_pdf.groupby("empi").observed_bmi.mean())
            - holdout_pdf.observed_bmi
        )
        .abs()
        .mean()
    )
    assert result.report["mean_absolute_error"] == pytest.approx(mae)

    flagged_df = periods.join(
        result.table.select("empi", "period", "held_out"), ["empi", "period"]
    )
    perturbed_df = flagged_df.withColumn("bmi", expr("IF(held_out, 99D, bmi)")).drop(
        "held_out"
    )
    assert_rows_equal(
        impute_gaps(perturbed_df).table.drop("observed_bmi"),
        result.table.drop("observed_bmi"),
    )


def test_imputation_spans_first_to_last_period_with_sparse_training_data(spark):
    rows = [
        ("1", 2, 20.0, 1),
        ("1", 4, 90.0, 1),
        ("1", 5, 30.0, 1),
        ("once", 7, 25.0, 3),
    ]
    actual = collect_sorted_rows(impute_gaps(table(spark, PANEL_SCHEMA, rows)).table)
    assert [row[:-1] for row in actual] == [
        ("1", 2, 20.0, False),
        ("1", 3, None, False),
        ("1", 4, 90.0, True),
        ("1", 5, 30.0, False),
        ("once", 7, 25.0, False),
    ]
    assert all(19 < row[-1] < 31 and row[-1] != row[2] for row in actual)
    assert impute_gaps(table(spark, PANEL_SCHEMA, [])).table.isEmpty()


def test_imputation_uses_population_mean_for_single_period_subjects(spark):
    rows = [(str(number), 5, 30.0 + number % 2 * 10, 1) for number in range(200)]
    assert_rows_equal(
        impute_gaps(table(spark, PANEL_SCHEMA, rows))
        .table.select(F.round("estimated_bmi", 1))
        .distinct(),
        [(35.0,)],
    )


def test_selects_and_scores_at_risk_subjects(chart, tmp_path):
    for empi in ("onset 3", "prevalent", "undated 0"):
        chart.lab(empi, "12/31/2012 23:59", "HBA1C", "6").lab(
            empi, "1/1/2013", "HBA1C", "9"
        )
    chart.vital("onset 3", "1/1/2010", "BMI", "300").vital(
        "no HbA1c", "1/1/2010", "BMI", "30"
    )
    chart.diagnosis("onset 3", "1/1/2013", "E11").diagnosis(
        "prevalent", "1/1/2012", "E11"
    )
    chart.diagnosis("undated 0", None, "E11")
    at_risk_df = onset_risk.subjects_at_risk(
        chart["vitals"], chart["labs"], chart["diagnoses"], CONCEPTS
    )
    scored_rows = collect_sorted_rows(
        onset_risk.train_and_score(at_risk_df, str(tmp_path / "model")).table
    )
    assert [row[:-1] for row in scored_rows] == [
        ("onset 3", 6.0, 300.0, 1, False),
        ("undated 0", 6.0, None, 0, True),
    ]
    assert all(0 <= row[-1] <= 1 for row in scored_rows)
    assert onset_risk.train_and_score(
        at_risk_df.limit(0), str(tmp_path / "none")
    ).table.isEmpty()
    with pytest.raises(InputError, match="every subject at risk is held out"):
        onset_risk.train_and_score(at_risk_df.where("held_out"), str(tmp_path / "none"))


def test_risk_model_calibration_holdout_auc_and_reload(spark, data_root, tmp_path):
    study = StudyData(spark, str(data_root / "sf0.1"))
    at_risk_df = onset_risk.subjects_at_risk(
        study["vitals"], study["labs"], study["diagnoses"], study.concepts
    )
    result = onset_risk.train_and_score(at_risk_df, str(tmp_path / "model"))
    scored_pdf = result.table.toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    train_pdf = scored_pdf[~scored_pdf.held_out]

    def compute_auc(scores):
        is_case = holdout_pdf.onset == 1
        return (scores.rank()[is_case].mean() - (is_case.sum() + 1) / 2) / (
            ~is_case
        ).sum()

    assert compute_auc(holdout_pdf.risk) >= compute_auc(holdout_pdf.hba1c_mean) - 0.01
    assert result.report["auc"] == pytest.approx(
        compute_auc(holdout_pdf.risk), abs=0.005
    )
    assert train_pdf.risk.mean() == pytest.approx(train_pdf.onset.mean(), abs=0.005)
    assert_rows_equal(
        onset_risk.score(at_risk_df, str(tmp_path / "model")), result.table
    )


def test_holdout_labels_do_not_affect_risk_scores(spark, sample_dir, tmp_path):
    study = StudyData(spark, sample_dir)
    at_risk_df = onset_risk.subjects_at_risk(
        study["vitals"], study["labs"], study["diagnoses"], study.concepts
    )
    flipped_df = at_risk_df.withColumn("onset", expr("IF(held_out, 1 - onset, onset)"))
    assert_rows_equal(
        onset_risk.train_and_score(flipped_df, str(tmp_path / "flipped")).table.select(
            "empi", "risk"
        ),
        onset_risk.train_and_score(at_risk_df, str(tmp_path / "true")).table.select(
            "empi", "risk"
        ),
    )


def test_at_risk_periods_end_at_onset_death_or_last_record(spark, chart):
    variables = [
        ("clinical/Gluc_a", empi, 2003, 0.0, 100.0)
        for empi in ("onset", "died", "lost", "prevalent")
    ]
    variables += [
        ("clinical/Gluc_a", "onset", year, 9.0, value)
        for year, value in ((2005, 140.0), (2007, 300.0))
    ]
    for empi, date in {"onset": "1/1/2007", "prevalent": "1/1/2004"}.items():
        chart.lab(empi, date, "HBA1C", "8").drug(empi, date, "Metformin")
    for empi in ("onset", "died", "prevalent"):
        chart.visit(empi, "1/1/2020")
    chart.visit("lost", "1/1/2008").person("died", date_of_death="5/1/2006").person(
        "lost", date_of_death="unknown"
    )

    schema = (
        "file_path string, empi string, dt_yr int, dt_diff double, resultval double"
    )
    at_risk_df = hazard.build_at_risk_periods(
        select_study_rows(table(spark, schema, variables)),
        compute_period_status(chart.records, CONCEPTS),
        get_record_times({"encounters": chart["encounters"]}),
        chart["demographics"],
    )
    assert collect_sorted_rows(at_risk_df, "empi", "period", "event", "glucose") == [
        ("died", 3, 0, 100.0),
        ("lost", 3, 0, 100.0),
        ("lost", 4, 0, 100.0),
        ("onset", 3, 0, 100.0),
        ("onset", 4, 1, 140.0),
    ]


def test_hazard_model_recovers_known_hazard_ratios(spark):
    rng, rows = random.Random(5), []
    for _ in range(20_000):
        bmi = rng.gauss(28, 5)
        glucose = rng.gauss(100, 15)
        hdl = rng.gauss(50, 10)
        rate = 0.1 * 1.5 ** ((bmi - 28) / 5) * 1.2 ** ((glucose - 100) / 10)
        rows.append(
            (
                rng.randint(1, 6),
                int(rng.random() > math.exp(-rate)),
                bmi,
                glucose,
                hdl,
                None,
            )
        )
    covariate_schema = ", ".join(f"{name} double" for name in hazard.COVARIATES)
    at_risk_df = table(
        spark, f"periods_since_baseline int, event int, {covariate_schema}", rows
    )

    estimates = {
        row.term: row
        for row in hazard.estimate_hazard_ratios(at_risk_df, confidence=0.999).collect()
    }
    for term, ratio in {
        "bmi": 1.5,
        "glucose": 1.2,
        "hdl": 1.0,
        "time_since_baseline": 1.0,
    }.items():
        assert (
            estimates[term].ci_low
            < ratio
            < estimates[term].ci_high
            < 1.2 * estimates[term].ci_low
        )
    assert (
        estimates["triglycerides"].hazard_ratio is None and estimates["bmi"].converged
    )
    unconverged_estimate = (
        hazard.estimate_hazard_ratios(at_risk_df, max_iterations=2)
        .where("term = 'bmi'")
        .first()
    )
    assert (
        unconverged_estimate.converged is False
        and unconverged_estimate.hazard_ratio > 1
    )
    assert (
        hazard.estimate_hazard_ratios(at_risk_df.where("event = 0"))
        .where("hazard_ratio IS NOT NULL")
        .isEmpty()
    )


def test_glucose_increases_hazard_in_sample_data(spark, sample_dir):
    assert (
        queries.diabetes_hazard_model(spark, sample_dir)
        .where("term = 'glucose'")
        .first()
        .ci_low
        > 1
    )


def test_held_out_terms_and_misspellings_rank_above_false_matches(spark, sample_dir):
    study = StudyData(spark, sample_dir)
    held_out_terms = ["Body mass index", "Serum creatinine", "Body weight"]
    concepts = Concepts.from_table(
        study["concept_terms"].where(~strip("term").isin(held_out_terms))
    )
    suggestions = suggest_terms(study.extracts(ITEM_LAYOUTS), concepts).collect()
    rank = {(row.concept, row.item): row.suggestion_rank for row in suggestions}

    assert rank["bmi", "Body mass index"] < rank["bmi", "BMI percentile"]
    assert (
        rank["weight", "Body weight"]
        == rank["hba1c", "Glycated Hb"]
        == rank["statin", "Atorvastatin20mg"]
        == 1
    )
    assert {
        rank["t2_drug", "Metformn 500 mg"],
        rank["t2_drug", "Métformine 850 mg"],
    } == {1, 2}
    assert not {"GLU", "Aspirin 10 mg", "Pulse"} & {row.item for row in suggestions}


def test_suggestions_rank_all_candidates_and_match_rare_drugs(chart):
    misspellings = ["Fenofibrat", *(f"Atorvastatn {dose} mg" for dose in range(30))]
    for name in ["Atorvastatin"] * 200 + ["Fenofibrate", *misspellings]:
        chart.drug("1", None, name)
    suggestions = (
        suggest_terms({"medications": chart["medications"]}, CONCEPTS)
        .where("concept = 'lipid_drug'")
        .collect()
    )
    assert sorted(row.suggestion_rank for row in suggestions) == list(range(1, 32))
    assert {row.item: row.resembles for row in suggestions}[
        "Fenofibrat"
    ] == "fenofibrate"

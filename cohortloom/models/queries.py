"""Entry points that fit each model on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import EVENT_LAYOUTS, ITEM_LAYOUTS
from cohortloom.models import growth, hazard, onset_risk
from cohortloom.models.bmi_courses import cluster_trajectories
from cohortloom.models.bmi_imputation import impute_gaps
from cohortloom.models.bmi_periods import aggregate_bmi_by_period
from cohortloom.models.term_suggestions import suggest_terms
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.subjects.follow_up import get_record_times
from cohortloom.plans.variables.panel import case_groups
from cohortloom.plans.variables.summaries import select_study_rows
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def bmi_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subject to one of four BMI trajectory clusters."""
    study = StudyData(spark, data_dir)
    return cluster_trajectories(
        aggregate_bmi_by_period(study["vitals"], study.concepts)
    )


def bmi_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BMI trajectories with a model estimate for every period, measured or not."""
    study = StudyData(spark, data_dir)
    return impute_gaps(aggregate_bmi_by_period(study["vitals"], study.concepts)).table


def diabetes_onset_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each undiagnosed subject's risk of a type 2 diagnosis from 2013 onwards."""
    study = StudyData(spark, data_dir)
    at_risk = onset_risk.subjects_at_risk(
        study["vitals"], study["labs"], study["diagnoses"], study.concepts
    )
    return onset_risk.train_and_score(
        at_risk, new_scratch_path(spark, "onset-model")
    ).table


def diabetes_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios of incident diabetes for time-varying BMI, glucose, HDL and triglycerides."""
    study = StudyData(spark, data_dir)
    at_risk = hazard.build_at_risk_periods(
        select_study_rows(study["variable_rows"]),
        compute_period_status(study.records, study.concepts),
        get_record_times(study.extracts(EVENT_LAYOUTS)),
        study["demographics"],
    )
    return hazard.estimate_hazard_ratios(at_risk)


def variable_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clinical variable's annual change after baseline, and how it differs in later diabetes cases."""
    study = StudyData(spark, data_dir)
    variables = select_study_rows(study["variable_rows"])
    groups = case_groups(
        variables, compute_period_status(study.records, study.concepts)
    )
    return growth.fit_growth_models(
        growth.get_post_baseline_trajectories(variables, groups)
    )


def term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched item names that probably belong to a concept, ranked by score."""
    study = StudyData(spark, data_dir)
    return suggest_terms(study.extracts(ITEM_LAYOUTS), study.concepts)

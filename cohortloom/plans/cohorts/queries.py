"""Cohort selection jobs that run on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import EVENT_LAYOUTS, ITEM_LAYOUTS
from cohortloom.plans.cohorts import attrition, feasibility, sampling
from cohortloom.plans.cohorts.clinic_study import run_clinic_study
from cohortloom.plans.cohorts.visits import deliver_visit_cohorts
from cohortloom.plans.diabetes.status import (
    compute_period_status,
    summarize_status_by_subject,
)
from cohortloom.plans.vocabulary.clinics import get_directory_lines
from cohortloom.sources.sinks import write_parquet
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohorts of subjects with at least one and at least two visits to the listed clinics."""
    study = StudyData(spark, data_dir)
    output_dir = new_scratch_path(spark, "visit-cohorts")
    return deliver_visit_cohorts(
        study["encounters"], study.concepts, f"{output_dir}/one", f"{output_dir}/two"
    ).table


def clinic_cohort_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular patients of the clinics in the clinic directory, with their diabetes status."""
    study = StudyData(spark, data_dir)
    output_dir = new_scratch_path(spark, "clinic-study")
    clinic_directory = get_directory_lines(study["concept_terms"])
    return run_clinic_study(
        clinic_directory, study["encounters"], study.records, study.concepts, output_dir
    ).table


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects remaining after each inclusion criterion, for an attrition flow diagram."""
    study = StudyData(spark, data_dir)
    subjects = attrition.steps_passed(
        study["crosswalk"],
        study["encounters"],
        study["vitals"],
        study["labs"],
        study["diagnoses"],
        study.concepts,
    )
    return attrition.deliver_attrition(
        subjects, new_scratch_path(spark, "included-subjects")
    ).table


def chart_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 25 subjects per diabetes status to validate the rules by chart review."""
    study = StudyData(spark, data_dir)
    return sampling.stratified_sample(
        summarize_status_by_subject(
            compute_period_status(study.records, study.concepts)
        ),
        "top_status",
    )


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match diabetes cases 1:1 to controls on gender and age decade."""
    study = StudyData(spark, data_dir)
    candidates = sampling.cases_and_controls(
        study["demographics"], study["diagnoses"], study.concepts
    )
    return sampling.match_controls(candidates)


def approx_feasibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subjects per item, by period and overall, from persisted sketches."""
    sketches = feasibility.item_sketches(
        StudyData(spark, data_dir).extracts(ITEM_LAYOUTS)
    )
    return feasibility.estimate_item_counts(
        write_parquet(sketches, new_scratch_path(spark, "item-sketches"))
    )


def approx_concept_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of subjects shared by each pair of concepts."""
    study = StudyData(spark, data_dir)
    return feasibility.estimate_concept_overlap(
        study.extracts(EVENT_LAYOUTS), study.concepts
    )

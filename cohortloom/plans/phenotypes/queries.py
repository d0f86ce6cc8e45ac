"""Phenotype jobs for a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.plans.phenotypes import extremes, filtration, kidney, medication
from cohortloom.plans.phenotypes.legacy import diff_features, build_legacy_phenotypes
from cohortloom.plans.phenotypes.table import deliver_phenotypes, phenotypes
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path

COHORT = "cardio_study"


def obesity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's maximum weight, maximum BMI and obesity flags."""
    study = StudyData(spark, data_dir)
    return extremes.compute_obesity_flags(study["vitals"], study.concepts)


def lab_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's lifetime extremes of HbA1c, microalbumin, HDL and triglycerides."""
    study = StudyData(spark, data_dir)
    return extremes.compute_lab_extremes(study["vitals"], study["labs"], study.concepts)


def egfr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eGFR results, whether reported or computed from creatinine."""
    study = StudyData(spark, data_dir)
    return filtration.build_egfr_series(
        study["demographics"], study["vitals"], study["labs"], study.concepts
    )


def persistent_low_egfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span of each subject's eGFR results below each CKD stage threshold."""
    study = StudyData(spark, data_dir)
    return filtration.find_persistent_low_egfr(
        study["demographics"], study["vitals"], study["labs"], study.concepts
    )


def egfr_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's annual rate of change in eGFR."""
    study = StudyData(spark, data_dir)
    return filtration.compute_egfr_slope(
        study["demographics"], study["vitals"], study["labs"], study.concepts
    )


def renal_diagnosis_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's renal-failure and end-stage diagnoses matched by name and by code."""
    study = StudyData(spark, data_dir)
    return kidney.aggregate_diagnosis_evidence(study["diagnoses"], study.concepts)


def kidney_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's CKD stage flags and a flag for any evidence of kidney disease."""
    study = StudyData(spark, data_dir)
    return kidney.compute_ckd_stages(
        study["demographics"],
        study["vitals"],
        study["labs"],
        study["diagnoses"],
        study.concepts,
    )


def medication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's lifetime and current exposure to the five drug classes."""
    study = StudyData(spark, data_dir)
    return medication.profile(study["medications"], study.concepts)


def phenotype_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the cardiometabolic phenotype table, with one row per cohort member."""
    study = StudyData(spark, data_dir)
    output_path = new_scratch_path(spark, "phenotypes")
    return deliver_phenotypes(
        study["demographics"],
        study.records,
        study.members(COHORT),
        study.concepts,
        output_path,
    ).table


def phenotype_legacy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy cardiometabolic phenotype table, including its known defects."""
    study = StudyData(spark, data_dir)
    return build_legacy_phenotypes(
        study["demographics"],
        study.ordered_records,
        study.members(COHORT),
        study.concepts,
    )


def phenotype_legacy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phenotype values that were incorrect in legacy deliveries, so recipients can be notified."""
    study = StudyData(spark, data_dir)
    members = study.members(COHORT)
    inputs = (
        study["demographics"],
        study.ordered_records.excerpt(members, study.concepts),
        members,
        study.concepts,
    )
    return diff_features(
        phenotypes(*inputs), build_legacy_phenotypes(*inputs, repeated=False)
    )

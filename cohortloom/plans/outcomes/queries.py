"""Outcome analysis jobs for a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.outcomes import associations, population, survival, treatment
from cohortloom.plans.phenotypes.queries import COHORT
from cohortloom.plans.phenotypes.table import phenotypes
from cohortloom.sources.study import StudyData


def diabetes_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative prevalence of type 2 diabetes per period, by gender and overall."""
    study = StudyData(spark, data_dir)
    return population.prevalence(
        compute_period_status(study.records, study.concepts), study["demographics"]
    )


def diabetes_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incidence of type 2 diabetes per period among at-risk subjects."""
    study = StudyData(spark, data_dir)
    return population.incidence(compute_period_status(study.records, study.concepts))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between diabetes statuses."""
    study = StudyData(spark, data_dir)
    return population.count_status_transitions(
        compute_period_status(study.records, study.concepts)
    )


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize obesity, kidney disease, statin use and HbA1c in the cardiometabolic study by diabetes status."""
    study = StudyData(spark, data_dir)
    members = study.members(COHORT)
    records = study.records.excerpt(members, study.concepts)
    cohort_phenotypes = phenotypes(
        study["demographics"], records, members, study.concepts
    )
    return population.summarize_characteristics(
        cohort_phenotypes, compute_period_status(records, study.concepts)
    )


def diagnosis_association_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each diagnosis code for association with type 2 diabetes, adjusting for gender, age and multiple testing."""
    study = StudyData(spark, data_dir)
    status = compute_period_status(study.records, study.concepts)
    return associations.compute_code_associations(
        study["demographics"], study["diagnoses"], status
    )


def drug_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build episodes of continuous exposure per subject and drug class."""
    study = StudyData(spark, data_dir)
    return treatment.build_treatment_episodes(study["medications"], study.concepts)


def hba1c_drug_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's HbA1c in the year before and the year after their first type 2 diabetes drug."""
    study = StudyData(spark, data_dir)
    return treatment.compute_drug_response(
        study["medications"], study["vitals"], study["labs"], study.concepts
    )


def time_to_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate diagnosis-free survival from the first BMI measurement, stratified by baseline obesity."""
    study = StudyData(spark, data_dir)
    subjects = survival.compute_diagnosis_free_time(
        study["vitals"], study["diagnoses"], study.concepts
    )
    return survival.kaplan_meier(subjects, "obese")

"""Diabetes jobs that run on a directory of study tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.functions.times import timestamp_ntz_literal
from cohortloom.plans.diabetes import cohort, evidence, status
from cohortloom.plans.diabetes.refresh import StatusTable
from cohortloom.sources.study import ClinicalRecords, StudyData
from cohortloom.workspace import new_scratch_path

COHORT = "diabetes_study"


def hba1c_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HbA1c statistics and band per subject and period from vitals and labs."""
    study = StudyData(spark, data_dir)
    return evidence.aggregate_hba1c_evidence(
        study["vitals"], study["labs"], study.concepts
    )


def diabetes_drug_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type 1 and type 2 prescriptions per subject and period, and flag which type came first."""
    study = StudyData(spark, data_dir)
    return evidence.aggregate_drug_evidence(study["medications"], study.concepts)


def diabetes_diagnosis_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type 1, type 2 and physician-entered diagnoses per subject and period, and flag which type came first."""
    study = StudyData(spark, data_dir)
    return evidence.aggregate_diagnosis_evidence(study["diagnoses"], study.concepts)


def diabetes_period_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each subject and period with evidence, with a reason code for suspicious statuses."""
    study = StudyData(spark, data_dir)
    return status.compute_period_status(study.records, study.concepts)


def diabetes_status_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per subject with the observed and carried-forward status of each period."""
    return status.pivot_status(diabetes_period_status(spark, data_dir))


def diabetes_carried_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carried-forward status in all ten periods per subject with evidence, for joins to other panels."""
    return status.unpivot_carried_status(diabetes_status_wide(spark, data_dir))


def diabetes_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods and subjects classified by each rule, to prioritize rules for validation."""
    study = StudyData(spark, data_dir)
    return status.count_by_rule(
        evidence.build_period_evidence(study.records, study.concepts)
    )


def diabetes_legacy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each period's current status with its legacy status and flag differences."""
    study = StudyData(spark, data_dir)
    return status.compare_with_legacy(
        evidence.build_period_evidence(study.records, study.concepts)
    )


def diabetes_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the diabetes cohort table: evidence, status and carried-forward status per member and period."""
    study = StudyData(spark, data_dir)
    output = new_scratch_path(spark, "diabetes-cohort")
    return cohort.deliver_cohort(
        study["crosswalk"], study.records, study.members(COHORT), study.concepts, output
    ).table


def diabetes_legacy_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy diabetes cohort table, including its known defects."""
    study = StudyData(spark, data_dir)
    return cohort.build_cohort_table(
        study["crosswalk"],
        study.records,
        study.members(COHORT),
        study.concepts,
        legacy=True,
    )


def diabetes_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the diabetes cohort's statuses and reasons by code and by period."""
    study = StudyData(spark, data_dir)
    member_status = status.compute_period_status(
        study.records, study.concepts, study.members(COHORT)
    )
    return cohort.count_statuses(cohort.carry_status_forward(member_status))


def diabetes_status_refresh(
    spark: SparkSession, data_dir: str, since: dt.date = dt.date(2020, 1, 1)
) -> DataFrame:
    """Build a status table from deliveries before ``since``, refresh it with the rest, and return the changes."""
    study = StudyData(spark, data_dir)
    table = StatusTable(spark, new_scratch_path(spark, "diabetes-status"))
    is_before_cutoff = col("delivered_at") < timestamp_ntz_literal(since)
    table.refresh(
        ClinicalRecords(*(df.filter(is_before_cutoff) for df in study.records)),
        study.concepts,
    )
    return table.refresh(
        ClinicalRecords(*(df.filter(~is_before_cutoff) for df in study.records)),
        study.concepts,
    )

"""Entry points that run the roster and identity jobs on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import EVENT_LAYOUTS
from cohortloom.plans.subjects import rosters
from cohortloom.plans.subjects.follow_up import summarize_follow_up
from cohortloom.plans.subjects.linkage import link_subjects
from cohortloom.plans.subjects.timeline import write_timeline
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def demographic_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the study IDs, insurers and demographics of all subjects."""
    study = StudyData(spark, data_dir)
    output = new_scratch_path(spark, "roster")
    return rosters.export_roster(
        *map(study.by_subject, ("crosswalk", "contacts", "demographics")), output
    ).table


def contact_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's address and latest visit."""
    study = StudyData(spark, data_dir)
    output = new_scratch_path(spark, "contacts")
    return rosters.export_contacts(
        *map(study.by_subject, ("crosswalk", "contacts", "encounters")), output
    ).table


def contact_last_clinic_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's address and latest visit to a listed clinic."""
    study = StudyData(spark, data_dir)
    output = new_scratch_path(spark, "clinic-contacts")
    extracts = map(study.by_subject, ("crosswalk", "contacts", "encounters"))
    return rosters.export_clinic_contacts(*extracts, study.concepts, output).table


def last_clinical_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's follow-up period, from the first to the last record across all event extracts."""
    return summarize_follow_up(StudyData(spark, data_dir).extracts(EVENT_LAYOUTS))


def subject_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link subject IDs that belong to the same person, based on shared medical record numbers."""
    return link_subjects(StudyData(spark, data_dir)["crosswalk"])


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's events with their concepts and day numbers, partitioned by year."""
    study = StudyData(spark, data_dir)
    return write_timeline(
        study.extracts(EVENT_LAYOUTS),
        study.concepts,
        new_scratch_path(spark, "timeline"),
    ).table

"""Entry points that run the variable file jobs on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import EVENT_LAYOUTS
from cohortloom.plans.diabetes.status import compute_period_status
from cohortloom.plans.subjects.follow_up import get_record_times
from cohortloom.plans.variables import export, panel, subjects, summaries
from cohortloom.sources.sinks import write_csv, write_parquet
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def variable_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variable files that the glucose-baseline analysis needs, each with its label and size."""
    return summaries.build_file_catalog(StudyData(spark, data_dir)["variable_rows"])


def baseline_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the year of each subject's glucose record nearest the anchor date as CSV."""
    study_rows = summaries.select_study_rows(
        StudyData(spark, data_dir)["variable_rows"]
    )
    return write_csv(
        summaries.baseline_years(study_rows), new_scratch_path(spark, "baseline-years")
    )


def baseline_legacy_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline years using the legacy rule, which also considers records with a null result."""
    return summaries.baseline_years(
        summaries.select_study_rows(StudyData(spark, data_dir)["variable_rows"]),
        legacy=True,
    )


def variable_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary statistics for each clinical variable, subject and period to Parquet."""
    study_rows = summaries.select_study_rows(
        StudyData(spark, data_dir)["variable_rows"]
    )
    return write_parquet(
        summaries.summarize_by_period(study_rows),
        new_scratch_path(spark, "variable-summary"),
    )


def variable_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of freshly written variable files, one file per measurement."""
    study = StudyData(spark, data_dir)
    output_dir = new_scratch_path(spark, "variable-files")
    extracts = study["encounters"], study["vitals"], study["labs"]
    return export.export_variable_files(*extracts, study.concepts, output_dir).table


def analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table to Parquet: clinical variables, baseline year and diabetes status per period."""
    study = StudyData(spark, data_dir)
    study_rows = summaries.select_study_rows(study["variable_rows"])
    status = compute_period_status(study.records, study.concepts)
    return write_parquet(
        panel.build_analysis_table(study_rows, status),
        new_scratch_path(spark, "analysis-panel"),
    )


def incident_prevalent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify diabetes status relative to each subject's glucose baseline: prevalent, incident, suspicious or noncase."""
    study = StudyData(spark, data_dir)
    study_rows = summaries.select_study_rows(study["variable_rows"])
    status = compute_period_status(study.records, study.concepts)
    return panel.export_case_groups(
        study_rows, status, new_scratch_path(spark, "case-groups")
    ).table


def prediagnosis_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each clinical variable's trajectory before diabetes onset, with noncases for comparison."""
    study = StudyData(spark, data_dir)
    study_rows = summaries.select_study_rows(study["variable_rows"])
    status = compute_period_status(study.records, study.concepts)
    record_times = get_record_times(study.extracts(EVENT_LAYOUTS))
    return panel.summarize_pre_onset_trajectories(
        study_rows, panel.case_groups(study_rows, status), record_times
    )


def subject_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's birth, death, last record, and exercise and sleep survey responses as CSV."""
    subject_rows = subjects.select_subject_rows(
        StudyData(spark, data_dir)["variable_rows"]
    )
    return write_csv(
        subjects.build_subject_table(subject_rows),
        new_scratch_path(spark, "subject-variables"),
    )

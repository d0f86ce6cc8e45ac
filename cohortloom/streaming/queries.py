"""Queries that replay study tables through the streaming jobs, restarting the stream after every batch."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.study import StudyData
from cohortloom.streaming.kidney_alerts import KidneyAlerts
from cohortloom.streaming.lab_files import ArchivedLabFileIngest
from cohortloom.streaming.prescriptions import NewPrescriptions
from cohortloom.streaming.running_totals import PeriodStatistics, VisitCohorts
from cohortloom.workspace import new_scratch_path


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the HbA1c rows from all landed laboratory files exactly once."""
    study = StudyData(spark, data_dir)
    return ArchivedLabFileIngest(
        spark, new_scratch_path(spark, "lab-files"), study.concepts
    ).replay(study["extract_lines"])


def stream_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each subject's visit count and latest visit date at the listed clinics."""
    study = StudyData(spark, data_dir)
    return VisitCohorts(
        spark, new_scratch_path(spark, "visit-totals"), study.concepts
    ).replay(study["encounters"])


def stream_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute laboratory statistics per subject and period, including all late-arriving results."""
    study = StudyData(spark, data_dir)
    return PeriodStatistics(
        spark, new_scratch_path(spark, "period-statistics"), study.concepts
    ).replay(study["labs"])


def stream_new_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prescriptions, each with its first delivery time."""
    study = StudyData(spark, data_dir)
    return NewPrescriptions(spark, new_scratch_path(spark, "prescriptions")).replay(
        study["medications"]
    )


def stream_kidney_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per subject and threshold, raised at the first delivery by which low eGFR spans 30 days."""
    study = StudyData(spark, data_dir)
    return KidneyAlerts(
        spark, new_scratch_path(spark, "kidney-alerts"), study.concepts
    ).replay(study["labs"])

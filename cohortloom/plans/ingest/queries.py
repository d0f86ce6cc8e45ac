"""Ingestion jobs for a directory of study tables. Landed files are read from its ``extract_lines`` archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.layouts import get_layout
from cohortloom.operators.deliveries import split_delivery_batches
from cohortloom.plans.ingest import handover, loading
from cohortloom.plans.ingest.current import CurrentDemographics, CurrentLabResults
from cohortloom.sources.lines import archive_to_lines
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file with its extract, line counts by type and number of manifest entries."""
    lines = archive_to_lines(StudyData(spark, data_dir)["extract_lines"])
    path = col("file_path")
    manifest_entries = loading.parse_manifest_entries(
        lines.filter(path.startswith("manifests/"))
    )
    return loading.build_file_audit(
        lines.filter(path.startswith("landing/")), manifest_entries
    )


def extract_ingest(
    spark: SparkSession, data_dir: str, extract: str = "Med"
) -> DataFrame:
    """Ingest an extract (medications by default) from the files listed in its manifests."""
    lines = archive_to_lines(StudyData(spark, data_dir)["extract_lines"])
    layout = get_layout(extract)
    return loading.store_load(
        loading.load_archived(lines, layout), layout, new_scratch_path(spark, "ingest")
    ).table


def cohort_extract_handover(
    spark: SparkSession, data_dir: str, cohort: str = "diabetes_study"
) -> DataFrame:
    """Export the cohort members' lines from every extract in the manifests, regardless of schema."""
    study = StudyData(spark, data_dir)
    load = handover.load_all_archived(archive_to_lines(study["extract_lines"]))
    return handover.export_cohort_extracts(
        load, study.members(cohort), new_scratch_path(spark, "handover")
    ).table


def demographics_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert all deliveries into a stored table and return each subject's current demographics."""
    target_table = CurrentDemographics(
        spark, new_scratch_path(spark, "current-demographics")
    )
    for batch in split_delivery_batches(
        StudyData(spark, data_dir)["demographics"], n_batches
    ):
        target_table.merge(batch)
    return target_table.read()


def lab_corrections_merge(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Merge all deliveries into a stored table and return the current lab results."""
    target_table = CurrentLabResults(spark, new_scratch_path(spark, "current-labs"))
    for batch in split_delivery_batches(StudyData(spark, data_dir)["labs"], n_batches):
        target_table.merge(batch)
    return target_table.read()

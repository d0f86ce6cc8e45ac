"""Entry points that run the term list tools on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import EVENT_LAYOUTS, ITEM_LAYOUTS
from cohortloom.plans.vocabulary import clinics, coverage, items
from cohortloom.sources.lines import archive_to_lines
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct item names of each loaded extract."""
    extracts = StudyData(spark, data_dir).extracts(ITEM_LAYOUTS)
    return items.export_item_lists(
        extracts, new_scratch_path(spark, "item-lists")
    ).table


def folder_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct item names per extract from the archived landing files."""
    lines = archive_to_lines(StudyData(spark, data_dir)["extract_lines"])
    return items.export_file_items(
        lines, "landing", new_scratch_path(spark, "folder-items")
    ).table


def clinic_term_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each clinic directory entry into match terms: the full line, name and code."""
    directory = clinics.get_directory_lines(StudyData(spark, data_dir)["concept_terms"])
    return clinics.export_clinic_terms(
        directory, new_scratch_path(spark, "clinic-terms")
    ).table


def concept_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and subjects matched by each concept."""
    study = StudyData(spark, data_dir)
    return coverage.count_concept_matches(
        study.extracts(EVENT_LAYOUTS), study["concept_terms"]
    )


def term_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per term to identify unused and overly broad terms."""
    study = StudyData(spark, data_dir)
    return coverage.count_term_hits(
        study.extracts(EVENT_LAYOUTS), study["concept_terms"]
    )


def unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent items per extract among rows that match no concept."""
    study = StudyData(spark, data_dir)
    return coverage.get_top_unmatched_items(
        study.extracts(ITEM_LAYOUTS), study.concepts
    )

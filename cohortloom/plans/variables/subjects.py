"""Build a wide table of birth, death, last record and survey responses, with one row per subject."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from cohortloom.functions.aggregates import max_where, min_where
from cohortloom.functions.text import file_label, file_name
from cohortloom.operators.frames import stack
from cohortloom.outcome import JobResult
from cohortloom.plans.variables.summaries import ANALYSIS_FILES, matches_file_filters
from cohortloom.sources.sinks import write_csv
from cohortloom.sources.variable_files import read_listed_variables

ANSWER_FOLDER, LIFE_FOLDER, LAST_RECORD_FOLDER = SUBJECT_FOLDERS = (
    "survey/",
    "demographic/",
    "last_records/",
)
SURVEY_LABELS = ("Exercise", "Sleep")


def select_subject_rows(variables: DataFrame) -> DataFrame:
    """Filter variable rows to the analysis files under ``SUBJECT_FOLDERS``."""
    return variables.filter(
        matches_file_filters(
            {folder: ANALYSIS_FILES[folder] for folder in SUBJECT_FOLDERS}
        )
    )


def build_subject_table(
    subject_rows: DataFrame, survey_labels: Sequence[str] = SURVEY_LABELS
) -> DataFrame:
    """Pivot ``select_subject_rows`` output to ``<prefix>_year``, ``_diff`` and ``_value`` columns per subject.

    Columns that share a prefix come from one record: the earliest with a year for birth and death, and the latest for
    the last record. Each survey question uses the response nearest the anchor date, breaking ties by the earliest.
    Nulls rank last in ties. Inconsistent years are preserved for the analyst to review.
    """
    year = col("dt_yr")
    diff = col("dt_diff")
    value = col("resultval")

    def is_from_file(folder: str, label: str) -> Column:
        return col("file_path").startswith(folder) & (file_label("file_path") == label)

    def flatten_record(prefix: str, record: Column, **fields: str) -> list[Column]:
        fields = {"year": "dt_yr", "diff": "dt_diff", **fields}
        return [
            record[field].alias(f"{prefix}_{suffix}")
            for suffix, field in fields.items()
        ]

    has_year = year.isNotNull()
    sort_key = struct(year, diff.isNull(), diff)
    aggregates = [
        *flatten_record(
            "birth", min_where(is_from_file(LIFE_FOLDER, "Dob") & has_year, sort_key)
        ),
        *flatten_record(
            "death", min_where(is_from_file(LIFE_FOLDER, "Dod") & has_year, sort_key)
        ),
        *flatten_record(
            "last_record",
            max_where(
                is_from_file(LAST_RECORD_FOLDER, "LastClinical") & has_year,
                struct(year, diff),
            ),
        ),
    ]
    for label in survey_labels:
        is_valid_response = (
            is_from_file(ANSWER_FOLDER, label) & value.isNotNull() & diff.isNotNull()
        )
        nearest_response = min_where(
            is_valid_response, struct(F.abs(diff), year.isNull(), year, diff, value)
        )
        aggregates += flatten_record(
            re.sub(r"\W", "_", label.lower()), nearest_response, value="resultval"
        )
    return subject_rows.groupBy("empi").agg(*aggregates)


def export_subject_table(
    spark: SparkSession,
    survey_manifest: str,
    demographic_manifest: str,
    last_record_manifest: str,
    output_path: str,
    survey_labels: Sequence[str] = SURVEY_LABELS,
    root: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write ``subject_table`` as CSV, from the variable files that three manifests name, wherever those lie."""
    manifests = zip(
        SUBJECT_FOLDERS, (survey_manifest, demographic_manifest, last_record_manifest)
    )
    sources = {
        folder: read_listed_variables(spark, [path], root, ANALYSIS_FILES[folder])
        for folder, path in manifests
    }
    basename = file_name("file_path")
    subject_rows = stack(
        source.rows.withColumn("file_path", concat(lit(folder), basename))
        for folder, source in sources.items()
    )
    written_df = write_csv(
        build_subject_table(subject_rows, survey_labels), output_path, headers=headers
    )
    return JobResult(
        written_df,
        {"ragged_records": stack(source.ragged for source in sources.values()).count()},
    )

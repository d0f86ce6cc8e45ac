"""Catalogue, baseline year and period statistics of variable files.

All functions take variable rows: ``file_path``, ``empi``, the year ``dt_yr``, the signed distance from an
anchor ``dt_diff``, and the value ``resultval``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring_index

from cohortloom.functions.logic import any_of
from cohortloom.functions.text import file_label, file_name
from cohortloom.functions.times import FIRST_STUDY_YEAR, period_of_year
from cohortloom.operators.medians import aggregate_with_median
from cohortloom.operators.summaries import count_rows_and_subjects, statistics

CLINICAL_FOLDER = "clinical/"
BASELINE_LABEL = "Gluc"

# File filters for the glucose-baseline analysis. A path must contain one of the substrings listed for its folder.
ANALYSIS_FILES = {
    CLINICAL_FOLDER: ("",),
    "survey/": ("",),
    "demographic/": ("Dob_gluc_bsl", "Dod_gluc_bsl"),
    "last_records/": ("LastClinical_gluc_bsl",),
}


def matches_file_filters(
    filters: Mapping[str, Sequence[str]] = ANALYSIS_FILES,
) -> Column:
    """Check whether ``file_path`` is under a listed folder and contains one of that folder's substrings."""
    path = col("file_path")
    return any_of(
        path.startswith(folder) & any_of(map(path.contains, substrings))
        for folder, substrings in filters.items()
    )


def build_file_catalog(
    variables: DataFrame, filters: Mapping[str, Sequence[str]] = ANALYSIS_FILES
) -> DataFrame:
    """Return one row per matching file, with its folder, name, label, row count and subject count."""
    path = col("file_path")
    return count_rows_and_subjects(
        variables.filter(matches_file_filters(filters)), path
    ).select(
        path,
        substring_index(path, "/", 1).alias("folder"),
        file_name(path).alias("file_name"),
        file_label(path).alias("label"),
        "n_rows",
        "n_subjects",
    )


def select_study_rows(variables: DataFrame, folder: str = CLINICAL_FOLDER) -> DataFrame:
    """Select the rows of files under ``folder`` from the first study year onwards, adding ``label`` and ``period``."""
    study_rows = variables.filter(
        col("file_path").startswith(folder) & (col("dt_yr") >= FIRST_STUDY_YEAR)
    )
    return study_rows.withColumns(
        {"label": file_label("file_path"), "period": period_of_year("dt_yr")}
    )


def baseline_years(
    study_rows: DataFrame, label: str = BASELINE_LABEL, legacy: bool = False
) -> DataFrame:
    """Return each subject's ``dt_yr`` nearest the anchor date in either direction, breaking ties by the earlier year.

    Expects ``select_study_rows`` output. ``legacy`` also considers records with a null result, as legacy exports did.
    """
    required_columns = ["dt_diff"] if legacy else ["dt_diff", "resultval"]
    nearest_year = F.min(struct(F.abs("dt_diff"), "dt_yr"))["dt_yr"]
    return (
        study_rows.filter(col("label") == label)
        .dropna(subset=required_columns)
        .groupBy("empi")
        .agg(nearest_year.alias("dt_yr"))
    )


def summarize_by_period(study_rows: DataFrame) -> DataFrame:
    """Summarise ``select_study_rows`` output by label, subject and period, including an exact median."""
    keys = ["label", "empi", "period"]
    summary = aggregate_with_median(
        study_rows, keys, "resultval", statistics("resultval")
    )
    return summary.select(*keys, "mean", "sd", "max", "median", "nobs")

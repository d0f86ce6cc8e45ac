"""Expand a clinic directory into exact-match terms. Encounters identify a clinic by name, code or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, substring_index, when

from cohortloom.functions.text import strip
from cohortloom.outcome import JobResult
from cohortloom.sources.lines import scan_text
from cohortloom.sources.sinks import write_list


def get_directory_lines(
    terms: DataFrame, concept: str = "clinic_directory"
) -> DataFrame:
    """Select the clinic directory from the term table as a ``line`` column."""
    return terms.filter(col("concept") == concept).select(col("term").alias("line"))


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the clinic directory from a text file as a ``line`` column."""
    return scan_text(spark, [path]).select(col("line_text").alias("line"))


def expand_directory(directory: DataFrame) -> DataFrame:
    """Return ``kind`` and ``term`` rows for each stripped line, plus the name and code of ``Name (code)`` lines."""
    code = regexp_extract("line", r"\A[^(]*(\([^)]*\))", 1)
    name = strip(substring_index("line", "(", 1))
    has_code = code != ""
    variants = directory.select(
        strip("line").alias("line"),
        when(has_code, name).alias("name"),
        when(has_code, code).alias("code"),
    )
    return variants.unpivot([], None, "kind", "term").dropna()


def export_clinic_terms(directory: DataFrame, output_path: str) -> JobResult:
    """Write the non-empty terms from ``expand_directory`` as a term list."""
    terms = expand_directory(directory)
    write_list(terms.filter(col("term") != ""), "term", output_path)
    return JobResult(terms)

"""Turning variable files into one typed table, with an account of everything that was set aside."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from cohortloom.functions.text import file_label
from cohortloom.operators.frames import create_small_table
from cohortloom.outcome import JobResult
from cohortloom.sources.manifests import iter_listed_paths, read_manifests
from cohortloom.sources.sinks import write_csv
from cohortloom.sources.tables import SOURCE_LINE, write_with_quarantine
from cohortloom.sources.variable_files import (
    COLUMNS,
    NUMERIC_COLUMNS,
    FileStatus,
    open_variable_files,
)

TABLE = "variable_rows"


def ingest_variable_files(
    spark: SparkSession,
    manifests: Sequence[str],
    output_dir: str,
    root: str | None = None,
) -> JobResult:
    """Load the files listed in the manifests into ``output_dir``, which any analysis can use as its data directory.

    ``variable_rows.parquet`` holds the valid records, with values unchanged, plus their file path and label.
    ``variable_rows_quarantine`` holds the raw text of ragged and unparseable records, and
    ``variable_rows_files`` reports which files were missing or lacked a column. A rerun overwrites all three.
    """
    paths = iter_listed_paths(read_manifests(spark, manifests, root))
    source = open_variable_files(spark, paths, root, ["empi", *NUMERIC_COLUMNS])
    problem = col("problem")
    invalid_record = when(problem.isNotNull(), struct(problem, "record")).alias(
        SOURCE_LINE
    )
    records_df = source.records.select(
        "file_path", file_label("file_path").alias("label"), *COLUMNS, invalid_record
    )
    valid_df, invalid_df = write_with_quarantine(
        records_df, col(SOURCE_LINE).isNull(), f"{output_dir}/{TABLE}.parquet"
    )

    quarantine_df = write_csv(
        invalid_df.select("file_path", f"{SOURCE_LINE}.*"),
        f"{output_dir}/{TABLE}_quarantine",
    )
    file_status_df = create_small_table(
        spark, source.files, **dict.fromkeys(FileStatus._fields, "string")
    )
    write_csv(file_status_df.coalesce(1), f"{output_dir}/{TABLE}_files")
    status_counts = Counter(file.status for file in source.files)
    problem_counts = (
        count_if(problem == name).alias(f"{name}_records")
        for name in ("ragged", "unreadable")
    )
    report = {
        f"{status}_files": status_counts[status]
        for status in ("loaded", "rejected", "missing")
    }
    report |= {
        **quarantine_df.agg(*problem_counts).first().asDict(),
        "n_rows": valid_df.count(),
    }
    return JobResult(valid_df.drop(SOURCE_LINE), report)

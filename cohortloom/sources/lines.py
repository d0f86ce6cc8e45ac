"""Read text files as a table of lines, and parse plain-text lists from them.

A *lines* table has ``file_path``, ``line_text`` and the line's location in its file: ``block`` (0 for the
start of the file) and ``position`` within that block. It can be built from static files, a file
stream, or an archive table with one row per line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from cohortloom.functions.text import strip
from cohortloom.storage import escape_glob

# Split on line feeds only. A preceding carriage return is whitespace that downstream readers strip.
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def source_file() -> Column:
    """Return the path of each row's source file."""
    return decode_path(col("_metadata.file_path"))


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and block to each line from the text reader. Supports streaming DataFrames."""
    block = col("_metadata.file_block_start")
    return text_df.select(
        source_file().alias("file_path"),
        block.alias("block"),
        col("value").alias("line_text"),
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``position`` to ``with_source_metadata`` output. Tasks read each block in order, even on retry."""
    return lines.withColumn("position", monotonically_increasing_id())


def scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files and folders as text with source metadata. A filter on ``file_path`` prunes files from the scan."""
    return with_source_metadata(
        spark.read.options(**TEXT_READ_OPTIONS).text(
            [escape_glob(path) for path in paths]
        )
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files and folders into a lines table. Large files are split across tasks."""
    return with_position(scan_text(spark, paths))


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each ``file_path`` in a lines table with its stripped first line.

    For an archive, the filter is pushed down to the Parquet scan. For files, ``read_first_lines`` avoids the scan.
    """
    first_line = strip(min_by("line_text", "position")).alias("line_text")
    return lines.filter(col("block") == 0).groupBy("file_path").agg(first_line)


def archive_to_lines(archive: DataFrame) -> DataFrame:
    """Convert an archive with ``file_path``, ``line_no`` (1-based) and ``line_text`` to a lines table."""
    block = (col("line_no") > 1).cast("int").alias("block")
    return archive.select(
        "file_path", block, "line_text", col("line_no").alias("position")
    )


def parse_list_entries(
    df: DataFrame, input_column: str, output_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the stripped, non-blank lines of a list as ``output_column``. Duplicates are preserved."""
    return df.select(*keep, strip(input_column).alias(output_column)).filter(
        col(output_column) != ""
    )


def read_list(spark: SparkSession, path: str, output_column: str) -> DataFrame:
    """Read a term list or id list from a file or a folder of part files."""
    return parse_list_entries(scan_text(spark, [path]), "line_text", output_column)

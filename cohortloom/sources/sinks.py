"""Write job outputs.

Every output is a folder of part files, written in parallel and overwritten on rerun. Writers that return
a DataFrame read it back from the output, so that downstream steps and reports do not recompute it.
"""

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from cohortloom.errors import InputError
from cohortloom.sources.lines import source_file, decode_path
from cohortloom.storage import Location, escape_glob

# RFC 4180 quoting, preserving whitespace. Null is an empty field and an empty string is a pair of quotes.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# With the default nullValue of "", the CSV reader would also convert quoted empty strings to null.
_NULL_SENTINEL = "\0null\0"

# File names expected in an output folder: part files by format, and Spark's markers and checksums.
_CSV_PARTS, _PARQUET_PARTS, _TEXT_PARTS = (
    rf"part-.*\.{extension}" for extension in ("csv", "parquet", "txt")
)
_METADATA_FILE_PATTERN = r"_.*|\..*\.crc|\.spark-staging.*"


def dated_name(stem: str, run_date: dt.date | None = None) -> str:
    """Append the run date (today by default) to ``stem``, e.g. ``stem_2021-03-04``."""
    return f"{stem}_{(run_date or dt.date.today()).isoformat()}"


def resolve_header_names(
    columns: Sequence[str], headers: Mapping[str, str] | None
) -> dict[str, str]:
    """Map each column renamed by ``headers`` to its output name. Raises ``InputError`` if an entry matches no column.

    A ``*`` wildcard in a key is substituted into its value, as in ``{"period_*_mean": "Period_*_Mean"}``.
    """
    renames = {}
    for source, target in (headers or {}).items():
        pattern = re.escape(source).replace(r"\*", "(.*)", 1)
        matches = [
            match for column in columns if (match := re.fullmatch(pattern, column))
        ]
        if not matches:
            raise InputError(
                f"there is no column {source} to rename; the output has {', '.join(columns)}"
            )
        renames |= {
            match[0]: target.replace("*", match[1], 1) if match.groups() else target
            for match in matches
        }
    return renames


def with_headers(df: DataFrame, headers: Mapping[str, str] | None) -> DataFrame:
    """Rename the columns of ``df`` according to ``resolve_header_names``."""
    renames = resolve_header_names(df.columns, headers)
    return (
        df.toDF(*(renames.get(column, column) for column in df.columns))
        if renames
        else df
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write CSV and read it back. ``headers`` (see ``resolve_header_names``) renames columns in the file only."""
    output_df = with_headers(df, headers)
    _safe_overwrite_writer(output_df, path, _CSV_PARTS).options(
        header=header, **CSV_OPTIONS
    ).csv(path)
    return read_csv(df.sparkSession, [path], output_df.schema, header).toDF(*df.columns)


def write_csv_per_label(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    folder: str,
    run_date: dt.date,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one CSV per label to ``folder/<label>_<run date>`` in a single pass over ``df``."""
    spark = df.sparkSession
    writer = _safe_overwrite_writer(
        with_headers(df, headers), folder, f"{column}=.*|.*_{run_date.isoformat()}"
    )
    writer.partitionBy(column).options(header=True, **CSV_OPTIONS).csv(folder)
    for label, partition in zip(
        labels, _partition_folders(spark, folder, column, labels)
    ):
        partition.rename(dated_name(label, run_date))
    paths = [f"{folder}/{dated_name(label, run_date)}" for label in labels]
    label = regexp_extract(
        "_metadata.file_path", rf"/([^/]*)_{run_date.isoformat()}/[^/]*$", 1
    )
    return (
        read_csv(spark, paths, df.drop(column).schema)
        .withColumn(column, label)
        .select(*df.columns)
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, header: bool = True
) -> DataFrame:
    """Read ``write_csv`` output back losslessly."""
    options = {
        "header": header,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        **CSV_OPTIONS,
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv([escape_glob(path) for path in paths])
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    _safe_overwrite_writer(df, path, _PARQUET_PARTS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned by ``columns`` to enable partition pruning.

    ``rebalance`` first shuffles each partition's rows into as few tasks as their size allows, to avoid small files.
    """
    df = df.hint("rebalance", *columns) if rebalance else df
    writer = _safe_overwrite_writer(
        df.sortWithinPartitions(*columns, *sort_by),
        path,
        f"{columns[0]}=.*|{_PARQUET_PARTS}",
    )
    writer.partitionBy(*columns).parquet(path)


def write_table(
    df: DataFrame, name: str, path: str | None = None, n_buckets: int | None = None
) -> DataFrame:
    """Create or replace a catalog table, stored at ``path`` if given and in the warehouse otherwise.

    If ``n_buckets`` is set, the table is bucketed and sorted by ``empi``, with one file per bucket.
    """
    df = df.repartition(n_buckets, "empi") if n_buckets else df
    writer = (
        _safe_overwrite_writer(df, path, _PARQUET_PARTS).option("path", path)
        if path
        else df.write.mode("overwrite")
    )
    writer = writer.bucketBy(n_buckets, "empi").sortBy("empi") if n_buckets else writer
    writer.format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def write_list(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line with no header or quoting, the format used for term lists and id lists.

    Nulls and values containing a line feed are dropped, since the format cannot represent them.
    """
    _safe_overwrite_writer(
        _filter_valid_list_entries(df, column).select(column), path, _TEXT_PARTS
    ).text(path)


def write_lists(
    df: DataFrame, column: str, group_column: str, groups: Iterable[str], folder: str
) -> None:
    """Write one list per group to ``folder/<group_column>=<group>`` in one pass. Empty groups also get a folder."""
    _safe_overwrite_writer(
        _filter_valid_list_entries(df, column).select(group_column, column),
        folder,
        f"{group_column}=.*",
    ).partitionBy(group_column).text(folder)
    _partition_folders(df.sparkSession, folder, group_column, groups)


def write_headed_lines(
    lines: DataFrame, headers: DataFrame, folder: str, n_parts: int
) -> DataFrame:
    """Write each group's lines unchanged to at most ``n_parts`` files, each starting with the group's header.

    Both inputs have a group column followed by a text column. Files are written to ``folder/<group column>=<group>``.
    Returns the group and ``file_path`` of each file.
    """
    group_column = headers.columns[0]
    part_ids = explode(sequence(lit(0), lit(n_parts - 1)))
    header_rows = headers.toDF(group_column, "line").select(
        "*", part_ids.alias("part"), lit(0).alias("place")
    )
    data_rows = lines.toDF(group_column, "line").select(
        "*", pmod(F.hash("line", spark_partition_id()), lit(n_parts)), lit(1)
    )
    sorted_rows = (
        header_rows.union(data_rows)
        .repartitionById(n_parts, "part")
        .sortWithinPartitions(group_column, "place")
    )
    writer = _safe_overwrite_writer(
        sorted_rows.select(group_column, "line"), folder, f"{group_column}=.*"
    ).option("maxRecordsPerFile", 0)
    writer.partitionBy(group_column).text(folder)
    files = lines.sparkSession.read.load(
        escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    group = decode_path(
        regexp_extract(source_file(), f"/{group_column}=([^/]*)/[^/]*$", 1)
    )
    return files.select(group.alias(group_column), source_file().alias("file_path"))


def count_invalid_list_entries(df: DataFrame, column: str) -> int:
    """Count the rows that ``write_list`` drops."""
    return df.filter(col(column).isNull() | col(column).contains("\n")).count()


def _filter_valid_list_entries(df: DataFrame, column: str) -> DataFrame:
    return df.filter(~col(column).contains("\n"))


def _partition_folders(
    spark: SparkSession, folder: str, column: str, values: Iterable[str]
) -> list[Location]:
    partitions = [Location(spark, f"{folder}/{column}={value}") for value in values]
    for partition in partitions:
        partition.make_folder()
    return partitions


def _safe_overwrite_writer(
    df: DataFrame, path: str, allowed_pattern: str
) -> DataFrameWriter:
    """Return an overwrite writer. Raises ``InputError`` if ``path`` holds anything but prior output of this kind."""
    for name in Location(df.sparkSession, path).names():
        if not re.fullmatch(f"{allowed_pattern}|{_METADATA_FILE_PATTERN}", name):
            raise InputError(
                f"{path} holds {name}, which is not an earlier output of this kind; choose another path"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")

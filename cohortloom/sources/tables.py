"""Table partitioning and bucketing, to reduce the data that jobs scan and shuffle.

An ingested table is written in a single pass with its quarantined lines, which go to the hidden ``_set_aside``
subdirectory. Event rows are partitioned by year, so date-range queries can prune partitions. A table may also have
a copy bucketed by subject, which allows joins and aggregations by subject without a shuffle.
"""

import hashlib
import json
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, year
from pyspark.sql.types import StructType

from cohortloom.errors import InputError
from cohortloom.sources.sinks import write_partitioned, write_table
from cohortloom.storage import Location, escape_glob

# Metadata columns of an ingested table: two partition columns and each row's source line.
ROUTE = "line_route"
FILED_YEAR = "filed_year"
SOURCE_LINE = "source_line"

_SET_ASIDE = "_set_aside"
_BUCKET_MARKER = "_buckets"


def write_with_quarantine(
    df: DataFrame, is_valid: Column, path: str, event_time: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``path`` and quarantine the rest in one pass. Return both, read back from storage.

    With ``event_time``, rows are partitioned by year, with a separate partition for undated rows. They are rebalanced
    first (a shuffle), so each year gets a few large files and a large year is split across tasks.
    """
    spark = df.sparkSession
    partition_cols = {ROUTE: when(is_valid, "loaded").otherwise("set_aside")}
    if event_time is not None:
        partition_cols[FILED_YEAR] = year(event_time)
    write_partitioned(
        df.withColumns(partition_cols),
        path,
        list(partition_cols),
        rebalance=event_time is not None,
    )

    valid_path, invalid_path = (
        f"{path}/{ROUTE}={route}" for route in ("loaded", "set_aside")
    )
    if not Location(spark, valid_path).exists():
        df.limit(0).write.parquet(valid_path)
    if Location(spark, invalid_path).exists():
        Location(spark, invalid_path).move_to(f"{path}/{_SET_ASIDE}/lines")
    else:
        Location(spark, f"{path}/{_SET_ASIDE}/lines").make_folder()
    reader = spark.read.schema(df.schema)
    return tuple(
        reader.parquet(escape_glob(p)).drop(FILED_YEAR)
        for p in (valid_path, f"{path}/{_SET_ASIDE}/lines")
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table. Tables partitioned by year keep the ``FILED_YEAR`` column."""
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"table {path} does not exist")
    df = spark.read.schema(
        _get_cached_schema(spark, path, location.modified())
    ).parquet(escape_glob(path))
    return df.drop(ROUTE, SOURCE_LINE) if ROUTE in df.columns else df


def write_bucketed_by_subject(
    df: DataFrame, path: str, n_buckets: int, source: str
) -> None:
    """Write ``df``, read from the table at ``source``, in ``n_buckets`` files bucketed by ``empi``."""
    spark = df.sparkSession
    marker = {
        "buckets": n_buckets,
        "columns": df.schema.toDDL(),
        "source": _fingerprint(spark, source),
    }
    write_table(df, _catalog_name(spark, path, marker), path, n_buckets)
    Location(spark, f"{path}/{_BUCKET_MARKER}").write_text(json.dumps(marker))


def read_bucketed_by_subject(
    spark: SparkSession, path: str, source: str
) -> DataFrame | None:
    """Read the output of ``write_bucketed_by_subject``. Return ``None`` if it is missing or ``source`` has changed.

    Spark gets bucketing metadata only from its catalog, so the table is registered there if necessary.
    """
    file = Location(spark, f"{path}/{_BUCKET_MARKER}")
    if not file.exists() or (marker := json.loads(file.read_text()))[
        "source"
    ] != _fingerprint(spark, source):
        return None
    name = _catalog_name(spark, path, marker)
    schema_ddl = StructType.fromDDL(marker["columns"]).toDDL()
    storage_ddl = f"USING parquet CLUSTERED BY (empi) SORTED BY (empi) INTO {marker['buckets']:d} BUCKETS"
    location = (
        Location(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) {storage_ddl} LOCATION '{location}'"
    )
    spark.catalog.refreshTable(name)
    # A union preserves its inputs' bucketing only if their columns are not qualified by a table name.
    return spark.table(name).toDF(*spark.table(name).columns)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a table's file names, plus the modification time for a single-file table, to detect rewrites."""
    location = Location(spark, path)
    file_names = sorted(
        file.rpartition("/")[2] for file in read_table(spark, path).inputFiles()
    )
    return _digest([file_names, location.modified() if location.is_file() else None])


def _catalog_name(spark: SparkSession, path: str, marker: dict) -> str:
    return f"by_subject_{_digest([Location(spark, path).qualified(), marker['buckets'], marker['columns']])}"


def _digest(values: list) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:32]


@lru_cache(maxsize=256)
def _get_cached_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Infer a Parquet schema. Inference runs a Spark job, so the result is cached until the table is modified."""
    df = spark.read.parquet(escape_glob(path))
    if FILED_YEAR in df.columns:
        # Partition discovery cannot infer the year's type if every row is undated.
        df = df.withColumn(FILED_YEAR, col(FILED_YEAR).cast("int"))
    return df.schema

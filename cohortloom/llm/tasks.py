"""Helpers for running Python over texts in Spark tasks with bounded memory, and materializing intermediate results."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cohortloom
from cohortloom.errors import require_columns
from cohortloom.llm.arrays import SLICE_BYTES, to_flat_bytes, row_slices, run_starts
from cohortloom.storage import Location, ManagedFolder
from cohortloom.workspace import materialize, get_checkpoint_dir

MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Return the text as non-null, valid UTF-8, the form used by every operator."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of the text, used as the join key for results that depend only on the text."""
    return unhex(sha2(sanitize_text(), 256))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a sort and join key, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    require_columns(docs_df, ["doc_id", "text"], "the corpus")
    return docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples of NumPy or Arrow columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``, to bound the size of derived arrays."""
    for batch in batches:
        yield from (
            batch[rows] for rows in row_slices(to_flat_bytes(batch["text"])[1], size)
        )


def split_batch(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same key."""
    return (
        batch[start:stop]
        for start, stop in pairwise(np.flatnonzero(np.append(run_starts(keys), True)))
    )


def group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``column``, yielding each key with an iterator over its batches."""
    parts = (
        part
        for batch in batches
        for part in split_batch(batch, batch[column].to_numpy(zero_copy_only=False))
    )
    return groupby(parts, lambda part: part[column][0].as_py())


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_buckets(df: DataFrame, size: Column, bucket_size: int) -> int:
    """Return the total ``size`` divided by ``bucket_size``, rounded up to a positive multiple of the shuffle partitions."""
    return max(
        math.ceil(
            (df.agg(F.sum(size)).first()[0] or 0)
            / bucket_size
            / get_shuffle_partitions(df)
        ),
        1,
    ) * get_shuffle_partitions(df)


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Assign the integer ``bucket`` values to partitions round-robin, keeping each bucket's rows contiguous."""
    return df.repartitionById(
        get_shuffle_partitions(df), "bucket"
    ).sortWithinPartitions("bucket")


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` takes a batch of ``input_cols`` and yields results in consecutive chunks.

    The remaining columns of ``df`` stay in the JVM.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [_to_record_batch(chunk, arrow_schema) for chunk in func(*columns)]
        ).to_struct_array()

    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it again each time.
    computed = arrow_udf(compute, spark_schema).asNondeterministic()(*input_cols)
    name = unique_column_name(df, "computed")
    return (
        df.withColumn(name, computed)
        .withColumns({field: col(name)[field] for field in spark_schema.names})
        .drop(name)
    )


def with_text_columns(
    docs_df: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``with_computed_columns`` on the text and ``extra_cols``, passing ``func`` about ``size`` bytes at a time."""
    require_columns(docs_df, ["text"], "the corpus")

    def apply_in_slices(*columns: pa.Array) -> Iterator[tuple]:
        for rows in row_slices(to_flat_bytes(columns[0])[1], size):
            yield func(*(column[rows] for column in columns))

    return with_computed_columns(
        docs_df, apply_in_slices, schema, sanitize_text(), *extra_cols
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each write in this context as soon as the write commits.

    If contexts overlap, only the one that enabled the setting disables it.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, leaving none of its data on the executors."""
    with dropping_shuffle_files(df.sparkSession):
        return materialize(df, label)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(cohortloom.__file__).parent
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = ManagedFolder(spark, get_checkpoint_dir(spark), "cohortloom-code")
        target = Location(spark, f"{folder.path}/cohortloom-code.zip")
        target.write_bytes(archive.getvalue())
        spark.sparkContext.addPyFile(target.qualified())
    _contexts_with_package.add(spark.sparkContext)


def _to_record_batch(columns: tuple, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)

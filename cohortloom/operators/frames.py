"""Helpers to project, tag and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from cohortloom.errors import require_columns


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], **types: str
) -> DataFrame:
    """Create a settings or coefficients table with size statistics. ``types`` maps column names to types, in order."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(types)}
    return spark.createDataFrame(
        pa.table(columns), ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def select_required(
    df: DataFrame, columns: Sequence[str], source_name: str = "the input"
) -> DataFrame:
    """Select ``columns``, raising a clear error that mentions ``source_name`` if any is missing."""
    require_columns(df, columns, source_name)
    return df.select(*columns)


def add_constant_columns(df: DataFrame, /, **constants: object) -> DataFrame:
    """Add constant columns, such as the source of the rows."""
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_tables(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with ``stack``, recording each one's name in a leading ``source_table`` column."""
    return stack(
        df.select(lit(name).alias("source_table"), "*") for name, df in frames.items()
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference,
    so a parsed date that is tested twice and then used is parsed three times. Generator output is never
    inlined, and a one-element generator stays inside whole-stage code generation.
    """
    column_order = df.columns
    other_columns = [column for column in column_order if column not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *column_order
    )

"""Counts and descriptive statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, stddev_samp, when

from cohortloom.functions.logic import ColumnOrName
from cohortloom.functions.times import get_period
from cohortloom.operators.frames import select_required


def count_rows_and_subjects(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``n_rows`` and exact ``n_subjects`` per key, or overall if no keys are given.

    Spark first aggregates to one row per key and subject, which distributes a skewed key across all tasks.
    """
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"), count_distinct("empi").alias("n_subjects")
    )


def profile_extract(df: DataFrame) -> DataFrame:
    """Return one row with the row count, the subject count, and whether any subject has multiple rows."""
    return count_rows_and_subjects(df).withColumn(
        "multiple_per_subject", col("n_rows") > col("n_subjects")
    )


def get_distinct_items(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` as ``item``, including null if present."""
    return select_required(df, [column]).toDF("item").distinct()


def find_frequent_subjects(
    df: DataFrame, min_rows: int, count_column: str = "n_rows"
) -> DataFrame:
    """Return subjects with at least ``min_rows`` rows. This counts rows, not distinct days."""
    return (
        df.groupBy("empi")
        .agg(count("*").alias(count_column))
        .filter(col(count_column) >= min_rows)
    )


def statistics(value: ColumnOrName) -> list[Column]:
    """Return aggregates for ``nobs`` (all rows) and the ``mean``, sample ``sd``, ``min`` and ``max`` of ``value``."""
    return [
        count("*").alias("nobs"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def period_stats(
    df: DataFrame, time_column: str, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``statistics`` per subject, period and any extra ``by`` columns. Supports streaming DataFrames."""
    return df.groupBy(*by, "empi", get_period(time_column).alias("period")).agg(
        *statistics(value_column)
    )


def count_codes(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each numeric code column, named in ``measure``, by code and by period in a single pass.

    Rows with a ``code`` hold its frequency. Rows with a ``period`` hold the number of non-null codes in
    that period, which may be zero.
    """
    codes = panel.select("period", *(col(column).cast("double") for column in columns))
    counts = (
        codes.groupBy("period", *columns)
        .count()
        .unpivot(["period", "count"], None, "measure", "code")
    )
    non_null_count = F.sum(when(col("code").isNotNull(), col("count")).otherwise(0))
    grouped = counts.groupingSets(
        [["measure", "code"], ["measure", "period"]], "measure", "code", "period"
    )
    return grouped.agg(non_null_count.alias("n_rows")).dropna(
        how="all", subset=["code", "period"]
    )

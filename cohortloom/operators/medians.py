"""Exact medians for groups of any size.

The input is read once into a materialized table of value counts per group. Spark's ``percentile`` can compute the
median from these counts, but collects all distinct values of a group in one task. Clamping values to a range that
contains the middle values preserves the median and reduces cardinality. For large groups, that range is first
found from histograms of the counts, which benefit from map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    floor,
    greatest,
    grouping,
    least,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from cohortloom.functions.logic import all_of
from cohortloom.functions.numbers import clamp
from cohortloom.workspace import materialize

MAX_VALUES_PER_GROUP = 100_000
HISTOGRAM_CELLS = 4096


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    aggregates: Sequence[Column],
    median_column: str = "median",
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` plus the exact median of the finite numbers in ``column``.

    ``df`` is read once, and no task holds more than ``max_values`` values of a group.
    """
    counts = materialize(_value_counts(df, keys, column, aggregates), "value-counts")
    ranges = counts.filter(col("_range").isNotNull()).select(*keys, "_range.*")
    exceeds_limit = (col("_inside") > max_values) & (col("_low") < col("_high"))
    median_input = col("_value")
    if not ranges.filter(exceeds_limit).isEmpty():
        ranges = materialize(ranges.filter(exceeds_limit), "median-ranges")
        while not ranges.filter(exceeds_limit).isEmpty():
            narrowed = _narrow_ranges(
                _join_ranges(counts, ranges.filter(exceeds_limit), keys, "inner"), keys
            )
            ranges = materialize(
                ranges.filter(~exceeds_limit).unionByName(narrowed), "median-ranges"
            )
        counts = _join_ranges(counts, ranges, keys, "left")
        median_input = _clamped_value()

    totals = any_value("_totals", True)
    median = percentile(median_input, 0.5, col("_n"))
    aggregated = counts.groupBy(*keys).agg(
        totals.alias("_totals"), median.alias(median_column)
    )
    return aggregated.select(*keys, "_totals.*", median_column)


def _value_counts(
    df: DataFrame, keys: Sequence[str], column: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Count each ``_value`` per group as ``_n``, adding a group summary row with ``_totals`` and ``_range``."""
    value_range = struct(
        F.min(column).alias("_low"),
        F.max(column).alias("_high"),
        count(column).alias("_inside"),
    )
    value_keys = [*keys, "_value"]
    is_summary_row = grouping("_value") == 1
    return (
        df.withColumn("_value", col(column))
        .groupingSets([list(keys), value_keys], *value_keys)
        .agg(
            count(column).alias("_n"),
            when(is_summary_row, struct(*aggregates)).alias("_totals"),
            when(is_summary_row, value_range).alias("_range"),
        )
    )


def _join_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_range_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(ranges.withColumnsRenamed(key_aliases), join_condition, how)


def _clamped_value() -> Column:
    return clamp("_value", col("_low"), col("_high"))


def _narrow_ranges(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's range to the histogram bin that contains its middle values."""
    value = _clamped_value()
    low = col("_low")
    high = col("_high")
    # Halving avoids overflow. Each endpoint gets its own bin so that every iteration makes progress.
    fraction = coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), lit(0.0))
    bin_index = (
        when(value == low, -1)
        .when(value == high, HISTOGRAM_CELLS + 1)
        .otherwise(floor(fraction * HISTOGRAM_CELLS))
    )
    histogram = (
        counts.filter(col("_value").isNotNull())
        .groupBy(*keys, bin_index.alias("_cell"))
        .agg(
            F.sum("_n").alias("_size"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
        )
    )

    window = Window.partitionBy(*keys)
    midpoint = F.sum("_size").over(window) / 2
    cumsum = F.sum("_size").over(window.orderBy("_cell"))
    median_bins = histogram.withColumn(
        "_middle", midpoint.between(cumsum - col("_size"), cumsum)
    ).filter("_middle")
    # With two median bins, the median lies between the lower bin's maximum and the upper bin's minimum.
    inner_edges = (F.min("_max"), F.max("_min"))
    return median_bins.groupBy(*keys).agg(
        least(*inner_edges).alias("_low"),
        greatest(*inner_edges).alias("_high"),
        when(count("*") == 1, F.sum("_size")).otherwise(0).alias("_inside"),
    )

"""Reshape panels: tables with one row per subject and period.

Windows partitioned by subject are safe from skew here, since a subject has at most one row per period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.window import WindowSpec

from cohortloom.functions.logic import ColumnOrName
from cohortloom.functions.times import STUDY_PERIODS, period_label, period_number

PANEL_KEYS = ("empi", "period")


def timeline() -> WindowSpec:
    """Return a window partitioned by subject and ordered by period."""
    return Window.partitionBy("empi").orderBy("period")


def over_all_periods(aggregate: Column) -> Column:
    """Evaluate an aggregate over a window spanning all of a subject's periods."""
    return aggregate.over(
        timeline().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def cumulative_max(value: ColumnOrName) -> Column:
    """Return the running maximum per subject. It carries forward over nulls; leading nulls stay null."""
    return F.max(value).over(
        timeline().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def densify_periods(panel: DataFrame, n_periods: int = STUDY_PERIODS) -> DataFrame:
    """Add a null-filled row for each of a subject's missing periods from 1 to ``n_periods``.

    Each row generates the missing periods before it, and the last row also those after it. This reuses the
    partitioning by subject, whereas a join to a grid would shuffle the panel again.
    """
    period = col("period")

    def period_range(start: Column, end: Column) -> Column:
        return when(start <= end, sequence(start, end)).otherwise(array())

    gap_before = period_range(
        lag(period, 1, 0).over(timeline()) + 1, least(period - 1, lit(n_periods))
    )
    gap_after = period_range(
        period + 1, when(lead(period).over(timeline()).isNull(), n_periods)
    )
    expanded = panel.withColumn("_period", concat(gap_before, array(period), gap_after))
    expanded = expanded.withColumn("_period", explode("_period"))
    is_original = col("_period") == period
    masked_values = {
        name: when(is_original, col(name))
        for name in panel.columns
        if name not in PANEL_KEYS
    }
    return expanded.withColumns({**masked_values, "period": col("_period")}).drop(
        "_period"
    )


def pivot_periods(
    panel: DataFrame, templates: Mapping[str, str], periods: Sequence[int]
) -> DataFrame:
    """Pivot to one row per subject, with a column for each requested period and value.

    ``templates`` maps a value column to its output name template, such as ``"period_{}_mean"``. The
    output schema does not depend on which periods occur in the data; missing periods yield nulls.
    """
    pivot_exprs = [
        expr(
            f"max(IF(period = {period:d}, `{column}`, NULL)) AS `{template.format(period)}`"
        )
        for period in periods
        for column, template in templates.items()
    ]
    return panel.groupBy("empi").agg(*pivot_exprs)


def unpivot_periods(
    wide_df: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot to a panel, parsing the period from each column name. Null values are kept."""
    long_df = wide_df.unpivot("empi", list(columns), "period", value_column)
    return long_df.withColumn("period", period_number("period"))


def unpivot_stats(panel: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per subject, period and statistic. ``labels`` maps a column to its ``attr`` value."""
    id_columns = [*PANEL_KEYS, "period_name"]
    values = [
        col(column).cast("double").alias(label) for column, label in labels.items()
    ]
    labeled = panel.select(
        *PANEL_KEYS, period_label("period").alias("period_name"), *values
    )
    return labeled.unpivot(id_columns, list(labels.values()), "attr", "stat_value")


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort by subject id as a string, then period. This is a global sort, so apply it right before a write."""
    return panel.orderBy(*PANEL_KEYS)

"""Trajectories of a single vitals item, such as BMI, across the study periods."""

import datetime as dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.functions.numbers import to_number
from cohortloom.layouts import VITALS
from cohortloom.operators.filters import filter_min_year, filter_value
from cohortloom.operators.panels import pivot_periods, unpivot_stats
from cohortloom.operators.summaries import period_stats
from cohortloom.outcome import JobResult
from cohortloom.sources.sinks import dated_name, write_csv

TRAJECTORY_PERIODS = range(1, 12)
STATISTIC_NAMES = {
    "mean": "Mean",
    "sd": "SD",
    "min": "Min",
    "max": "Max",
    "nobs": "Nobs",
}


def item_period_stats(vitals: DataFrame, item: str = "BMI") -> DataFrame:
    """Compute statistics per subject and period for exact matches of ``item``, from the first study year onward."""
    item_df = filter_value(vitals, VITALS.item_column, item)
    item_df = item_df.select(
        "empi", VITALS.time().alias("time"), to_number("result_value").alias("value")
    )
    return period_stats(filter_min_year(item_df, "time"), "time", "value")


def build_long_trajectory(vitals: DataFrame, item: str = "BMI") -> DataFrame:
    """Unpivot the period statistics to one row per subject, period and statistic."""
    return unpivot_stats(item_period_stats(vitals, item), STATISTIC_NAMES)


def build_wide_trajectory(
    vitals: DataFrame, item: str = "BMI", periods: Iterable[int] = TRAJECTORY_PERIODS
) -> DataFrame:
    """Pivot to one row per subject with ``period_<n>_<statistic>`` columns. Periods sort as strings (10 before 2)."""
    stats = item_period_stats(vitals, item).withColumn(
        "nobs", col("nobs").cast("double")
    )
    templates = {name: f"period_{{}}_{name}" for name in sorted(STATISTIC_NAMES)}
    return pivot_periods(stats, templates, sorted(periods, key=str))


def export_trajectory(
    vitals: DataFrame,
    output_dir: str,
    item: str = "BMI",
    periods: Iterable[int] = TRAJECTORY_PERIODS,
    run_date: dt.date | None = None,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write the output of ``build_wide_trajectory`` as CSV to ``<output_dir>/trajectory_<item>_<run_date>``."""
    path = f"{output_dir}/" + dated_name(
        "trajectory_" + re.sub(r"\W+", "-", item), run_date
    )
    return JobResult(
        write_csv(build_wide_trajectory(vitals, item, periods), path, headers=headers),
        {"path": path},
    )

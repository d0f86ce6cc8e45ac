"""Compute each subject's follow-up period from their first and last records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count

from cohortloom.functions.aggregates import max_where
from cohortloom.functions.logic import case_when
from cohortloom.functions.times import cast_to_date, full_days_between
from cohortloom.layouts import get_layout
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.frames import union_tables


def get_record_times(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source_table``, ``empi`` and ``time`` for every dated row in the event extracts."""
    times = {
        table: df.select("empi", get_layout(table).time().alias("time"))
        for table, df in extracts.items()
    }
    return drop_missing(union_tables(times), "time")


def summarize_follow_up(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each subject's first and last record times, last source table, follow-up days and distinct record days.

    If several tables share the latest timestamp, the first in alphabetical order is used.
    """
    tables = sorted(extracts)
    max_times = [
        max_where(col("source_table") == table, "time").alias(table) for table in tables
    ]
    daily_df = (
        get_record_times(extracts)
        .groupBy("empi", cast_to_date("time"))
        .agg(F.min("time").alias("first"), *max_times)
    )

    first_time = F.min("first")
    last_time = array_max(array(*(F.max(table) for table in tables)))
    return daily_df.groupBy("empi").agg(
        first_time.alias("first_record_at"),
        last_time.alias("last_record_at"),
        case_when((F.max(table) == last_time, table) for table in tables).alias(
            "last_source"
        ),
        full_days_between(first_time, last_time).alias("follow_up_days"),
        count("*").alias("n_days"),
    )

"""Size, subject coverage and delivery quality metrics for whole extracts, keyed by table name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, sha2, to_json, unhex

from cohortloom.functions.aggregates import max_where
from cohortloom.functions.times import full_days_between
from cohortloom.layouts import CROSSWALK, get_layout
from cohortloom.operators.frames import union_tables
from cohortloom.operators.summaries import profile_extract

LATE_AFTER_DAYS = 365


def profile_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_extract`` on each table, including empty ones, and union the results."""
    return union_tables({table: profile_extract(df) for table, df in extracts.items()})


def count_rows_per_subject(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each subject's rows per table as ``n_<table>``; ``orphan`` flags subjects missing from the crosswalk."""
    ids = union_tables({table: df.select("empi") for table, df in extracts.items()})
    counts = (
        count_if(col("source_table") == table).alias(f"n_{table}") for table in extracts
    )
    return (
        ids.groupBy("empi")
        .agg(*counts)
        .withColumn("orphan", col(f"n_{CROSSWALK.table}") == 0)
    )


def summarize_delivery_quality(
    extracts: Mapping[str, DataFrame], late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return total, undated, late and new row counts and the event time range per event table and delivery.

    A single scan feeds two grouping sets: by delivery, and by content hash to find the delivery in which each row
    first appeared. Hashing avoids shuffling long free-text fields.
    """
    hashed_df = union_tables(
        {table: _hash_rows(df, table) for table, df in extracts.items()}
    )
    metrics = {
        "n_rows": count("*"),
        "n_undated": count_if(col("time").isNull()),
        "n_late": count_if(full_days_between("time", "delivered_at") > late_after_days),
        "first_time": F.min("time"),
        "last_time": F.max("time"),
    }
    grouping_sets = [["source_table", "delivery"], ["source_table", "content"]]
    grouped_df = hashed_df.groupingSets(
        grouping_sets, "source_table", "delivery", "content"
    ).agg(
        F.min("delivered_at").alias("delivered_at"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    n_rows, n_undated, n_late, *times = (
        max_where(col("content").isNull(), name).alias(name) for name in metrics
    )
    n_new = count("content").alias("n_new")
    return grouped_df.groupBy("source_table", "delivered_at").agg(
        n_rows, n_undated, n_late, n_new, *times
    )


def _hash_rows(df: DataFrame, table: str) -> DataFrame:
    row_json = to_json(
        array(*(column for column in df.columns if column != "delivered_at"))
    )
    return df.select(
        "delivered_at",
        col("delivered_at").alias("delivery"),
        unhex(sha2(row_json, 256)).alias("content"),
        get_layout(table).time().alias("time"),
    )

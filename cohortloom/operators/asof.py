"""An as-of join that avoids sorting all of a subject's rows in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from cohortloom.functions.times import cast_to_date
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.frames import stack
from cohortloom.operators.joins import skew_join
from cohortloom.workspace import materialize


def asof_join(
    df: DataFrame, time_column: str, events: DataFrame, event_time_column: str
) -> DataFrame:
    """Left-join each row to its subject's latest event at or before the row's timestamp.

    Ties between events are broken by the greatest values of the remaining columns, with nulls ordered lowest.

    The lookup runs over distinct timestamps instead of rows, using two windows: timestamps per subject and day,
    and days per subject. Both have bounded partition sizes regardless of row count. Each input is read once.
    ``df`` is materialized, so select only the required columns beforehand.
    """
    df = materialize(df, "as-of-rows")
    event_columns = [
        event_time_column,
        *(
            column
            for column in events.columns
            if column not in ("empi", event_time_column)
        ),
    ]
    lookup_times = drop_missing(df.select("empi", time_column), time_column).withColumn(
        "_asked", lit(True)
    )
    event_structs = drop_missing(events, event_time_column).select(
        "empi",
        col(event_time_column).alias(time_column),
        struct(*event_columns).alias("_event"),
    )
    timestamps = (
        stack([lookup_times, event_structs])
        .groupBy("empi", time_column)
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
    )
    timestamps = materialize(timestamps, "moments").withColumn(
        "_day", cast_to_date(time_column)
    )

    prior_days_window = (
        Window.partitionBy("empi")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_prior_events = (
        timestamps.groupBy("empi", "_day")
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
        .withColumn("_earlier", F.max("_event").over(prior_days_window))
        .filter("_asked")
        .select("empi", "_day", "_earlier")
    )
    intraday_window = Window.partitionBy("empi", "_day").orderBy(time_column)
    latest_events = (
        timestamps.withColumn("_event", F.max("_event").over(intraday_window))
        .filter("_asked")
        .join(latest_prior_events, ["empi", "_day"])
        .select("empi", time_column, coalesce("_event", "_earlier").alias("_event"))
    )
    joined = skew_join(
        [df, materialize(latest_events, "latest-events")], ["empi", time_column], "left"
    )
    return joined.select(*df.columns, "_event.*")

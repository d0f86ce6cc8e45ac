"""Build a single table of all subject events, tagged with concepts and partitioned by year.

The timeline is built once, then serves chart reviews and date range queries without rescanning the extracts.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    lag,
    lit,
    nullif,
    row_number,
    year,
)
from pyspark.sql.types import StructType

from cohortloom.errors import InputError
from cohortloom.functions.times import cast_to_date
from cohortloom.layouts import get_layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import within_bounds, within_years
from cohortloom.operators.frames import add_pushdown_barrier, union_tables
from cohortloom.operators.joins import join_details, semi_join
from cohortloom.operators.summaries import count_rows_and_subjects
from cohortloom.outcome import JobResult
from cohortloom.plans.subjects.follow_up import get_record_times
from cohortloom.sources.sinks import write_partitioned
from cohortloom.storage import Location, escape_glob

SCHEMA = (
    "empi string, source_table string, event_at timestamp_ntz, event_year int, item string, detail string, "
    "concepts string, day_no int, gap_days int"
)

# Source columns for an event's item and detail, by extract.
ITEM_DETAIL_COLUMNS = {
    "encounters": ("clinic_name", None),
    "vitals": ("concept_name", "result_value"),
    "labs": ("group_id", "result_value"),
    "medications": ("medication", None),
    "diagnoses": ("diagnosis_name", "code"),
}


def build_event_timeline(
    extracts: Mapping[str, DataFrame], concepts: Concepts
) -> DataFrame:
    """Return one ``SCHEMA`` row per event extract row, including unmatched, duplicate and undated rows.

    The ``concepts`` column is a sorted, comma-separated list of matched concepts. ``day_no`` numbers the subject's
    distinct event days, and ``gap_days`` is the number of days since the previous one. Both are null for undated rows.

    Days are numbered from a second, deduplicated scan of just the ID and date columns. This avoids sorting all of a
    subject's events in one task and distributes the events of a very large subject by day.
    """
    days = get_record_times(extracts).select("empi", cast_to_date("time").alias("day"))
    window = Window.partitionBy("empi")
    days = days.distinct().withColumns(
        {
            "day_no": row_number().over(window.orderBy("day")),
            "gap_days": datediff("day", lag("day").over(window.orderBy("day"))),
        }
    )
    events = union_tables(
        {
            table: _to_timeline_events(df, table, concepts)
            for table, df in extracts.items()
        }
    )
    derived = {
        "day": cast_to_date("event_at"),
        "event_year": year("event_at"),
        "concepts": nullif("concepts", lit("")),
    }
    events = add_pushdown_barrier(events, "event_at", "concepts").withColumns(derived)
    return join_details(events, days, ["empi", "day"]).select(
        *StructType.fromDDL(SCHEMA).names
    )


def write_timeline(
    extracts: Mapping[str, DataFrame], concepts: Concepts, path: str
) -> JobResult:
    """Write the timeline partitioned by year (null for undated rows), and report counts per extract."""
    timeline = build_event_timeline(extracts, concepts)
    write_partitioned(timeline, path, ["event_year"], sort_by=["empi", "event_at"])
    stored_df = read_timeline(timeline.sparkSession, path)
    report = {table: {"n_rows": 0, "n_subjects": 0} for table in extracts}
    for table, n_rows, n_subjects in count_rows_and_subjects(
        stored_df, "source_table"
    ).collect():
        report[table] = {"n_rows": n_rows, "n_subjects": n_subjects}
    return JobResult(stored_df, report)


def read_timeline(
    spark: SparkSession,
    path: str,
    members: DataFrame | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read the events of ``members``, a cohort of any size, within the date range, pruning partitions by year.

    All subjects are returned if ``members`` is omitted. Undated rows are included only if neither bound is set.
    """
    if not Location(spark, path).exists():
        raise InputError(f"there is no timeline at {path}")
    stored_df = (
        spark.read.schema(SCHEMA)
        .parquet(escape_glob(path))
        .select(*StructType.fromDDL(SCHEMA).names)
    )
    date_filter = within_years(col("event_year"), start, end) & within_bounds(
        col("event_at"), start, end
    )
    return semi_join(stored_df.filter(date_filter), members)


def _to_timeline_events(df: DataFrame, table: str, concepts: Concepts) -> DataFrame:
    (item_column, detail_column), concept_names = ITEM_DETAIL_COLUMNS[
        table
    ], concepts.names(table)
    return concepts.with_lists(df, table, concept_names).select(
        "empi",
        get_layout(table).time().alias("event_at"),
        col(item_column).alias("item"),
        (col(detail_column) if detail_column else lit(None).cast("string")).alias(
            "detail"
        ),
        concat_ws(",", concepts.hits(concept_names, table).cast("array<string>")).alias(
            "concepts"
        ),
    )

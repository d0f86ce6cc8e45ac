"""Load landed text files into Parquet tables, with an audit trail of all rejected data."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from cohortloom.functions.times import timestamp_ntz_literal, parse_time
from cohortloom.layouts import ITEM_LAYOUTS, Layout
from cohortloom.operators.summaries import profile_extract
from cohortloom.outcome import JobResult
from cohortloom.sources.delimited import (
    LoadResult,
    audit_files,
    summarize_files,
    load_lines,
    load_manifests,
    count_lines_by_kind,
)
from cohortloom.sources.lines import parse_list_entries
from cohortloom.sources.sinks import write_csv, write_parquet
from cohortloom.sources.tables import SOURCE_LINE, write_with_quarantine


def parse_manifest_entries(manifest_lines: DataFrame) -> DataFrame:
    """Parse manifest lines into one row per entry, with ``file_path`` and ``listed_at``."""
    with_position = manifest_lines.withColumn(
        "listed_at", struct("file_path", "block", "position")
    )
    return parse_list_entries(
        with_position, "line_text", "file_path", keep=["listed_at"]
    )


def build_file_audit(
    lines: DataFrame,
    manifest_entries: DataFrame,
    layouts: Sequence[Layout] = ITEM_LAYOUTS,
) -> DataFrame:
    """Run ``audit_files`` on the landed lines and add the number of manifest entries for each file."""
    entry_counts = manifest_entries.groupBy("file_path").agg(
        count("*").alias("times_listed")
    )
    audit = audit_files(count_lines_by_kind(lines, layouts), layouts)
    return audit.join(entry_counts, "file_path", "left").fillna({"times_listed": 0})


def load_archived(lines: DataFrame, layout: Layout) -> LoadResult:
    """Load an extract from a multi-file archive using the archive's ``filelist_<code>`` manifests."""
    manifests = lines.filter(col("file_path").endswith(f"/filelist_{layout.name}"))
    return load_lines(lines, layout, parse_manifest_entries(manifests))


def store_load(
    load: LoadResult,
    layout: Layout,
    output_dir: str,
    delivered_at: dt.date | None = None,
) -> JobResult:
    """Write ``<table>.parquet``, ``<table>_quarantine`` and ``<table>_files`` under ``output_dir``.

    ``output_dir`` can then be used as any job's data directory. If given, ``delivered_at`` is added to each row for
    jobs that distinguish deliveries. Dates matching the layout's ``date_formats`` are normalized to the standard
    format. The raw lines are scanned once. Event rows are partitioned by year and retain their source file position.
    """
    lines = layout.with_standard_dates(load.routed, layout.date_formats)
    lines = (
        lines
        if delivered_at is None
        else lines.withColumn("delivered_at", timestamp_ntz_literal(delivered_at))
    )
    event_time = (
        parse_time(layout.time_column) if layout.time_column in lines.columns else None
    )
    valid, rejected = write_with_quarantine(
        lines, load.is_good, f"{output_dir}/{layout.table}.parquet", event_time
    )
    write_csv(
        replace(load, routed=rejected).quarantine,
        f"{output_dir}/{layout.table}_quarantine",
    )
    files = write_csv(
        replace(load, routed=valid.union(rejected)).files,
        f"{output_dir}/{layout.table}_files",
    )
    table = valid.drop("row_order", SOURCE_LINE)
    return JobResult(
        table, {**summarize_files(files), **profile_extract(table).first().asDict()}
    )


def ingest_extract(
    spark: SparkSession,
    layout: Layout,
    manifests: Sequence[str],
    output_dir: str,
    root: str | None = None,
    delivered_at: dt.date | None = None,
) -> JobResult:
    """Load the files listed in the manifests and write them with ``store_load``.

    Relative manifest entries are resolved against ``root``.
    """
    return store_load(
        load_manifests(spark, layout, manifests, root), layout, output_dir, delivered_at
    )

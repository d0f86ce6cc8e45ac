"""Export every delivered extract in its original format, filtered to a study's cohort."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, count_if, lit, substr

from cohortloom.functions.text import file_name
from cohortloom.layouts import SEPARATOR
from cohortloom.operators.frames import add_constant_columns
from cohortloom.operators.joins import join_details
from cohortloom.operators.membership import build_membership_prefilter
from cohortloom.operators.summaries import count_rows_and_subjects
from cohortloom.outcome import JobResult
from cohortloom.sources.lines import parse_list_entries
from cohortloom.sources.own_headers import (
    InferredSchemaLoadResult,
    load_with_inferred_schema,
)
from cohortloom.sources.sinks import write_csv, write_headed_lines, write_lists
from cohortloom.workspace import materialize

MANIFEST_FOLDER = "manifests/"
MANIFEST_PREFIX = "filelist_"
ROWS_PER_FILE = 2_000_000


def load_all_archived(lines: DataFrame) -> InferredSchemaLoadResult:
    """Load every extract in a line archive that has a manifest at ``manifests/.../filelist_<extract name>``."""
    basename = file_name("file_path")
    manifests = lines.filter(
        col("file_path").startswith(MANIFEST_FOLDER)
        & basename.startswith(MANIFEST_PREFIX)
    )
    with_extract_name = manifests.withColumn(
        "extract_name", substr(basename, lit(len(MANIFEST_PREFIX) + 1))
    )
    return load_with_inferred_schema(
        lines,
        parse_list_entries(
            with_extract_name, "line_text", "file_path", keep=["extract_name"]
        ),
    )


def export_cohort_extracts(
    load: InferredSchemaLoadResult, members: DataFrame, folder: str
) -> JobResult:
    """Write the cohort members' lines and return them as ``extract_name``, ``empi``, ``header`` and ``record``.

    The outputs under ``folder`` are each extract's pipe-delimited files (``extracts``), their manifests
    (``manifests``), and CSVs of malformed lines (``quarantine``) and per-file load statuses (``files``).
    Malformed lines cannot be attributed to a subject, so the quarantine must not be shared with the study.
    """
    is_malformed = col("ragged_line").isNotNull()
    candidates = load.records.filter(
        is_malformed | build_membership_prefilter(load.records, members)
    )
    flagged = join_details(
        candidates, add_constant_columns(members.select("empi").distinct(), member=True)
    )
    filtered = flagged.filter(is_malformed | col("member")).withColumn(
        "record", array_join("fields", SEPARATOR)
    )
    filtered = materialize(filtered.drop("fields", "member"), "kept-lines")
    headers = load.headers.withColumn("header", array_join("header", SEPARATOR))
    member_rows = join_details(
        filtered.filter(~is_malformed), headers, ["extract_name"]
    ).select("extract_name", "empi", "header", "record")

    counts = (
        headers.join(
            count_rows_and_subjects(member_rows, "extract_name"), "extract_name", "left"
        )
        .drop("header")
        .fillna(0)
    )
    extract_stats = {
        name: {"n_rows": n_rows, "n_subjects": n_subjects}
        for name, n_rows, n_subjects in counts.collect()
    }
    n_partitions = math.ceil(
        sum(stats["n_rows"] for stats in extract_stats.values()) / ROWS_PER_FILE
    )
    written = write_headed_lines(
        member_rows.select("extract_name", "record"),
        headers,
        f"{folder}/extracts",
        max(n_partitions, 1),
    )
    write_lists(written, "file_path", "extract_name", [], f"{folder}/manifests")
    malformed = filtered.filter(is_malformed).select(
        "extract_name", "file_path", "ragged_line"
    )
    file_audit = load.files.groupBy(*load.files.columns).agg(
        count("*").alias("times_listed")
    )
    quarantine = write_csv(malformed, f"{folder}/quarantine")
    files = write_csv(file_audit, f"{folder}/files")

    failure_counts = (
        count_if(col("status") == status).alias(f"{status}_files")
        for status in ("rejected", "missing")
    )
    report = {
        "extracts": extract_stats,
        **files.agg(*failure_counts).first().asDict(),
        "ragged_lines": quarantine.count(),
    }
    return JobResult(member_rows, report)

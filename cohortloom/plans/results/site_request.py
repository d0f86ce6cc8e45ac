"""Export a data request from an extract type that has no predefined layout."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from cohortloom.operators.concepts import Concepts
from cohortloom.outcome import JobResult
from cohortloom.plans.results.selection import select_concept_rows_with_counts
from cohortloom.sources.own_headers import load_extracts_with_inferred_schema
from cohortloom.sources.sinks import write_csv


def export_site_request(
    spark: SparkSession,
    extract_name: str,
    manifests: Sequence[str],
    concepts: Concepts,
    concept: str,
    output: str,
    *,
    time_field: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    date_formats: Sequence[str] = (),
    headers: Mapping[str, str] | None = None,
    root: str | None = None,
) -> JobResult:
    """Write the concept's rows with ``time_field`` in the date range as CSV, and report match counts before filtering.

    ``concepts`` must reference the extract by name and its fields in lowercase. ``headers`` maps the fields to export,
    in order, to their output names; by default all fields are exported under their original names. A field used for
    matching, date filtering or renaming raises an error if it is missing from the extract's header.
    """
    load = load_extracts_with_inferred_schema(spark, {extract_name: manifests}, root)
    layout, df = load.table(extract_name)
    layout = replace(
        layout,
        time_column=time_field and layout.column_for(time_field),
        date_formats=tuple(date_formats),
    )
    headers = headers or {field: field for field in layout.fields}
    aliases = {layout.column_for(field): name for field, name in headers.items()}
    result = select_concept_rows_with_counts(
        df, layout, concepts, concept, start=start, end=end, columns=list(aliases)
    )
    file_counts = {
        f"{status}_files": count
        for status, count in load.files.distinct().groupBy("status").count().collect()
    }
    return JobResult(
        write_csv(result.table.select(*aliases), output, headers=aliases),
        {**result.report, **file_counts},
    )

"""Export raw results for a requested list of subjects and a date range."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from cohortloom.layouts import LABS, VITALS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import filter_time
from cohortloom.operators.frames import select_required, stack, add_constant_columns
from cohortloom.operators.joins import cohort_left_join, semi_join
from cohortloom.operators.measurements import measurements
from cohortloom.outcome import JobResult
from cohortloom.sources.sinks import resolve_header_names, write_csv
from cohortloom.workspace import materialize

# Default measures and date range for a request.
MEASURES = ("bmi", "hba1c", "glucose")
REQUEST_START = dt.date(2018, 1, 1)
REQUEST_END = dt.date(2018, 12, 31)

# Output columns that follow the two ID columns, in order.
RESULT_COLUMNS = (
    "measured_at",
    "concept_name",
    "code_type",
    "group_id",
    "test_id",
    "test_description",
    "test_status",
    "abnormal_flag",
    "specimen_type",
    "correction_flag",
    "clinic",
    "result_value",
    "units",
    "result_text",
    "reference_range",
    "encounter_number",
    "inpatient_outpatient",
    "data_source",
)
CHART_ONLY_COLUMNS = ("measured_at", *VITALS.columns[2:], "data_source")


def requested_rows(
    crosswalk: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    members: DataFrame,
    concepts: Concepts,
    measures: Sequence[str] = MEASURES,
    start: dt.date = REQUEST_START,
    end: dt.date = REQUEST_END,
) -> DataFrame:
    """Return the raw text results within the date range for each registered member and ``measure``.

    A member with no results for a measure gets one null-filled row, so the requester can see who was queried.
    """
    concepts.require(measures, VITALS.table, LABS.table)
    results = filter_time(
        measurements(vitals, labs, concepts, measures), "measured_at", start, end
    )
    results = results.select(col("concept").alias("measure"), "empi", *RESULT_COLUMNS)
    registered_df = semi_join(
        select_required(crosswalk, ["empi", "subject_id"], "crosswalk"), members
    )
    registered_df = materialize(registered_df, "registered-members")
    results = materialize(semi_join(results, registered_df), "requested-results")
    member_measures = registered_df.select(
        explode(lit(list(measures))).alias("measure"), "empi", "subject_id"
    )
    return cohort_left_join(member_measures, results, ["measure", "empi"])


def export_data_request(
    crosswalk: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    members: DataFrame,
    concepts: Concepts,
    output_paths: Mapping[str, str],
    start: dt.date = REQUEST_START,
    end: dt.date = REQUEST_END,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write one CSV per measure to its path in ``output_paths``.

    Measures recorded only in vitals, such as BMI, are written without the lab columns.
    """
    header_names = resolve_header_names(
        ["empi", "subject_id", *RESULT_COLUMNS], headers
    )
    request_df = requested_rows(
        crosswalk, vitals, labs, members, concepts, list(output_paths), start, end
    )
    request_df = materialize(request_df, "requested-rows", partition_by=["measure"])
    written_dfs = []
    for measure, path in output_paths.items():
        columns = (
            RESULT_COLUMNS
            if concepts.tests(measure, LABS.table)
            else CHART_ONLY_COLUMNS
        )
        measure_df = request_df.filter(col("measure") == measure).select(
            "empi", "subject_id", *columns
        )
        measure_headers = {
            column: name
            for column, name in header_names.items()
            if column in measure_df.columns
        }
        written_dfs.append(
            add_constant_columns(
                write_csv(measure_df, path, headers=measure_headers), measure=measure
            )
        )
    combined_df = stack(written_dfs)
    return JobResult(
        combined_df.select(*sorted(combined_df.columns, key=request_df.columns.index))
    )

"""Making variable files from the extracts."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, year

from cohortloom.functions.times import cast_to_date
from cohortloom.layouts import ENCOUNTERS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.joins import skew_join
from cohortloom.operators.measurements import MEASUREMENT_CONCEPTS, measurements
from cohortloom.outcome import JobResult
from cohortloom.plans.cohorts.visits import filter_clinic_visits
from cohortloom.sources.sinks import dated_name, write_csv_per_label
from cohortloom.workspace import materialize


def variables_from_extracts(
    encounters: DataFrame, vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return dated measurements with ``dt_diff``, the days since the subject's first visit to a listed clinic."""
    first_visit = F.min(cast_to_date(ENCOUNTERS.time())).alias("anchor")
    anchors = (
        filter_clinic_visits(encounters, concepts).groupBy("empi").agg(first_visit)
    )
    dated_df = drop_missing(measurements(vitals, labs, concepts), "measured_at")
    dated_df = materialize(
        dated_df.select("empi", "concept", "measured_at", "value"), "dated-results"
    )
    return skew_join(
        [dated_df, materialize(anchors, "anchors")], ["empi"], "left"
    ).select(
        col("concept").alias("label"),
        "empi",
        year("measured_at").alias("dt_yr"),
        datediff(cast_to_date("measured_at"), "anchor").cast("double").alias("dt_diff"),
        col("value").alias("resultval"),
    )


def export_variable_files(
    encounters: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    concepts: Concepts,
    output_dir: str,
    run_date: dt.date | None = None,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write one CSV per measurement type to ``output_dir/variables_<run date>/<label>_<run date>``."""
    run_date = run_date or dt.date.today()
    path = f"{output_dir}/{dated_name('variables', run_date)}"
    variables = variables_from_extracts(encounters, vitals, labs, concepts)
    return JobResult(
        write_csv_per_label(
            variables, "label", MEASUREMENT_CONCEPTS, path, run_date, headers
        ),
        {"path": path},
    )

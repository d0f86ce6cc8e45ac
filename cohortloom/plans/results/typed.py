"""Build results with parsed timestamps and numeric values, and link results to visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.functions.times import date_text, get_period, full_days_between
from cohortloom.layouts import ENCOUNTERS, LABS
from cohortloom.operators.asof import asof_join
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.measurements import (
    measurements,
    extract_measurements,
    convert_weights_to_pounds,
)


def build_typed_results(
    vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return all measurements in long format, with weights in pounds. Unparseable rows are kept with their raw text."""
    return convert_weights_to_pounds(measurements(vitals, labs, concepts)).select(
        "empi",
        "concept",
        "data_source",
        "measured_at",
        date_text("measured_at").alias("date_text"),
        get_period("measured_at").alias("period"),
        "result_value",
        col("value").alias("result_number"),
    )


def link_to_visits(
    labs: DataFrame,
    encounters: DataFrame,
    concepts: Concepts,
    names: Sequence[str] = ("hba1c", "glucose"),
) -> DataFrame:
    """As-of join lab results, which have no encounter number, to the latest visit at or before each result."""
    results = extract_measurements(labs, LABS, concepts, names).select(
        "empi", "concept", "measured_at", "result_value"
    )
    visits = encounters.select(
        "empi", ENCOUNTERS.time().alias("visit_at"), "encounter_number"
    )
    joined_df = asof_join(results, "measured_at", visits, "visit_at")
    return joined_df.withColumn(
        "days_since_visit", full_days_between("visit_at", "measured_at")
    )

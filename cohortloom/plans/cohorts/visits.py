"""Cohorts of subjects with visits to the listed clinics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, zeroifnull

from cohortloom.layouts import ENCOUNTERS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.summaries import find_frequent_subjects
from cohortloom.outcome import JobResult
from cohortloom.sources.sinks import write_list
from cohortloom.workspace import materialize

CLINIC_CONCEPT = "listed_clinic"

# Subjects with at least this many visits count as regular patients, whose records are likely to be complete.
MIN_REGULAR_VISITS = 2


def filter_clinic_visits(
    encounters: DataFrame, concepts: Concepts, clinic_concept: str = CLINIC_CONCEPT
) -> DataFrame:
    """Filter encounters to the listed clinics. ``encounters`` may be a streaming DataFrame."""
    concepts.require([clinic_concept], ENCOUNTERS.table)
    return concepts.select(encounters, ENCOUNTERS.table, clinic_concept)


def build_visit_cohorts(
    visit_counts: DataFrame, thresholds: Sequence[int] = (1, MIN_REGULAR_VISITS)
) -> DataFrame:
    """Return one row per subject and ``min_visits`` threshold where ``n_visits >= min_visits``."""
    with_threshold = visit_counts.withColumn(
        "min_visits", explode(lit(list(thresholds)))
    )
    return with_threshold.filter(col("n_visits") >= col("min_visits")).select(
        "min_visits", "empi"
    )


def deliver_visit_cohorts(
    encounters: DataFrame,
    concepts: Concepts,
    any_visit_output: str,
    two_visits_output: str,
    clinic_concept: str = CLINIC_CONCEPT,
) -> JobResult:
    """Write the id lists of subjects with at least one and at least two visits to the listed clinics."""
    visits = filter_clinic_visits(encounters, concepts, clinic_concept)
    visit_counts = materialize(
        find_frequent_subjects(visits, 1, "n_visits"), "visit-counts"
    )
    is_regular = col("n_visits") >= MIN_REGULAR_VISITS
    write_list(visit_counts, "empi", any_visit_output)
    write_list(visit_counts.filter(is_regular), "empi", two_visits_output)
    metrics = visit_counts.agg(
        zeroifnull(F.sum("n_visits")).alias("matched_rows"),
        count("*").alias("matched_subjects"),
        count_if(is_regular).alias("subjects_with_two_visits"),
    )
    return JobResult(build_visit_cohorts(visit_counts), metrics.first().asDict())

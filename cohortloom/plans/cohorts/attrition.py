"""Inclusion criteria for the diabetes study and the number of subjects excluded at each step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from cohortloom.functions.logic import case_when
from cohortloom.layouts import DIAGNOSES
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import filter_min_year
from cohortloom.operators.frames import stack, add_constant_columns
from cohortloom.operators.measurements import measurements
from cohortloom.outcome import JobResult
from cohortloom.plans.cohorts.visits import MIN_REGULAR_VISITS, filter_clinic_visits
from cohortloom.sources.sinks import write_list
from cohortloom.workspace import materialize

# SQL predicates on a subject's row count per record type, applied in order.
INCLUSION_CRITERIA = (
    "registrations > 0",
    "visits > 0",
    f"visits >= {MIN_REGULAR_VISITS}",
    "hba1c_values > 0",
    "t1_diagnoses = 0",
)


def steps_passed(
    crosswalk: DataFrame,
    encounters: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    diagnoses: DataFrame,
    concepts: Concepts,
) -> DataFrame:
    """Return ``steps`` per subject: the number of ``INCLUSION_CRITERIA`` met before the first failure."""
    hba1c = measurements(vitals, labs, concepts, ["hba1c"]).filter(
        col("value").isNotNull()
    )
    sources = {
        "registrations": crosswalk,
        "visits": filter_clinic_visits(encounters, concepts),
        "hba1c_values": filter_min_year(hba1c, "measured_at"),
        "t1_diagnoses": concepts.select(diagnoses, DIAGNOSES.table, "t1_diagnosis"),
    }
    rows = stack(
        add_constant_columns(df.select("empi"), kind=index)
        for index, df in enumerate(sources.values())
    )
    counts = (
        count_if(col("kind") == index).alias(name) for index, name in enumerate(sources)
    )
    failures = (
        (~expr(criterion), n_passed)
        for n_passed, criterion in enumerate(INCLUSION_CRITERIA)
    )
    return (
        rows.groupBy("empi")
        .agg(*counts)
        .select("empi", case_when(failures, len(INCLUSION_CRITERIA)).alias("steps"))
    )


def build_attrition_table(subjects: DataFrame) -> DataFrame:
    """Count the subjects remaining and newly excluded at each step, given the output of ``steps_passed``."""
    steps = col("steps")
    step_counts = (
        struct(
            lit(step).alias("step_no"),
            count_if(steps >= step).alias("n_subjects"),
            count_if(steps == step - 1).alias("n_excluded"),
        )
        for step in range(1, len(INCLUSION_CRITERIA) + 1)
    )
    return (
        subjects.filter(steps > 0)
        .agg(array(*step_counts).alias("rows"))
        .select(inline("rows"))
    )


def deliver_attrition(subjects: DataFrame, output_path: str) -> JobResult:
    """Write the ids of subjects from ``steps_passed`` who meet all criteria, and return the attrition table."""
    subjects = materialize(subjects, "steps-passed")
    write_list(
        subjects.filter(col("steps") == len(INCLUSION_CRITERIA)), "empi", output_path
    )
    return JobResult(build_attrition_table(subjects))

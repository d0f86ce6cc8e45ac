"""Survival analysis of the time from a subject's first BMI measurement to a type 2 diabetes diagnosis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    product,
)

from cohortloom.functions.aggregates import min_where
from cohortloom.functions.times import cast_to_date
from cohortloom.layouts import DIAGNOSES
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.measurements import measurements
from cohortloom.plans.phenotypes.extremes import ObesityThresholds


def compute_diagnosis_free_time(
    vitals: DataFrame, diagnoses: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return baseline ``obese``, ``follow_up_days`` and ``had_event`` per subject undiagnosed at their first BMI.

    Subjects without a type 2 diagnosis are censored at their last BMI measurement or diagnosis of any kind.
    """
    bmi = drop_missing(
        measurements(vitals, None, concepts, ["bmi"]), "measured_at", "value"
    )
    day = cast_to_date("measured_at")
    bmi_summary = bmi.groupBy("empi").agg(
        F.min(day).alias("entry"),
        min_where(col("value") >= ObesityThresholds().bmi, day)
        .eqNullSafe(F.min(day))
        .alias("obese"),
        F.max(day).alias("last_bmi"),
    )
    diagnoses = concepts.with_lists(diagnoses, DIAGNOSES.table, ["t2_diagnosis"])
    diagnosis_dates = (
        diagnoses.withColumn("day", cast_to_date(DIAGNOSES.time()))
        .groupBy("empi")
        .agg(
            min_where(concepts.matches("t2_diagnosis", DIAGNOSES.table), "day").alias(
                "event"
            ),
            F.max("day").alias("last_diagnosis"),
        )
    )
    at_risk = bmi_summary.join(diagnosis_dates, "empi", "left").filter(
        "event IS NULL OR event > entry"
    )
    end_date = coalesce("event", greatest("last_bmi", "last_diagnosis"))
    return at_risk.select(
        "empi",
        "obese",
        datediff(end_date, "entry").alias("follow_up_days"),
        col("event").isNotNull().alias("had_event"),
    )


def kaplan_meier(
    subjects: DataFrame,
    group_col: str,
    duration_col: str = "follow_up_days",
    event_col: str = "had_event",
) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate for each group at every event time.

    Subjects are pre-aggregated by duration, so each window partition has one row per distinct duration.
    """
    exit_counts = subjects.groupBy(group_col, duration_col).agg(
        count("*").alias("n_exits"), count_if(event_col).alias("n_events")
    )
    group_window = Window.partitionBy(group_col)
    survival = product(1 - col("n_events") / col("n_at_risk")).over(
        group_window.orderBy(duration_col)
    )
    return (
        exit_counts.withColumn(
            "n_at_risk", F.sum("n_exits").over(group_window.orderBy(desc(duration_col)))
        )
        .filter(col("n_events") > 0)
        .select(
            group_col, duration_col, "n_at_risk", "n_events", survival.alias("survival")
        )
    )

"""Drug exposure over time, and HbA1c around the start of treatment.

Rows are pre-aggregated by subject and day, so the number of days bounds the rows per window partition and join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, lag, try_divide

from cohortloom.functions.aggregates import sum_where
from cohortloom.functions.logic import holds
from cohortloom.functions.times import cast_to_date
from cohortloom.layouts import MEDICATIONS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.measurements import measurements

DRUG_CONCEPTS = (
    "t1_drug",
    "t2_drug",
    "insulin",
    "noninsulin_drug",
    "diabetes_drug",
    "statin",
    "lipid_drug",
)


def build_treatment_episodes(
    medications: DataFrame,
    concepts: Concepts,
    drug_concepts: Sequence[str] = DRUG_CONCEPTS,
    max_gap_days: int = 90,
) -> DataFrame:
    """Group prescriptions into sequential episodes per subject and drug class, splitting on gaps over ``max_gap_days``."""
    prescriptions = concepts.label(
        medications, MEDICATIONS.table, drug_concepts
    ).withColumn("day", cast_to_date(MEDICATIONS.time()))
    daily_counts = (
        drop_missing(prescriptions, "day").groupBy("empi", "concept", "day").count()
    )
    window = Window.partitionBy("empi", "concept").orderBy("day")
    continues_episode = holds(datediff("day", lag("day").over(window)) <= max_gap_days)
    return (
        daily_counts.withColumn("starts", ~continues_episode)
        .withColumn("episode_no", count_if("starts").over(window).cast("int"))
        .groupBy("empi", "concept", "episode_no")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.sum("count").alias("n_prescriptions"),
        )
    )


def compute_drug_response(
    medications: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    concepts: Concepts,
    drug_concept: str = "t2_drug",
    measurement_concept: str = "hba1c",
    window_days: int = 365,
) -> DataFrame:
    """Compute the count and mean of a measurement before and after each subject's first prescription of a drug.

    A result on the prescription date counts as before, because it usually prompted the prescription.
    """
    prescriptions = concepts.select(medications, MEDICATIONS.table, drug_concept)
    start_dates = (
        prescriptions.groupBy("empi")
        .agg(F.min(cast_to_date(MEDICATIONS.time())).alias("start_day"))
        .dropna()
    )
    daily_totals = (
        drop_missing(
            measurements(vitals, labs, concepts, [measurement_concept]),
            "measured_at",
            "value",
        )
        .groupBy("empi", cast_to_date("measured_at").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    offset = datediff("day", "start_day")
    aggregates = []
    for phase, in_window in {
        "before": offset.between(-window_days, 0),
        "after": offset.between(1, window_days),
    }.items():
        count = sum_where(in_window, "n")
        aggregates += [
            count.alias(f"n_{phase}"),
            try_divide(sum_where(in_window, "total"), count).alias(f"mean_{phase}"),
        ]
    return (
        start_dates.join(daily_totals, "empi", "left")
        .groupBy("empi", "start_day")
        .agg(*aggregates)
    )

"""Obesity flags and lab features derived from each subject's minimum and maximum results."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cohortloom.functions.aggregates import any_where, max_where, min_where
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.measurements import measurements, convert_weights_to_pounds

OBESITY_CONCEPTS = ("weight", "bmi")
LABORATORY_CONCEPTS = ("hba1c", "microalbumin", "hdl", "triglycerides")


class ObesityThresholds(NamedTuple):
    """Weight (in pounds) and BMI thresholds. A flag is set if any measurement meets or exceeds its threshold.

    By default both flags use the same BMI threshold and differ only by weight. Pass ``morbid_bmi=40`` for
    the standard definition of class III obesity.
    """

    pounds: float = 260
    bmi: float = 30
    morbid_pounds: float = 345
    morbid_bmi: float = 30


def obesity_features(
    thresholds: ObesityThresholds = ObesityThresholds(), max_col: str = "value"
) -> list[Column]:
    """Build the ``obese`` and ``morbid_obese`` aggregates over rows with a ``concept``; null without weight or BMI."""
    concept = col("concept")

    def meets_threshold(pounds: float, bmi: float) -> Column:
        threshold = when(concept == "weight", pounds).otherwise(bmi)
        return any_where(concept.isin(*OBESITY_CONCEPTS), col(max_col) >= threshold)

    return [
        meets_threshold(thresholds.pounds, thresholds.bmi).alias("obese"),
        meets_threshold(thresholds.morbid_pounds, thresholds.morbid_bmi).alias(
            "morbid_obese"
        ),
    ]


def laboratory_features(max_col: str = "value", min_col: str = "value") -> list[Column]:
    """Build the six lab min/max aggregates over rows with a ``concept``."""
    concept = col("concept")
    return [
        max_where(concept == "hba1c", max_col).alias("max_a1c"),
        max_where(concept == "microalbumin", max_col).alias("microalb_max"),
        max_where(concept == "hdl", max_col).alias("max_hdl"),
        min_where(concept == "hdl", min_col).alias("min_hdl"),
        max_where(concept == "triglycerides", max_col).alias("max_trig"),
        min_where(concept == "triglycerides", min_col).alias("min_trig"),
    ]


def compute_obesity_flags(
    vitals: DataFrame,
    concepts: Concepts,
    thresholds: ObesityThresholds = ObesityThresholds(),
) -> DataFrame:
    """Return the maximum weight, maximum BMI and both obesity flags for each subject with either measurement."""
    results = convert_weights_to_pounds(
        measurements(vitals, None, concepts, OBESITY_CONCEPTS)
    )
    max_aggregates = [
        max_where(col("concept") == name, "value").alias(f"{name}_max")
        for name in OBESITY_CONCEPTS
    ]
    return results.groupBy("empi").agg(*max_aggregates, *obesity_features(thresholds))


def compute_lab_extremes(
    vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return lifetime extremes per subject with a ``LABORATORY_CONCEPTS`` result, without plausibility filtering."""
    return (
        measurements(vitals, labs, concepts, LABORATORY_CONCEPTS)
        .groupBy("empi")
        .agg(*laboratory_features())
    )

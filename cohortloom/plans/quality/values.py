"""Parse status, duplicate and distribution checks for results. All functions take the output of ``measurements``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx

from cohortloom.functions.logic import case_when
from cohortloom.functions.text import is_blank
from cohortloom.functions.times import cast_to_date, get_period
from cohortloom.layouts import LABS, VITALS
from cohortloom.operators.filters import drop_missing

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def count_results_by_parse_status(results: DataFrame) -> DataFrame:
    """Count missing, numeric, censored (``>60``) and other text results per concept and source."""
    raw_value = col("result_value")
    conditions = {
        "n_missing": is_blank(raw_value),
        "n_numeric": col("value").isNotNull(),
        "n_censored": raw_value.rlike(r"\A\s*[<>]"),
        "n_other": lit(True),
    }
    classified_df = results.withColumn(
        "kind", case_when((condition, name) for name, condition in conditions.items())
    )
    counts = (count_if(col("kind") == name).alias(name) for name in conditions)
    return classified_df.groupBy("concept", "data_source").agg(
        count("*").alias("n_rows"), *counts
    )


def find_cross_source_duplicates(results: DataFrame) -> DataFrame:
    """Find values that appear in both vitals and labs for the same subject, concept and day."""
    source = col("data_source")
    return (
        drop_missing(results, "measured_at", "value")
        .groupBy(
            "empi",
            "concept",
            cast_to_date("measured_at").alias("result_day"),
            col("value").alias("result_number"),
        )
        .agg(
            count_if(source == VITALS.name).alias("n_vitals"),
            count_if(source == LABS.name).alias("n_labs"),
        )
        .filter("n_vitals > 0 AND n_labs > 0")
    )


def compute_period_quantiles(results: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` per concept and period. A jump between periods suggests a unit change."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        drop_missing(results, "value")
        .groupBy("concept", get_period("measured_at").alias("period"))
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )

"""Impute BMI for periods in which a subject has no measurements."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortloom.functions.numbers import clamp
from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.models.bmi_periods import PLAUSIBLE_BMI, TYPICAL_BMI
from cohortloom.operators.panels import over_all_periods, timeline
from cohortloom.outcome import JobResult
from cohortloom.workspace import materialize

RIDGE_PENALTY = 1.0

# Regression features; nulls are treated as 0. ``level`` is the subject's weighted mean over its other periods.
_FEATURE_EXPRS = (
    "IF(level IS NOT NULL, 1, 0)",
    "period - mid_period",
    "earlier.bmi + (later.bmi - earlier.bmi) * (period - earlier.period) / (later.period - earlier.period) - level",
    "IF(earlier IS NULL OR later IS NULL, coalesce(earlier.bmi, later.bmi) - level, 0)",
    f"level - {TYPICAL_BMI}",
    f"try_divide(level - {TYPICAL_BMI}, other_values)",
    "IF(level IS NULL, 1, 0)",
    f"IF(level IS NULL, period - {STUDY_PERIODS / 2}, 0)",
)


def impute_gaps(periods_df: DataFrame) -> JobResult:
    """Compute ``estimated_bmi`` from each subject's first through last period in ``aggregate_bmi_by_period``.

    A single ridge regression produces all estimates. It models a period's deviation from the subject's mean using
    neighbouring observations and time, shrinkage for means based on few observations, and the population mean for
    subjects with no other periods. Features never include the row's own value. For subjects with three or more
    observed periods, the second is ``held_out`` from both features and training, and the report gives holdout error.
    """
    features_df = materialize(
        _with_features(_add_missing_periods(periods_df)), "bmi-features"
    )
    base_estimate = coalesce("level", lit(TYPICAL_BMI))
    features = [col("inputs")[index] for index in range(len(_FEATURE_EXPRS))]
    train_df = features_df.filter("NOT held_out AND observed_bmi IS NOT NULL")
    weights = _fit_ridge(train_df, features, col("observed_bmi") - base_estimate)
    estimate = sum(
        (feature * weight for feature, weight in zip(features, weights)), base_estimate
    )
    estimates_df = features_df.withColumn(
        "estimated_bmi", clamp(estimate, *PLAUSIBLE_BMI)
    )
    metrics_df = estimates_df.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "avg(abs(estimated_bmi - observed_bmi)) AS mean_absolute_error",
        "avg(abs(plain_mean - observed_bmi)) AS error_of_subject_mean",
    )
    result_df = estimates_df.select(
        "empi", "period", "observed_bmi", "held_out", "estimated_bmi"
    )
    return JobResult(result_df, metrics_df.first().asDict())


def _fit_ridge(df: DataFrame, features: list[Column], target: Column) -> list[float]:
    """Aggregate the normal equations in Spark and solve them. The penalty keeps them nonsingular for any row count."""
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.agg(
        *(zeroifnull(F.sum(columns[i] * columns[j])) for i, j in pairs)
    ).first()
    gram = np.empty((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = total
    return np.linalg.solve(
        gram[:-1, :-1] + RIDGE_PENALTY * np.eye(len(features)), gram[:-1, -1]
    ).tolist()


def _add_missing_periods(periods_df: DataFrame) -> DataFrame:
    is_held_out = (row_number().over(timeline()) == 2) & (
        over_all_periods(count("*")) >= 3
    )
    period_range = sequence(
        "period", coalesce(lead("period").over(timeline()) - 1, "period")
    )
    exploded_df = periods_df.withColumns(
        {"held_out": is_held_out, "run": period_range}
    ).withColumn("run", explode("run"))
    is_observed = col("run") == col("period")
    return exploded_df.select(
        "empi",
        col("run").alias("period"),
        when(is_observed, col("bmi")).alias("observed_bmi"),
        (is_observed & col("held_out")).alias("held_out"),
        when(is_observed & ~col("held_out"), struct("period", "bmi", "nobs")).alias(
            "seen"
        ),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the feature vector ``inputs`` and ``level``, the subject's leave-one-out mean excluding held-out periods."""

    def leave_one_out_sum(expr: Column) -> Column:
        return over_all_periods(F.sum(expr)) - zeroifnull(expr)

    period = col("seen.period")
    bmi = col("seen.bmi")
    weight = col("seen.nobs")
    preceding_window = timeline().rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy("empi")
        .orderBy(desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats_df = df.withColumns(
        {
            "plain_mean": try_divide(
                leave_one_out_sum(bmi), leave_one_out_sum(bmi.isNotNull().cast("int"))
            ),
            "level": try_divide(
                leave_one_out_sum(weight * bmi), leave_one_out_sum(weight)
            ),
            "mid_period": try_divide(
                leave_one_out_sum(weight * period), leave_one_out_sum(weight)
            ),
            "other_values": leave_one_out_sum(weight),
            "earlier": last("seen", ignorenulls=True).over(preceding_window),
            "later": last("seen", ignorenulls=True).over(following_window),
        }
    )
    feature_vector = array(
        *(zeroifnull(F.expr(expr).cast("double")) for expr in _FEATURE_EXPRS)
    ).alias("inputs")
    return stats_df.select(
        "empi",
        "period",
        "observed_bmi",
        "held_out",
        "plain_mean",
        "level",
        feature_vector,
    )

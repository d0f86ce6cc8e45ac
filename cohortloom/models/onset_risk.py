"""Predict future type 2 diabetes diagnoses from historical records."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, log, substring

from cohortloom.errors import InputError
from cohortloom.functions.aggregates import mean_where
from cohortloom.functions.logic import holds
from cohortloom.functions.numbers import clamp
from cohortloom.functions.times import timestamp_ntz_literal
from cohortloom.layouts import DIAGNOSES
from cohortloom.models.bmi_periods import PLAUSIBLE_BMI, TYPICAL_BMI
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.measurements import measurements
from cohortloom.outcome import JobResult
from cohortloom.workspace import materialize

HISTORY_END = dt.date(2013, 1, 1)
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

PLAUSIBLE_HBA1C = (3.0, 20.0)
# Imputed for subjects with no plausible value.
TYPICAL_HBA1C = 5.6

RISK_COLUMNS = ("empi", "hba1c_mean", "bmi_mean", "onset", "held_out", "risk")


def subjects_at_risk(
    vitals: DataFrame,
    labs: DataFrame,
    diagnoses: DataFrame,
    concepts: Concepts,
    history_end: dt.date = HISTORY_END,
) -> DataFrame:
    """Return subjects with an HbA1c value but no type 2 diagnosis before ``history_end``.

    Includes historical means, both raw and over plausible values only, and an ``onset`` label for a later diagnosis.
    """
    cutoff = timestamp_ntz_literal(history_end)
    results = drop_missing(
        measurements(vitals, labs, concepts, ["hba1c", "bmi"]), "measured_at", "value"
    )
    mean_exprs = []
    for name, plausible_range in {
        "hba1c": PLAUSIBLE_HBA1C,
        "bmi": PLAUSIBLE_BMI,
    }.items():
        is_concept = col("concept") == name
        mean_exprs.append(mean_where(is_concept, "value").alias(f"{name}_mean"))
        mean_exprs.append(
            mean_where(
                is_concept & col("value").between(*plausible_range), "value"
            ).alias(f"plausible_{name}")
        )
    historical_means = (
        results.filter(col("measured_at") < cutoff)
        .groupBy("empi")
        .agg(*mean_exprs)
        .dropna(subset=["hba1c_mean"])
    )

    t2_diagnoses = concepts.select(diagnoses, DIAGNOSES.table, "t2_diagnosis")
    first_diagnoses = t2_diagnoses.groupBy("empi").agg(
        F.min(DIAGNOSES.time()).alias("diagnosed_at")
    )
    return (
        historical_means.join(first_diagnoses, "empi", "left")
        .filter(~holds(col("diagnosed_at") < cutoff))
        .withColumn("onset", col("diagnosed_at").isNotNull().cast("int"))
        .withColumn("held_out", substring("empi", -1, 1).isin(*HOLDOUT_ID_SUFFIXES))
        .drop("diagnosed_at")
    )


def train_and_score(at_risk: DataFrame, model_path: str) -> JobResult:
    """Fit a logistic regression on the training split, save it, and predict ``risk`` for every subject.

    The report compares the model's holdout ROC AUC with that of mean HbA1c alone. Empty input returns no
    rows. Raises ``InputError`` if every subject is in the holdout set.
    """
    at_risk = materialize(at_risk, "subjects-at-risk")
    train_df = at_risk.filter(~col("held_out"))
    if at_risk.isEmpty():
        return JobResult(
            at_risk.withColumn("risk", lit(None).cast("double")).select(*RISK_COLUMNS),
            {"trained": False},
        )
    if train_df.isEmpty():
        raise InputError(
            "every subject at risk is held out, so there is nobody to learn a risk from"
        )

    regression = LogisticRegression(
        family="binomial", labelCol="onset", regParam=1e-3, tol=1e-5
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array(*_build_features())))
    )
    model.save(model_path)
    scored = _score(model, at_risk)
    return JobResult(
        scored, {"trained": True, **_compute_metrics(scored.filter("held_out"))}
    )


def score(at_risk: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to the output of ``subjects_at_risk``, for example from a later data delivery."""
    return _score(LogisticRegressionModel.load(model_path), at_risk)


def _build_features() -> list[Column]:
    """Build the feature columns. HbA1c is clamped and log-transformed because risk plateaus in the diabetic range."""
    return [
        log(clamp(coalesce("plausible_hba1c", lit(TYPICAL_HBA1C)), 4.0, 10.0)),
        log(coalesce("plausible_bmi", lit(TYPICAL_BMI))),
    ]


def _score(model: LogisticRegressionModel, at_risk: DataFrame) -> DataFrame:
    """Compute ``risk`` as a column expression, so the query needs neither ML vectors nor the model object."""
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, _build_features())),
        lit(model.intercept),
    )
    return at_risk.withColumn("risk", 1 / (1 + exp(-log_odds))).select(*RISK_COLUMNS)


def _compute_metrics(holdout_df: DataFrame) -> dict[str, object]:
    summary_df = holdout_df.selectExpr(
        "count(*) AS held_out_subjects",
        "count_if(onset = 1) AS held_out_onsets",
        "avg(pow(risk - onset, 2)) AS brier_score",
    )
    metrics = summary_df.first().asDict()
    if 0 < metrics["held_out_onsets"] < metrics["held_out_subjects"]:
        for name, column in {"auc": "risk", "auc_of_hba1c_alone": "hba1c_mean"}.items():
            metrics[name] = BinaryClassificationEvaluator(
                rawPredictionCol=column, labelCol="onset"
            ).evaluate(holdout_df)
    return metrics

"""Model time from baseline to diabetes onset with time-varying BMI, glucose and lipid covariates.

Onset is interval-censored to a period, so this uses the grouped-time proportional hazards model (Prentice and
Gloeckler, Biometrics 34:57): a complementary log-log regression on one row per subject and period at risk.
Unlike Cox's partial likelihood it needs no risk sets, so it can be fitted with simple distributed sums.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    last,
    least,
    log2,
    sequence,
    when,
    zeroifnull,
)

from cohortloom.functions.logic import flag
from cohortloom.functions.times import parse_time, get_period
from cohortloom.models.bmi_periods import PLAUSIBLE_BMI
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.joins import outer_join_panels
from cohortloom.operators.panels import timeline
from cohortloom.plans.variables.panel import case_groups, compute_period_means
from cohortloom.workspace import materialize


class Covariate(NamedTuple):
    """A covariate centred on ``typical``, with hazard ratios per ``step``. Means outside ``plausible`` are ignored."""

    column: str
    step: float
    unit: str
    typical: float
    plausible: tuple[float, float]


COVARIATES = {
    "bmi": Covariate("bmi_mean", 5, "kg/m2", 28, PLAUSIBLE_BMI),
    "glucose": Covariate("gluc_mean", 10, "mg/dL", 100, (20, 1000)),
    "hdl": Covariate("hdl_mean", 10, "mg/dL", 50, (5, 200)),
    "triglycerides": Covariate("trig_mean", 50, "mg/dL", 130, (10, 3000)),
}


def build_at_risk_periods(
    variables: DataFrame,
    status: DataFrame,
    record_times: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """Return one row per subject and post-baseline period, up to onset (``event``), death or the last record.

    Covariates are lagged to the latest mean from an earlier period, so that measurements affected by onset
    cannot leak into its prediction. Subjects who were cases at baseline are excluded.
    """
    last_records = record_times.groupBy("empi").agg(F.max("time").alias("last_record"))
    deaths = demographics.groupBy("empi").agg(
        F.min(parse_time("date_of_death")).alias("death")
    )
    subjects = (
        case_groups(variables, status)
        .join(last_records, "empi")
        .join(deaths, "empi", "left")
    )

    first_period = col("baseline_period") + 1
    last_period = least("first_case_period", get_period(least("last_record", "death")))
    at_risk = subjects.filter(first_period <= last_period).withColumn(
        "period", explode(sequence(first_period, last_period))
    )
    at_risk = at_risk.select(
        "empi",
        "period",
        (col("period") - col("baseline_period")).alias("periods_since_baseline"),
        flag(col("period") == col("first_case_period")).alias("event"),
    )

    def get_lagged_mean(covariate: Covariate) -> Column:
        mean = col(covariate.column)
        plausible_mean = when(mean.between(*covariate.plausible), mean)
        return last(plausible_mean, ignorenulls=True).over(
            timeline().rowsBetween(Window.unboundedPreceding, -1)
        )

    panel = outer_join_panels([at_risk, compute_period_means(variables)])
    lagged = panel.select(
        *at_risk.columns,
        *(
            get_lagged_mean(covariate).alias(name)
            for name, covariate in COVARIATES.items()
        ),
    )
    return lagged.filter(col("event").isNotNull())


def estimate_hazard_ratios(
    at_risk: DataFrame, confidence: float = 0.95, max_iterations: int = 100
) -> DataFrame:
    """Estimate the hazard ratio, Wald interval and p-value of each ``term`` from ``build_at_risk_periods`` output.

    Covariates not yet measured get a missing-value indicator, so no period is dropped. Estimates are null for
    constant terms, and for all terms unless the data contains both event and non-event periods. If the fit has
    not ``converged`` within ``max_iterations``, the last estimates are returned but are unreliable.
    """
    terms = _build_regression_terms()
    design_df = materialize(
        at_risk.select(
            "event", *(value.alias(name) for name, (value, _) in terms.items())
        ),
        "at-risk",
    )
    stats = design_df.agg(
        count("*").alias("n_periods"),
        count_if(col("event") == 1).alias("n_events"),
        *((F.min(name) < F.max(name)).alias(name) for name in terms),
    ).first()
    varying_terms = [name for name in terms if stats[name]]

    estimates = dict.fromkeys(terms, (None, None, None, None))
    if varying_terms and 0 < stats.n_events < stats.n_periods:
        estimates.update(_fit(design_df, varying_terms, max_iterations))

    estimates_df = create_small_table(
        at_risk.sparkSession,
        [
            (name, unit_label, *estimates[name], stats.n_periods, stats.n_events)
            for name, (_, unit_label) in terms.items()
        ],
        term="string",
        per="string",
        coefficient="double",
        std_error="double",
        p_value="double",
        converged="boolean",
        n_periods="long",
        n_events="long",
    )
    coefficient = col("coefficient")
    margin = col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    log_ratios = {
        "hazard_ratio": coefficient,
        "ci_low": coefficient - margin,
        "ci_high": coefficient + margin,
    }
    ratios = (exp(value).alias(name) for name, value in log_ratios.items())
    return estimates_df.select("term", "per", *ratios, *estimates_df.columns[2:])


def _fit(
    df: DataFrame, terms: Sequence[str], max_iterations: int
) -> dict[str, tuple[float, float, float, bool]]:
    """Fit the regression and return each term's coefficient, standard error, p-value and convergence flag."""
    # The small regularization penalty only keeps the system solvable when terms are collinear.
    regression = GeneralizedLinearRegression(
        family="binomial",
        link="cloglog",
        labelCol="event",
        regParam=1e-6,
        maxIter=max_iterations,
    )
    model = regression.fit(df.withColumn("features", array_to_vector(array(*terms))))
    summary = model.summary
    estimates = zip(
        terms,
        model.coefficients.toArray().tolist(),
        summary.coefficientStandardErrors,
        summary.pValues,
    )
    return {
        term: (*stats, summary.numIterations < max_iterations)
        for term, *stats in estimates
    }


def _build_regression_terms() -> dict[str, tuple[Column, str]]:
    """Map each regression term to its expression and a label for the change its hazard ratio refers to."""
    terms = {"time_since_baseline": (log2("periods_since_baseline"), "doubling")}
    for name, covariate in COVARIATES.items():
        terms[name] = (
            zeroifnull((col(name) - covariate.typical) / covariate.step),
            f"{covariate.step} {covariate.unit}",
        )
        terms[f"{name}_unmeasured"] = (
            col(name).isNull().cast("double"),
            f"against {covariate.typical} {covariate.unit}",
        )
    return terms

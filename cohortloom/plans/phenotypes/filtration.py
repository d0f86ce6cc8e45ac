"""Estimated glomerular filtration rate (eGFR), both reported and computed from creatinine.

A creatinine result yields one eGFR per demographics row of its subject. Only ``build_egfr_series`` expands
those combinations. The formula is the product of a creatinine term and a demographic term, so the summaries
avoid the fan-out by pre-aggregating the results and reducing demographics to one row per subject before joining.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    regr_slope,
    try_divide,
    unix_date,
    when,
)

from cohortloom.functions.aggregates import min_where, sum_where
from cohortloom.functions.clinical import (
    FEMALE,
    MALE,
    creatinine_term,
    egfr_from_terms,
    is_female,
    demographic_term,
    uses_race_factor,
)
from cohortloom.functions.numbers import to_number
from cohortloom.functions.times import cast_to_date, full_days_between
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.frames import select_required, add_constant_columns
from cohortloom.operators.joins import join_details, skew_join
from cohortloom.operators.measurements import measurements
from cohortloom.workspace import materialize

KIDNEY_FUNCTION_CONCEPTS = ("egfr", "creatinine")

# eGFR thresholds for kidney disease stages 3a, 3b, 4 and 5, and how long low results must persist.
EGFR_THRESHOLDS = (60, 45, 30, 15)
MIN_PERSISTENCE_DAYS = 30

DAYS_PER_YEAR = 365.25


def compute_demographic_terms(
    demographics: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return ``female`` and the demographic term ``person`` per row, using the stored age rather than age at testing.

    Legacy deliveries used the female constants only when the race factor also applied.
    """
    has_race_factor = uses_race_factor("gender", "race")
    female = is_female("gender") & has_race_factor if legacy else is_female("gender")
    selected = select_required(
        demographics, ["empi", "gender", "race", "age"], "demographics"
    )
    return selected.select(
        "empi",
        female.alias("female"),
        demographic_term(to_number("age"), has_race_factor).alias("person"),
    )


def with_egfr(
    results: DataFrame, demographics: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add ``origin`` and ``egfr`` to eGFR and creatinine results, repeating creatinine rows per demographics row.

    ``results`` is materialized, so prune unneeded columns first. When age was missing, legacy deliveries
    used the raw creatinine value as the eGFR.
    """
    demographic_terms = add_constant_columns(
        compute_demographic_terms(demographics, legacy), concept="creatinine"
    )
    joined = skew_join(
        [materialize(results, "filtration-results"), demographic_terms],
        ["empi", "concept"],
        "left",
    )
    is_reported = col("concept") == "egfr"
    use_raw_value = is_reported | col("person").isNull() if legacy else is_reported
    return joined.withColumns(
        {
            "origin": when(is_reported, "reported").otherwise("computed"),
            "egfr": when(use_raw_value, col("value")).otherwise(
                egfr_from_terms("value", "female", "person")
            ),
        }
    )


def build_egfr_series(
    demographics: DataFrame, vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return all reported and computed eGFR results, including undated and unparseable ones."""
    results = measurements(vitals, labs, concepts, KIDNEY_FUNCTION_CONCEPTS)
    egfr_results = with_egfr(
        results.select("empi", "concept", "measured_at", "value"), demographics
    )
    return egfr_results.select("empi", "measured_at", "origin", "egfr")


def aggregate_result_ranges(results: DataFrame) -> DataFrame:
    """Aggregate measurements to ``low``, ``high`` and ``n_rows`` per subject and concept.

    eGFR and creatinine keep one row per distinct value, with its ``first_at`` and ``last_at`` timestamps.
    """
    is_kidney_result = col("concept").isin(*KIDNEY_FUNCTION_CONCEPTS)
    masked_results = results.withColumn(
        "measured_at", when(is_kidney_result, col("measured_at"))
    )
    return masked_results.groupBy(
        "empi", "concept", when(is_kidney_result, col("value")).alias("reading")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
        F.count("*").alias("n_rows"),
    )


def with_lowest_egfr(ranges: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the minimum ``egfr`` across the subject's demographics rows to the output of ``aggregate_result_ranges``."""
    female = col("female")
    min_terms = (
        compute_demographic_terms(demographics)
        .groupBy("empi")
        .agg(
            min_where(female, "person").alias("as_female"),
            min_where(~female, "person").alias("as_male"),
        )
    )
    computed_egfr = least(
        creatinine_term("reading", FEMALE) * col("as_female"),
        creatinine_term("reading", MALE) * col("as_male"),
    )
    egfr = when(col("concept") == "egfr", col("reading")).otherwise(computed_egfr)
    return join_details(ranges, min_terms).withColumn("egfr", egfr)


def explode_below_thresholds(
    df: DataFrame, value_col: str, thresholds: Sequence[int] = EGFR_THRESHOLDS
) -> DataFrame:
    """Explode each row into one row per threshold (``egfr_limit``) that its value is strictly below."""
    exploded = df.withColumn("egfr_limit", explode(lit(list(thresholds))))
    return exploded.filter(col(value_col) < col("egfr_limit"))


def find_persistent_low_egfr(
    demographics: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    concepts: Concepts,
    thresholds: Sequence[int] = EGFR_THRESHOLDS,
    min_days: int = MIN_PERSISTENCE_DAYS,
) -> DataFrame:
    """Return the span of dated low results per subject and threshold. Intervening normal results do not reset it."""
    dated_results = drop_missing(
        measurements(vitals, labs, concepts, KIDNEY_FUNCTION_CONCEPTS),
        "measured_at",
        "value",
    )
    return (
        explode_below_thresholds(
            with_lowest_egfr(aggregate_result_ranges(dated_results), demographics),
            "egfr",
            thresholds,
        )
        .groupBy("empi", "egfr_limit")
        .agg(F.min("first_at").alias("first_low"), F.max("last_at").alias("last_low"))
        .withColumn("span_days", full_days_between("first_low", "last_low"))
        .withColumn("persistent", col("span_days") >= min_days)
    )


def compute_egfr_slope(
    demographics: DataFrame, vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Fit a least-squares slope to the daily means of ``build_egfr_series`` for subjects with at least two days."""
    return (
        _compute_daily_means(
            measurements(vitals, labs, concepts, KIDNEY_FUNCTION_CONCEPTS), demographics
        )
        .groupBy("empi")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            avg("egfr").alias("mean_egfr"),
            (regr_slope("egfr", unix_date("day")) * DAYS_PER_YEAR).alias(
                "slope_per_year"
            ),
        )
        .filter(col("n_days") >= 2)
    )


def _compute_daily_means(results: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute daily mean eGFR per subject, factoring the sum over result-demographics pairs into a product of sums."""
    is_reported = col("concept") == "egfr"
    female = col("female")
    daily_totals = (
        drop_missing(results, "measured_at", "value")
        .groupBy("empi", cast_to_date("measured_at").alias("day"))
        .agg(
            sum_where(is_reported, "value").alias("reported"),
            count_if(is_reported).alias("n_reported"),
            sum_where(~is_reported, creatinine_term("value", FEMALE)).alias(
                "if_female"
            ),
            sum_where(~is_reported, creatinine_term("value", MALE)).alias("if_male"),
            count_if(~is_reported & (col("value") > 0)).alias("n_creatinine"),
        )
    )
    demographic_totals = (
        compute_demographic_terms(demographics)
        .groupBy("empi")
        .agg(
            sum_where(female, "person").alias("as_female"),
            sum_where(~female, "person").alias("as_male"),
            F.count("person").alias("n_versions"),
        )
    )
    total = expr("reported + coalesce(if_female * as_female + if_male * as_male, 0)")
    count = expr("n_reported + coalesce(n_creatinine * n_versions, 0)")
    return (
        daily_totals.join(demographic_totals, "empi", "left")
        .filter(count > 0)
        .withColumn("egfr", try_divide(total, count))
    )

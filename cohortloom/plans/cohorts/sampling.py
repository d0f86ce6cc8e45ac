"""Deterministic sampling: stratified samples for manual chart review, and case-control matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    sha2,
)

from cohortloom.functions.numbers import to_number
from cohortloom.layouts import DIAGNOSES
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.joins import join_details
from cohortloom.operators.ranking import (
    get_max_row_per_key,
    number_within_group,
    get_top_n_per_group,
)
from cohortloom.plans.diabetes.evidence import DIAGNOSIS_CONCEPTS
from cohortloom.workspace import materialize

OLDEST_PLAUSIBLE_AGE = 120
STRATUM_COLUMNS = ("gender", "age_decade")


def stratified_sample(
    subjects: DataFrame, stratum_column: str, size: int = 25, seed: str = "review:"
) -> DataFrame:
    """Sample up to ``size`` subjects per stratum, ordered by the SHA-256 hash of ``seed`` and their id.

    The sample is reproducible from the ids alone, and a larger ``size`` returns a superset.
    """
    subjects = materialize(subjects.select("empi", stratum_column), "sampling-frame")
    sort_key = sha2(concat(lit(seed), "empi"), 256)
    sampled = get_top_n_per_group(
        subjects, [stratum_column], [sort_key], size, "draw_no"
    )
    stratum_sizes = subjects.groupBy(stratum_column).agg(
        count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_column).select(
        stratum_column, "draw_no", "empi", "stratum_size"
    )


def assign_strata(demographics: DataFrame) -> DataFrame:
    """Derive ``STRATUM_COLUMNS`` from each subject's latest demographics row with a gender and a plausible age."""
    parsed = drop_missing(
        demographics.select(
            "empi", "delivered_at", to_number("age").alias("age"), "gender"
        ),
        "age",
    )
    valid = parsed.filter(
        col("gender").isNotNull() & col("age").between(0, OLDEST_PLAUSIBLE_AGE)
    )
    latest = get_max_row_per_key(valid, ["empi"], ["delivered_at", "age", "gender"])
    return latest.select(
        "empi", "gender", floor(col("age") / 10).cast("int").alias("age_decade")
    )


def cases_and_controls(
    demographics: DataFrame, diagnoses: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return cases (type 2 diagnosis) and controls (no diabetes diagnosis) with their strata and ``is_case``."""
    diabetes_flags = concepts.flag(diagnoses, DIAGNOSES.table, DIAGNOSIS_CONCEPTS)
    diabetes_flags = diabetes_flags.groupBy("empi").agg(
        bool_or("t2_diagnosis").alias("type_2")
    )
    eligible = (
        assign_strata(demographics)
        .join(diabetes_flags, "empi", "left")
        .filter("type_2 IS NOT FALSE")
    )
    return eligible.select(
        "empi", *STRATUM_COLUMNS, col("type_2").isNotNull().alias("is_case")
    )


def match_controls(candidates: DataFrame) -> DataFrame:
    """Match cases from ``cases_and_controls`` 1:1 to controls in the same stratum, without replacement.

    Both sides are numbered in a deterministic pseudo-random order and joined on that number. Once a stratum's
    controls are exhausted, its remaining cases get a null ``control_empi``.
    """
    candidates = materialize(candidates, "cases-and-controls")
    numbered = number_within_group(
        candidates, [*STRATUM_COLUMNS, "is_case"], "empi", "pair_no"
    )
    is_case = col("is_case")
    cases = numbered.filter(is_case).select(
        col("empi").alias("case_empi"), *STRATUM_COLUMNS, "pair_no"
    )
    controls = numbered.filter(~is_case).select(
        col("empi").alias("control_empi"), *STRATUM_COLUMNS, "pair_no"
    )
    control_counts = candidates.groupBy(*STRATUM_COLUMNS).agg(
        count_if(~is_case).alias("n_controls")
    )
    pairs = join_details(
        cases.join(controls, [*STRATUM_COLUMNS, "pair_no"], "left"),
        control_counts,
        STRATUM_COLUMNS,
    )
    return pairs.select("case_empi", *STRATUM_COLUMNS, "n_controls", "control_empi")

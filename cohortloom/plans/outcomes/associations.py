"""Association tests between each diagnosis code and type 2 diabetes, stratified by gender and age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, try_divide

from cohortloom.functions.probability import chi_square_p_value
from cohortloom.operators.joins import join_details
from cohortloom.operators.ranking import rank_within_group, with_running_aggregate
from cohortloom.plans.cohorts.sampling import STRATUM_COLUMNS, assign_strata
from cohortloom.plans.diabetes.status import (
    TYPE_2,
    UNKNOWN,
    summarize_status_by_subject,
)
from cohortloom.workspace import materialize


def compute_code_associations(
    demographics: DataFrame, diagnoses: DataFrame, status: DataFrame
) -> DataFrame:
    """Compute case and control counts, the Mantel-Haenszel ``odds_ratio`` and its chi-square test per ``code``.

    Only subjects with a diagnosis and a stratum are included. Cases have been type 2 in ``status``; controls have
    never had a status above unknown. ``q_value`` applies the Benjamini-Hochberg correction for the number of codes
    tested. Statistics with a zero denominator are null.
    """
    subject_codes = materialize(
        diagnoses.select("empi", "code").distinct(), "codes-held"
    )
    top_status = coalesce("top_status", lit(UNKNOWN))
    subjects = assign_strata(demographics).join(
        subject_codes.select("empi").distinct(), "empi"
    )
    subjects = subjects.join(
        summarize_status_by_subject(status), "empi", "left"
    ).filter(top_status.isin(UNKNOWN, TYPE_2))
    subjects = materialize(
        subjects.select(
            "empi", *STRATUM_COLUMNS, (top_status == TYPE_2).alias("is_case")
        ),
        "compared-subjects",
    )

    # Strata where a code never occurs contribute zero to its sums, so only observed code-stratum pairs are needed.
    n_cases = count_if("is_case")
    n_controls = count_if(~col("is_case"))
    stratum_sizes = subjects.groupBy(*STRATUM_COLUMNS).agg(
        n_cases.alias("all_cases"), n_controls.alias("all_controls")
    )
    grouped = join_details(subject_codes.dropna(), subjects, how="inner").groupBy(
        "code", *STRATUM_COLUMNS
    )
    counts = join_details(
        grouped.agg(n_cases.alias("n_cases"), n_controls.alias("n_controls")),
        stratum_sizes,
        STRATUM_COLUMNS,
    )
    test_results = materialize(
        _mantel_haenszel(counts).withColumn(
            "p_value", chi_square_p_value("chi_square")
        ),
        "code-tests",
    )
    return with_q_values(test_results)


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for each non-null ``p_value``. Scales to any number of tests."""
    p_value = col("p_value")
    ranked = rank_within_group(test_results, [], [p_value.asc_nulls_last()], "_rank")
    scaled = ranked.withColumn(
        "_scaled",
        p_value * test_results.filter(p_value.isNotNull()).count() / col("_rank"),
    )
    return with_running_aggregate(
        scaled, [], [desc("_rank")], "min", "_scaled", "q_value"
    ).drop("_rank", "_scaled")


def _mantel_haenszel(contingency_counts: DataFrame) -> DataFrame:
    count_cols = "n_cases", "n_controls", "all_cases", "all_controls"
    n_cases, n_controls, all_cases, all_controls = (
        col(name).cast("double") for name in count_cols
    )
    n_total = all_cases + all_controls
    n_exposed = n_cases + n_controls
    concordant = n_cases * (all_controls - n_controls)
    discordant = n_controls * (all_cases - n_cases)
    variance = try_divide(
        all_cases * all_controls * n_exposed * (n_total - n_exposed),
        n_total * n_total * (n_total - 1),
    )
    return contingency_counts.groupBy("code").agg(
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_controls").alias("n_controls"),
        try_divide(F.sum(concordant / n_total), F.sum(discordant / n_total)).alias(
            "odds_ratio"
        ),
        try_divide(
            F.sum((concordant - discordant) / n_total) ** 2, F.sum(variance)
        ).alias("chi_square"),
    )

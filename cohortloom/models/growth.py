"""Model each clinical variable's post-baseline rate of change, comparing incident diabetes cases with noncases."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from cohortloom.functions.logic import flag, holds
from cohortloom.functions.times import PERIOD_YEARS
from cohortloom.models.mixed_effects import TERMS, fit, compute_schedule_moments
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.panels import PANEL_KEYS

_ESTIMATE_COLUMN_TYPES = {
    "estimate": "double",
    "std_error": "double",
    "n_subjects": "long",
    "n_periods": "long",
}


def get_post_baseline_trajectories(
    study_df: DataFrame, case_groups_df: DataFrame
) -> DataFrame:
    """Return period means from baseline onward for incident cases and noncases.

    Takes the outputs of ``select_study_rows`` and ``case_groups``. Each result row has ``label``, ``empi``, ``case``,
    ``years`` since baseline and ``value``. Cases are censored before the onset period to exclude treatment effects.
    """
    means_df = (
        study_df.dropna(subset=["resultval"])
        .groupBy("label", *PANEL_KEYS)
        .agg(avg("resultval").alias("value"))
    )
    period = col("period")
    case_group = col("case_group")
    panel_df = means_df.join(
        case_groups_df.filter(case_group.isin("incident", "noncase")), "empi"
    )
    panel_df = panel_df.filter(
        (period >= col("baseline_period")) & ~holds(period >= col("first_case_period"))
    )
    years = PERIOD_YEARS * (period - col("baseline_period")).cast("long")
    return panel_df.select(
        "label",
        "empi",
        flag(case_group == "incident").alias("case"),
        years.alias("years"),
        "value",
    )


def fit_growth_models(trajectories_df: DataFrame) -> DataFrame:
    """Fit a ``mixed_effects`` model per label in ``get_post_baseline_trajectories``, returning a row per ``term``.

    ``intercept`` and ``years`` are the baseline value and annual slope for noncases; ``case`` and ``case_years`` are
    the differences for incident cases. ``estimate`` and ``std_error`` are null if the model is not identifiable.
    The driver holds the schedule moments for one label at a time and never collects subject-level rows.
    """
    moments_df = (
        compute_schedule_moments(trajectories_df, ["label"])
        .repartition("label")
        .sortWithinPartitions("label")
    )
    results = []
    for label, rows in groupby(moments_df.toLocalIterator(), lambda row: row.label):
        rows = sorted(rows)
        sample_sizes = sum(row.n_subjects for row in rows), sum(
            row.n_subjects * row.n for row in rows
        )
        estimates = fit(rows) or [(None, None)] * len(TERMS)
        results += [
            (label, term, *term_stats, *sample_sizes)
            for term, term_stats in zip(TERMS, estimates)
        ]
    return create_small_table(
        trajectories_df.sparkSession,
        results,
        label="string",
        term="string",
        **_ESTIMATE_COLUMN_TYPES
    )

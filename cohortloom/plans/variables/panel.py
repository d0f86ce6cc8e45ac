"""Joining the variable files with diabetes status, for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, stddev_samp, when

from cohortloom.functions.aggregates import mean_where
from cohortloom.functions.times import get_period, period_of_year
from cohortloom.operators.joins import outer_join_panels
from cohortloom.operators.medians import aggregate_with_median
from cohortloom.operators.panels import PANEL_KEYS, cumulative_max
from cohortloom.outcome import JobResult
from cohortloom.plans.diabetes.status import summarize_status_by_subject
from cohortloom.plans.variables.summaries import baseline_years
from cohortloom.sources.sinks import write_lists
from cohortloom.workspace import materialize

# Maps each analysis variable's label to the column that holds its mean.
PANEL_MEAN_COLUMNS = {
    "Gluc": "gluc_mean",
    "HbA1c": "hba1c_mean",
    "BMI": "bmi_mean",
    "HDL": "hdl_mean",
    "Trig": "trig_mean",
}
CASE_GROUPS = ("prevalent", "incident", "suspicious", "noncase")


def compute_period_means(study_rows: DataFrame) -> DataFrame:
    """Pivot ``select_study_rows`` output to ``PANEL_MEAN_COLUMNS`` and a total ``nobs`` per subject and period."""
    label = col("label")
    means = (
        mean_where(label == name, "resultval").alias(column)
        for name, column in PANEL_MEAN_COLUMNS.items()
    )
    return (
        study_rows.filter(label.isin(*PANEL_MEAN_COLUMNS))
        .groupBy(*PANEL_KEYS)
        .agg(*means, count("*").alias("nobs"))
    )


def build_analysis_table(study_rows: DataFrame, status: DataFrame) -> DataFrame:
    """Return period means with each subject's ``baseline_year`` and cumulative max diabetes ``status_so_far``."""
    baselines = baseline_years(study_rows).withColumnRenamed("dt_yr", "baseline_year")
    return (
        outer_join_panels(
            [compute_period_means(study_rows), status.select(*PANEL_KEYS, "t2dcase")]
        )
        .withColumn("status_so_far", cumulative_max("t2dcase"))
        .filter(col("nobs").isNotNull())
        .join(baselines, "empi", "left")
        .select(
            *PANEL_KEYS,
            *PANEL_MEAN_COLUMNS.values(),
            "nobs",
            "baseline_year",
            "status_so_far"
        )
    )


def case_groups(study_rows: DataFrame, status: DataFrame) -> DataFrame:
    """Assign each subject with a baseline to one of ``CASE_GROUPS``.

    A case is prevalent if onset is in or before the baseline period, and incident if onset is later.
    """
    baselines = baseline_years(study_rows).select(
        "empi", period_of_year("dt_yr").alias("baseline_period")
    )
    onset = col("first_case_period")
    group = (
        when(onset <= col("baseline_period"), "prevalent")
        .when(onset.isNotNull(), "incident")
        .when(col("ever_suspicious"), "suspicious")
        .otherwise("noncase")
    )
    subjects = baselines.join(summarize_status_by_subject(status), "empi", "left")
    return subjects.select("empi", "baseline_period", onset, group.alias("case_group"))


def summarize_pre_onset_trajectories(
    study_rows: DataFrame, groups: DataFrame, record_times: DataFrame
) -> DataFrame:
    """Summarise subjects' period means by ``label``, ``case_group`` and ``periods_before`` the end of follow-up.

    Incident cases from ``case_groups`` are followed from baseline to onset, and noncases to their last
    record. Subjects are weighted equally, and empty periods are not filled.
    """
    last_periods = record_times.groupBy("empi").agg(
        get_period(F.max("time")).alias("last_period")
    )
    cohort = groups.filter(col("case_group").isin("incident", "noncase")).join(
        last_periods, "empi", "left"
    )
    end_period = coalesce("first_case_period", "last_period")
    means = (
        study_rows.dropna(subset=["resultval"])
        .groupBy("label", *PANEL_KEYS)
        .agg(avg("resultval").alias("value"))
    )
    trajectories = means.join(cohort, "empi").filter(
        col("period").between(col("baseline_period"), end_period)
    )
    keys = ["label", "case_group", "periods_before"]
    trajectories = trajectories.withColumn("periods_before", end_period - col("period"))
    aggregates = [
        count("*").alias("n_subjects"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("sd"),
    ]
    return aggregate_with_median(trajectories, keys, "value", aggregates)


def export_case_groups(
    study_rows: DataFrame, status: DataFrame, output_dir: str
) -> JobResult:
    """Write one subject ID list per case group to ``output_dir/case_group=<group>``."""
    groups = materialize(case_groups(study_rows, status), "case-groups")
    write_lists(groups, "empi", "case_group", CASE_GROUPS, output_dir)
    return JobResult(groups)

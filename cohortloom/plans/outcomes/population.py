"""Population summaries of diabetes status. ``status`` is the output of ``compute_period_status``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    lag,
    least,
    lit,
    sequence,
)

from cohortloom.functions.aggregates import sum_where
from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.operators.medians import aggregate_with_median
from cohortloom.operators.panels import timeline
from cohortloom.operators.ranking import get_max_row_per_key
from cohortloom.operators.summaries import count_rows_and_subjects
from cohortloom.plans.diabetes.status import summarize_status_by_subject


def prevalence(
    status: DataFrame, demographics: DataFrame, n_periods: int = STUDY_PERIODS
) -> DataFrame:
    """Compute cumulative prevalence per period among subjects observed to date, by latest gender and overall."""
    gender_versions = demographics.select("empi", "delivered_at", "gender")
    latest_genders = get_max_row_per_key(
        gender_versions, ["empi"], ["delivered_at", "gender"]
    )
    subjects = summarize_status_by_subject(
        status.filter(col("period") <= n_periods)
    ).join(latest_genders, "empi", "left")
    subject_counts = subjects.groupBy(
        "gender", "first_period", "first_case_period"
    ).count()
    observed = subject_counts.withColumn(
        "period", explode(sequence("first_period", lit(n_periods)))
    )
    counts = observed.groupingSets(
        [["period", "gender"], ["period"]], "period", "gender"
    ).agg(
        (grouping("gender") == 1).alias("is_total"),
        F.sum("count").alias("n_subjects"),
        sum_where(col("first_case_period") <= col("period"), "count").alias("n_cases"),
    )
    case_proportion = (col("n_cases") / col("n_subjects")).alias("prevalence")
    return counts.select(
        "period", "is_total", "gender", "n_subjects", "n_cases", case_proportion
    )


def incidence(status: DataFrame) -> DataFrame:
    """Compute the proportion of at-risk subjects who become cases in each period.

    Subjects are at risk from the period after their first evidence until they become a case or their evidence ends.
    Prevalent cases at first observation are excluded because their onset is unknown.
    """
    subject_counts = (
        summarize_status_by_subject(status)
        .groupBy("first_period", "last_period", "first_case_period")
        .count()
    )
    start = col("first_period") + 1
    end = least("first_case_period", "last_period")
    at_risk = subject_counts.filter(start <= end).withColumn(
        "period", explode(sequence(start, end))
    )
    counts = at_risk.groupBy("period").agg(
        F.sum("count").alias("n_at_risk"),
        sum_where(col("period") == col("first_case_period"), "count").alias(
            "n_new_cases"
        ),
    )
    return counts.withColumn("incidence", col("n_new_cases") / col("n_at_risk"))


def count_status_transitions(status: DataFrame) -> DataFrame:
    """Count transitions between a subject's successive periods with evidence, with their ``share`` per ``from_status``."""
    transitions = status.select(
        "empi",
        lag("t2dcase").over(timeline()).alias("from_status"),
        col("t2dcase").alias("to_status"),
    )
    counts = count_rows_and_subjects(
        transitions.dropna(), "from_status", "to_status"
    ).withColumnRenamed("n_rows", "n_transitions")
    from_status_total = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", col("n_transitions") / from_status_total)


def summarize_characteristics(phenotypes: DataFrame, status: DataFrame) -> DataFrame:
    """Summarize cohort characteristics ("Table 1") from ``phenotypes``, grouped by highest diabetes status."""
    count_aliases = {
        "obese": "n_obese",
        "ckd_60": "n_ckd_60",
        "statin_ever": "n_statin",
    }
    subjects = phenotypes.join(
        summarize_status_by_subject(status), "empi", "left"
    ).select("top_status", "max_a1c", *count_aliases)
    aggregates = [
        count("*").alias("n_subjects"),
        *(
            count_if(col(feature) == 1).alias(name)
            for feature, name in count_aliases.items()
        ),
        avg("max_a1c").alias("mean_max_a1c"),
    ]
    return aggregate_with_median(
        subjects, ["top_status"], "max_a1c", aggregates, "median_max_a1c"
    )

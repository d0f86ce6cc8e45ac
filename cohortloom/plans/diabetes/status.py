"""Rule-based classification of per-period evidence into a diabetes status."""

from collections.abc import Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortloom.functions.aggregates import min_where
from cohortloom.functions.logic import case_when
from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.panels import PANEL_KEYS, pivot_periods, unpivot_periods
from cohortloom.plans.diabetes.evidence import to_legacy_evidence, build_period_evidence
from cohortloom.sources.study import ClinicalRecords

# Status codes (column t2dcase), ordered so that the cumulative maximum is the status to carry forward.
UNKNOWN = 0.0
PREDIABETES = 1.0
SUSPICIOUS = 1.5
TYPE_2 = 2.0

STATUS_COLUMNS = (
    *PANEL_KEYS,
    "t1drx_count",
    "t2drx_count",
    "t1ddx_count",
    "t2ddx_count",
    "rxout",
    "dxout",
    "t2dcase",
    "suspicious_unknown",
)

# Named SQL predicates on the evidence columns, referenced by rules and reason codes.
FINDINGS = {
    "raised_hba1c": "hba1c_flg > 0",
    "prediabetic_hba1c": "hba1c_flg = 1",
    "diabetic_hba1c": "hba1c_flg = 2",
    "t1_diagnosis": "t1ddx_count > 0",
    "t2_diagnosis": "t2ddx_count > 0",
    "physician_confirmed": "physcn_flg",
    "t1_drug": "t1drx_count > 0",
    "t2_drug": "t2drx_count > 0",
    "t1_diagnosis_first": "dxout IS NOT FALSE",
    "t1_drug_first": "rxout IS NOT FALSE",
}


class Rule(NamedTuple):
    """Rule that assigns ``status`` to periods with all ``present`` findings and no ``absent`` findings."""

    status: float
    present: Sequence[str]
    absent: Sequence[str] = ()

    def fits(self) -> Column:
        """Build the rule's predicate, which always excludes subjects diagnosed with type 1 before type 2."""
        predicates = [f"({FINDINGS[name]})" for name in self.present]
        predicates += [
            f"NOT ({FINDINGS[name]})" for name in (*self.absent, "t1_diagnosis_first")
        ]
        return expr(" AND ".join(predicates))


# Default case definition. A type 2 diagnosis with only type 2 drugs matches no rule and is classified as suspicious.
# To count it as a case, pass these rules plus an additional one.
RULES = (
    Rule(
        TYPE_2,
        present=("t2_diagnosis", "t1_drug", "t2_drug"),
        absent=("t1_drug_first",),
    ),
    Rule(
        TYPE_2,
        present=("t2_diagnosis", "t1_drug", "physician_confirmed"),
        absent=("t2_drug",),
    ),
    Rule(
        TYPE_2,
        present=("t2_diagnosis", "diabetic_hba1c"),
        absent=("t1_drug", "t2_drug"),
    ),
    Rule(TYPE_2, present=("t2_drug", "diabetic_hba1c"), absent=("t2_diagnosis",)),
    Rule(
        PREDIABETES,
        present=("prediabetic_hba1c",),
        absent=("t2_diagnosis", "t1_drug", "t2_drug"),
    ),
)

# Reason codes (column suspicious_unknown) for periods that match no rule. The lowest matching code is used.
REASONS = {
    1: "raised_hba1c",
    2: "t1_diagnosis",
    3: "t2_diagnosis",
    4: "t1_drug",
    5: "t2_drug",
    6: "t1_diagnosis_first",
    7: "t1_drug_first",
}
NO_REASON = 8


def apply_rules(evidence: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Set ``t2dcase`` from the first matching rule, defaulting to ``UNKNOWN``."""
    return evidence.withColumn(
        "t2dcase", case_when(((rule.fits(), rule.status) for rule in rules), UNKNOWN)
    )


def flag_suspicious_unknowns(classified: DataFrame) -> DataFrame:
    """Reclassify unknown periods with any evidence of diabetes as suspicious and assign a reason code."""
    reason = case_when(
        ((expr(FINDINGS[name]), code) for code, name in REASONS.items()), NO_REASON
    )
    status = col("t2dcase")
    with_reason = classified.withColumn(
        "suspicious_unknown", when(status == UNKNOWN, reason).otherwise(NO_REASON)
    )
    has_reason = col("suspicious_unknown") != NO_REASON
    return with_reason.withColumn(
        "t2dcase", when(has_reason, SUSPICIOUS).otherwise(status)
    )


def classify(evidence: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the final ``t2dcase`` and ``suspicious_unknown`` columns to the evidence."""
    return flag_suspicious_unknowns(apply_rules(evidence, rules))


def compute_period_status(
    records: ClinicalRecords,
    concepts: Concepts,
    members: DataFrame | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute ``STATUS_COLUMNS`` for every subject and period with evidence."""
    return classify(build_period_evidence(records, concepts, members), rules).select(
        *STATUS_COLUMNS
    )


def count_by_rule(evidence: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the periods and subjects each rule classifies, and the subjects given that status by no other rule."""
    matched_rule_index = case_when(
        (rule.fits(), index) for index, rule in enumerate(rules)
    )
    count_exprs = (
        count_if(col("rule") == index).alias(f"rule_{index}")
        for index in range(len(rules))
    )
    per_subject = (
        evidence.withColumn("rule", matched_rule_index)
        .groupBy("empi")
        .agg(*count_exprs)
    )

    def summarize_rule(index: int, rule: Rule) -> Column:
        rule_count = col(f"rule_{index}")
        status_count = sum(
            col(f"rule_{i}")
            for i, other_rule in enumerate(rules)
            if other_rule.status == rule.status
        )
        return struct(
            lit(index + 1).alias("rule_no"),
            lit(rule.status).alias("t2dcase"),
            zeroifnull(F.sum(rule_count)).alias("n_periods"),
            count_if(rule_count > 0).alias("n_subjects"),
            count_if((rule_count > 0) & (rule_count == status_count)).alias(
                "n_by_this_rule_only"
            ),
        )

    return per_subject.agg(
        array(*starmap(summarize_rule, enumerate(rules))).alias("rules")
    ).select(inline("rules"))


def compare_with_legacy(evidence: DataFrame) -> DataFrame:
    """Return each period's current status, its legacy status and reason, and whether the status changed."""
    comparison = classify(
        to_legacy_evidence(classify(evidence).withColumnRenamed("t2dcase", "corrected"))
    )
    return comparison.select(
        *PANEL_KEYS,
        col("corrected").alias("t2dcase"),
        col("t2dcase").alias("legacy_t2dcase"),
        col("suspicious_unknown").alias("legacy_reason"),
        (col("t2dcase") != col("corrected")).alias("changed"),
    )


def pivot_status(status: DataFrame, n_periods: int = STUDY_PERIODS) -> DataFrame:
    """Pivot to one row per subject with observed (``period_<n>``) and carried-forward (``r_period_<n>``) statuses."""
    periods = range(1, n_periods + 1)
    period_columns = [f"period_{period}" for period in periods]
    carry_forward_exprs = {
        f"r_period_{period}": array_max(array(*period_columns[:period]))
        for period in periods
    }
    return pivot_periods(status, {"t2dcase": "period_{}"}, periods).withColumns(
        carry_forward_exprs
    )


def unpivot_carried_status(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``pivot_status`` output into a balanced panel of ``rt2dcase``, with the same periods for each subject."""
    return unpivot_periods(
        wide_df,
        [name for name in wide_df.columns if name.startswith("r_period_")],
        "rt2dcase",
    )


def summarize_status_by_subject(status: DataFrame) -> DataFrame:
    """Aggregate period statuses to one row per subject.

    The result has ``top_status``, ``first_period``, ``last_period``, ``first_case_period`` and ``ever_suspicious``.
    """
    status_code = col("t2dcase")
    return status.groupBy("empi").agg(
        F.max(status_code).alias("top_status"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        min_where(status_code == TYPE_2, "period").alias("first_case_period"),
        bool_or(status_code == SUSPICIOUS).alias("ever_suspicious"),
    )

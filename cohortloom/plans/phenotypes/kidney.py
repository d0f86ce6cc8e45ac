"""Chronic kidney disease (CKD) staging based on diagnoses or persistently low eGFR."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from cohortloom.functions.aggregates import (
    any_where,
    presence_flag,
    max_where,
    min_where,
)
from cohortloom.functions.times import full_days_between
from cohortloom.layouts import DIAGNOSES
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack
from cohortloom.operators.measurements import measurements
from cohortloom.plans.phenotypes.filtration import (
    KIDNEY_FUNCTION_CONCEPTS,
    MIN_PERSISTENCE_DAYS,
    aggregate_result_ranges,
    with_lowest_egfr,
)

RENAL_FAILURE_CONCEPTS = ("renal_name", "renal_code")
ESRD_CONCEPTS = ("esrd_name", "esrd_code")
KIDNEY_DIAGNOSES = (*RENAL_FAILURE_CONCEPTS, *ESRD_CONCEPTS)

# Maps each stage flag to its eGFR threshold and the diagnosis concepts that also set it. Note that an
# end-stage diagnosis alone does not set ckd_60.
STAGES = {
    "ckd_60": (60, RENAL_FAILURE_CONCEPTS),
    "ckd_45": (45, ESRD_CONCEPTS),
    "ckd_30": (30, ESRD_CONCEPTS),
    "esrd": (15, ESRD_CONCEPTS),
}
NORMAL_EGFR = 60


def match_kidney_diagnoses(diagnoses: DataFrame, concepts: Concepts) -> DataFrame:
    """Return ``empi`` and ``concept`` for each match between a diagnosis and a concept in ``KIDNEY_DIAGNOSES``."""
    return concepts.label(diagnoses, DIAGNOSES.table, KIDNEY_DIAGNOSES).select(
        "empi", "concept"
    )


def aggregate_diagnosis_evidence(diagnoses: DataFrame, concepts: Concepts) -> DataFrame:
    """Count name and code matches per subject and ``disease`` (renal or esrd), returning null instead of zero."""
    concept = col("concept")
    counts = (
        F.sum(when(concept.endswith(match_type), 1)).alias(f"{match_type}_count")
        for match_type in ("name", "code")
    )
    disease = substring_index(concept, "_", 1).alias("disease")
    return (
        match_kidney_diagnoses(diagnoses, concepts)
        .groupBy("empi", disease)
        .agg(*counts)
    )


def earliest_to_latest(low: Column) -> Column:
    """Build an aggregate for the full days spanned by dated ``aggregate_result_ranges`` rows where ``low`` is true."""
    return full_days_between(min_where(low, "first_at"), max_where(low, "last_at"))


def stage_features(
    span_days_fn: Callable[[Column], Column] = earliest_to_latest,
) -> list[Column]:
    """Build an aggregate flag (1 or null) for each of ``STAGES``, over diagnoses and results with an ``egfr``."""

    def build_stage_flag(threshold: int, diagnosis_concepts: tuple[str, ...]) -> Column:
        is_persistent = span_days_fn(col("egfr") < threshold) >= MIN_PERSISTENCE_DAYS
        return when(is_persistent, 1).otherwise(
            presence_flag(col("concept").isin(*diagnosis_concepts))
        )

    return [build_stage_flag(*rule).alias(name) for name, rule in STAGES.items()]


def any_evidence_feature() -> Column:
    """Build the ``ckd_control`` aggregate, where 1 means evidence of kidney disease excludes the subject as a control.

    A renal-failure diagnosis or a single low eGFR is sufficient. Otherwise it is 0 if tested and null if untested.
    """
    concept = col("concept")
    has_evidence = concept.isin(*RENAL_FAILURE_CONCEPTS) | (col("egfr") < NORMAL_EGFR)
    return any_where(
        concept.isin(*RENAL_FAILURE_CONCEPTS, *KIDNEY_FUNCTION_CONCEPTS), has_evidence
    ).alias("ckd_control")


def compute_ckd_stages(
    demographics: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    diagnoses: DataFrame,
    concepts: Concepts,
) -> DataFrame:
    """Return the stage flags and ``ckd_control`` for each subject with a kidney diagnosis or result."""
    ranges = aggregate_result_ranges(
        measurements(vitals, labs, concepts, KIDNEY_FUNCTION_CONCEPTS)
    )
    events = stack(
        [
            with_lowest_egfr(ranges, demographics),
            match_kidney_diagnoses(diagnoses, concepts),
        ]
    )
    return events.groupBy("empi").agg(*stage_features(), any_evidence_feature())

"""Legacy version of the cardiometabolic table, for reconciliation with previously delivered files.

It differs from the current table in six ways:

* The cohort ID list filters only demographics. Non-members are still included, with age treated as missing.
* When age is missing, the raw creatinine value is used as the eGFR, which is misclassified as kidney failure.
* Women get the male eGFR constants unless the race factor applies to them.
* The low eGFR span uses the first and last rows in file order rather than chronological order.
* Undated prescriptions take precedence when selecting the latest drug, and ties resolve to the last row in file order.
* Subjects are duplicated per demographics row and eGFR result, and ``ckd_control`` uses only that row's eGFR.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cohortloom.functions.aggregates import presence_flag
from cohortloom.functions.logic import flag
from cohortloom.functions.times import full_days_between
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import select_required, stack
from cohortloom.operators.joins import skew_join, semi_join
from cohortloom.operators.measurements import measurements, convert_weights_to_pounds
from cohortloom.plans.phenotypes.extremes import (
    ObesityThresholds,
    laboratory_features,
    obesity_features,
)
from cohortloom.plans.phenotypes.filtration import KIDNEY_FUNCTION_CONCEPTS, with_egfr
from cohortloom.plans.phenotypes.kidney import (
    NORMAL_EGFR,
    RENAL_FAILURE_CONCEPTS,
    any_evidence_feature,
    match_kidney_diagnoses,
    stage_features,
)
from cohortloom.plans.phenotypes.medication import CURRENT_SINCE, profile
from cohortloom.plans.phenotypes.table import (
    PHENOTYPE_COLUMNS,
    RESULT_CONCEPTS,
    require_concepts,
)
from cohortloom.sources.study import ClinicalRecords
from cohortloom.workspace import materialize


def build_legacy_phenotypes(
    demographics: DataFrame,
    records: ClinicalRecords,
    members: DataFrame,
    concepts: Concepts,
    *,
    since: dt.date = CURRENT_SINCE,
    limits: ObesityThresholds = ObesityThresholds(),
    repeated: bool = True,
) -> DataFrame:
    """Build ``PHENOTYPE_COLUMNS``, reproducing the legacy defects. ``records`` requires ``StudyData.in_file_order``.

    If ``repeated`` is false, the output is deduplicated to one row per subject with the maximum ``ckd_control``.
    """
    require_concepts(concepts)
    cohort_demographics = semi_join(
        select_required(
            demographics, ["empi", "gender", "race", "age"], "demographics"
        ),
        members,
    )
    cohort_demographics = materialize(cohort_demographics, "listed-demographics")
    results = materialize(
        _get_results_with_legacy_order(records, cohort_demographics, concepts),
        "legacy-results",
    )
    events = stack(
        [
            results,
            match_kidney_diagnoses(records.diagnoses, concepts),
            cohort_demographics.select("empi"),
        ]
    )
    clinical_features = events.groupBy("empi").agg(
        *obesity_features(limits),
        *stage_features(_span_days_in_file_order),
        any_evidence_feature(),
        presence_flag(col("concept").isin(*RENAL_FAILURE_CONCEPTS)).alias("renal"),
        *laboratory_features(),
    )
    subjects = clinical_features.join(
        profile(records.medications, concepts, since, legacy=True), "empi", "full"
    )
    if not repeated:
        return subjects.select(*PHENOTYPE_COLUMNS)

    low_egfr_flags = results.dropna(subset=["place"]).select(
        "empi", flag(col("egfr") < NORMAL_EGFR).alias("low")
    )
    joined = skew_join(
        [
            materialize(subjects, "legacy-subjects"),
            cohort_demographics.select("empi"),
            low_egfr_flags,
        ],
        ["empi"],
        "left",
    )
    return joined.withColumn("ckd_control", coalesce("renal", "low")).select(
        *PHENOTYPE_COLUMNS
    )


def diff_features(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare two tables with one row per subject, returning each differing ``feature`` with both values as strings."""
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            *(
                col(f"{side}.{name}").cast("string").alias(f"{side}_value")
                for side in ("legacy", "current")
            ),
        )
        for name in PHENOTYPE_COLUMNS[1:]
    )
    joined = current.alias("current").join(legacy.alias("legacy"), "empi")
    return joined.select("empi", inline(array(*feature_structs))).filter(
        "NOT legacy_value <=> current_value"
    )


def _get_results_with_legacy_order(
    records: ClinicalRecords, demographics: DataFrame, concepts: Concepts
) -> DataFrame:
    """Return all measurements, with ``egfr``, ``measured_at`` and the legacy sort key ``place`` set for kidney results.

    Reported values sort before computed ones; within each, chart values sort before lab values.
    """
    results = convert_weights_to_pounds(
        measurements(records.vitals, records.labs, concepts, RESULT_CONCEPTS)
    )
    sort_key = expr(
        "struct(origin = 'computed' AS computed, data_source = 'Lab' AS laboratory, row_order)"
    )
    is_kidney_result = col("concept").isin(*KIDNEY_FUNCTION_CONCEPTS)
    kidney_cols = {
        "egfr": col("egfr"),
        "measured_at": col("measured_at"),
        "place": sort_key,
    }
    results = results.select(
        "empi", "concept", "value", "measured_at", "data_source", "row_order"
    )
    return with_egfr(results, demographics, legacy=True).select(
        "empi",
        "concept",
        "value",
        *(
            when(is_kidney_result, value).alias(name)
            for name, value in kidney_cols.items()
        ),
    )


def _span_days_in_file_order(low: Column) -> Column:
    sort_key = when(low & col("measured_at").isNotNull(), col("place"))
    return F.abs(
        full_days_between(
            min_by("measured_at", sort_key), max_by("measured_at", sort_key)
        )
    )

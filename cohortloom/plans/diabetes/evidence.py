"""Aggregate HbA1c results, prescriptions and diagnoses into diabetes evidence per subject and period.

Each extract is scanned once and projected to narrow event rows. A single aggregation builds the subject-period
panel, and only that panel is ever grouped by subject. Undated events are assigned to period 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, when

from cohortloom.functions.aggregates import count_if_where, count_dated_where, min_where
from cohortloom.functions.clinical import hba1c_band
from cohortloom.functions.logic import holds
from cohortloom.functions.text import contains_pattern, equals_ignoring_case
from cohortloom.functions.times import get_period, is_before
from cohortloom.layouts import DIAGNOSES, MEDICATIONS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack
from cohortloom.operators.joins import semi_join
from cohortloom.operators.measurements import measurements
from cohortloom.operators.panels import PANEL_KEYS, over_all_periods
from cohortloom.sources.study import ClinicalRecords

DRUG_CONCEPTS = ("t1_drug", "t2_drug")
DIAGNOSIS_CONCEPTS = ("t1_diagnosis", "t2_diagnosis")

# Type 1 false positives: insulin given in an emergency, and a sweetener that shares a prefix with insulin aspart.
EXCLUDED_CLINIC = "emergency"
EXCLUDED_SUBSTANCE = "aspartame"

# Code types of physician-entered diagnoses, and the minimum number of such diagnoses that confirms type 2.
PHYSICIAN_CODE_TYPES = ("LMR", "ONCALL")
MIN_PHYSICIAN_DIAGNOSES = 2

HBA1C_COLUMNS = ("hba1c_max", "hba1c_mean", "hba1c_std", "hba1c_count", "hba1c_flg")
DRUG_COLUMNS = ("t1drx_count", "t2drx_count", "t1drxdt_min", "t2drxdt_min", "rxout")
DIAGNOSIS_COLUMNS = (
    "t1ddx_count",
    "t2ddx_count",
    "physcndia_sum",
    "physcn_flg",
    "t1ddxdt_min",
    "t2ddxdt_min",
    "dxout",
)

# Maps each "type 1 before type 2" flag to the type 1 and type 2 first-event timestamp columns it compares.
FIRST_EVENT_COLUMNS = {
    "rxout": ("t1drxdt_min", "t2drxdt_min"),
    "dxout": ("t1ddxdt_min", "t2ddxdt_min"),
}


def require_concepts(concepts: Concepts) -> None:
    concepts.require(["hba1c"], "vitals", "labs")
    concepts.require(DRUG_CONCEPTS, "medications")
    concepts.require(DIAGNOSIS_CONCEPTS, "diagnoses")


def aggregate_hba1c_evidence(
    vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    """Compute ``HBA1C_COLUMNS`` for each period with an HbA1c result, even if the value cannot be parsed."""
    panel = _aggregate_by_period(
        _extract_hba1c_events(vitals, labs, concepts), _hba1c_aggregates()
    )
    return panel.withColumn("hba1c_flg", hba1c_band("hba1c_max"))


def aggregate_drug_evidence(medications: DataFrame, concepts: Concepts) -> DataFrame:
    """Compute ``DRUG_COLUMNS`` for each period with a type 1 or type 2 prescription."""
    panel = _aggregate_by_period(
        _extract_drug_events(medications, concepts), _drug_aggregates()
    )
    return _with_first_event_times(panel, ["rxout"]).select(*PANEL_KEYS, *DRUG_COLUMNS)


def aggregate_diagnosis_evidence(diagnoses: DataFrame, concepts: Concepts) -> DataFrame:
    """Compute ``DIAGNOSIS_COLUMNS`` for each period with a type 1 or type 2 diagnosis."""
    panel = _aggregate_by_period(
        _extract_diagnosis_events(diagnoses, concepts), _diagnosis_aggregates()
    )
    panel = panel.withColumn("physcn_flg", _confirmed_by_physician())
    return _with_first_event_times(panel, ["dxout"]).select(
        *PANEL_KEYS, *DIAGNOSIS_COLUMNS
    )


def aggregate_period_totals(records: ClinicalRecords, concepts: Concepts) -> DataFrame:
    """Compute per-period counts, HbA1c statistics and earliest timestamps from all three sources."""
    events = [
        _extract_hba1c_events(records.vitals, records.labs, concepts),
        _extract_drug_events(records.medications, concepts),
        _extract_diagnosis_events(records.diagnoses, concepts),
    ]
    return _aggregate_by_period(
        stack(events),
        [*_hba1c_aggregates(), *_drug_aggregates(), *_diagnosis_aggregates()],
    )


def derive_rule_inputs(totals: DataFrame) -> DataFrame:
    """Add the HbA1c band and flags used by the rules, and compute first-event timestamps across all periods."""
    flags = {
        "hba1c_flg": hba1c_band("hba1c_max"),
        "physcn_flg": _confirmed_by_physician(),
    }
    return _with_first_event_times(totals.withColumns(flags), list(FIRST_EVENT_COLUMNS))


def build_period_evidence(
    records: ClinicalRecords, concepts: Concepts, members: DataFrame | None = None
) -> DataFrame:
    """Compute all evidence columns for each period with an event, optionally filtered to ``members``."""
    return derive_rule_inputs(
        semi_join(aggregate_period_totals(records, concepts), members)
    )


def to_legacy_evidence(evidence: DataFrame) -> DataFrame:
    """Convert evidence to match the behavior of legacy deliveries.

    No diagnosis counted as physician-entered. First-event timestamps and "type 1 before type 2" flags were null
    in periods without an event of the corresponding kind, and the rules treat a null flag as true.
    """
    overrides = {"physcndia_sum": col("physcndia_sum") * 0, "physcn_flg": lit(False)}
    for flag, has_rows in (("rxout", "has_drug_rows"), ("dxout", "has_diagnosis_rows")):
        overrides |= {
            column: when(col(has_rows), col(column))
            for column in (flag, *FIRST_EVENT_COLUMNS[flag])
        }
    return evidence.withColumns(overrides)


def _extract_hba1c_events(
    vitals: DataFrame, labs: DataFrame, concepts: Concepts
) -> DataFrame:
    results = measurements(vitals, labs, concepts, ["hba1c"])
    return results.select(
        "empi", col("measured_at").alias("time"), lit(True).alias("hba1c"), "value"
    )


def _extract_drug_events(medications: DataFrame, concepts: Concepts) -> DataFrame:
    is_excluded = equals_ignoring_case("clinic", [EXCLUDED_CLINIC]) | contains_pattern(
        "medication", EXCLUDED_SUBSTANCE
    )
    return (
        concepts.flag(medications, MEDICATIONS.table, DRUG_CONCEPTS)
        .withColumn("t1_drug", col("t1_drug") & ~is_excluded)
        .filter(col("t2_drug") | col("t1_drug"))
        .select("empi", MEDICATIONS.time().alias("time"), *DRUG_CONCEPTS)
    )


def _extract_diagnosis_events(diagnoses: DataFrame, concepts: Concepts) -> DataFrame:
    is_physician_entered = equals_ignoring_case(
        "code_type", PHYSICIAN_CODE_TYPES
    ).alias("by_physician")
    flagged = concepts.flag(diagnoses, DIAGNOSES.table, DIAGNOSIS_CONCEPTS)
    return flagged.select(
        "empi",
        DIAGNOSES.time().alias("time"),
        *DIAGNOSIS_CONCEPTS,
        is_physician_entered
    )


def _hba1c_aggregates() -> list[Column]:
    return [
        F.max("value").alias("hba1c_max"),
        avg("value").alias("hba1c_mean"),
        stddev_samp("value").alias("hba1c_std"),
        count_if_where("hba1c", col("value").isNotNull()).alias("hba1c_count"),
    ]


def _drug_aggregates() -> list[Column]:
    return [
        count_dated_where("t1_drug", "time").alias("t1drx_count"),
        count_dated_where("t2_drug", "time").alias("t2drx_count"),
        min_where("t1_drug", "time").alias("t1drxdt_min"),
        min_where("t2_drug", "time").alias("t2drxdt_min"),
        (count("t2_drug") > 0).alias("has_drug_rows"),
    ]


def _diagnosis_aggregates() -> list[Column]:
    return [
        count_dated_where("t1_diagnosis", "time").alias("t1ddx_count"),
        count_dated_where("t2_diagnosis", "time").alias("t2ddx_count"),
        count_if_where("t2_diagnosis", "by_physician").alias("physcndia_sum"),
        min_where("t1_diagnosis", "time").alias("t1ddxdt_min"),
        min_where("t2_diagnosis", "time").alias("t2ddxdt_min"),
        (count("t2_diagnosis") > 0).alias("has_diagnosis_rows"),
    ]


def _aggregate_by_period(events: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    return events.groupBy("empi", get_period("time").alias("period")).agg(*agg_exprs)


def _confirmed_by_physician() -> Column:
    return holds(col("physcndia_sum") >= MIN_PHYSICIAN_DIAGNOSES)


def _with_first_event_times(panel: DataFrame, flags: Sequence[str]) -> DataFrame:
    first_times = {
        column: over_all_periods(F.min(column))
        for flag in flags
        for column in FIRST_EVENT_COLUMNS[flag]
    }
    return panel.withColumns(first_times).withColumns(
        {flag: is_before(*FIRST_EVENT_COLUMNS[flag]) for flag in flags}
    )

"""Build and export the longitudinal diabetes table for a cohort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import select_required
from cohortloom.operators.joins import semi_join
from cohortloom.operators.panels import cumulative_max, densify_periods, sort_panel
from cohortloom.operators.summaries import count_codes
from cohortloom.outcome import JobResult
from cohortloom.plans.diabetes.evidence import (
    DIAGNOSIS_COLUMNS,
    DRUG_COLUMNS,
    HBA1C_COLUMNS,
    to_legacy_evidence,
    build_period_evidence,
    require_concepts,
)
from cohortloom.plans.diabetes.status import RULES, Rule, classify
from cohortloom.sources.sinks import write_csv
from cohortloom.sources.study import ClinicalRecords

CODE_COLUMNS = ("t2dcase", "suspicious_unknown", "rt2dcase")
COHORT_COLUMNS = (
    "empi",
    "subject_id",
    "period",
    *HBA1C_COLUMNS,
    *DRUG_COLUMNS,
    *DIAGNOSIS_COLUMNS,
    *CODE_COLUMNS,
)


def carry_status_forward(
    status: DataFrame, n_periods: int = STUDY_PERIODS
) -> DataFrame:
    """Fill in each subject's missing study periods and add ``rt2dcase``, the cumulative maximum status.

    The status carries forward because diabetes persists when testing stops. It is null after the last study period.
    """
    carried_status = when(col("period") <= n_periods, cumulative_max("t2dcase"))
    return densify_periods(status, n_periods).withColumn("rt2dcase", carried_status)


def count_statuses(cohort: DataFrame) -> DataFrame:
    """Count rows per code and known values per period for the status, reason and carried-forward status."""
    return count_codes(cohort, CODE_COLUMNS)


def build_cohort_table(
    crosswalk: DataFrame,
    records: ClinicalRecords,
    members: DataFrame,
    concepts: Concepts,
    *,
    n_periods: int = STUDY_PERIODS,
    rules: Sequence[Rule] = RULES,
    legacy: bool = False,
) -> DataFrame:
    """Return ``COHORT_COLUMNS`` per period for each member with evidence, using their minimum study id.

    ``legacy`` reproduces legacy deliveries (see ``to_legacy_evidence``), which also included non-members
    with a null study id.
    """
    evidence = (
        to_legacy_evidence(build_period_evidence(records, concepts))
        if legacy
        else build_period_evidence(records, concepts, members)
    )
    subject_ids = select_required(crosswalk, ["empi", "subject_id"], "crosswalk")
    subject_ids = subject_ids.groupBy("empi").agg(
        F.min("subject_id").alias("subject_id")
    )
    status_with_ids = classify(evidence, rules).join(
        semi_join(subject_ids, members), "empi", "left"
    )
    return carry_status_forward(status_with_ids, n_periods).select(*COHORT_COLUMNS)


def deliver_cohort(
    crosswalk: DataFrame,
    records: ClinicalRecords,
    members: DataFrame,
    concepts: Concepts,
    output: str,
    headers: Mapping[str, str] | None = None,
    **options,
) -> JobResult:
    """Write the cohort table as CSV, sorted by subject and period, and report the ``count_statuses`` results."""
    require_concepts(concepts)
    cohort = build_cohort_table(crosswalk, records, members, concepts, **options)
    written = write_csv(sort_panel(cohort), output, headers=headers)
    report = {
        measure: {"by_code": {}, "known_by_period": {}} for measure in CODE_COLUMNS
    }
    for count_row in sorted(
        count_statuses(written).collect(),
        key=lambda row: (row.code or 0, row.period or 0),
    ):
        section, key = (
            ("known_by_period", count_row.period)
            if count_row.code is None
            else ("by_code", count_row.code)
        )
        report[count_row.measure][section][key] = count_row.n_rows
    return JobResult(written, report)

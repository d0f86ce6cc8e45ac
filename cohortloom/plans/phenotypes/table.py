"""Build a cohort's 26-column cardiometabolic phenotype table, scanning each event extract once."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if

from cohortloom.functions.aggregates import sum_where
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack, add_constant_columns
from cohortloom.operators.joins import semi_join
from cohortloom.operators.measurements import measurements, convert_weights_to_pounds
from cohortloom.outcome import JobResult
from cohortloom.plans.phenotypes.extremes import (
    LABORATORY_CONCEPTS,
    OBESITY_CONCEPTS,
    ObesityThresholds,
    laboratory_features,
    obesity_features,
)
from cohortloom.plans.phenotypes.filtration import (
    KIDNEY_FUNCTION_CONCEPTS,
    aggregate_result_ranges,
    with_lowest_egfr,
)
from cohortloom.plans.phenotypes.kidney import (
    KIDNEY_DIAGNOSES,
    any_evidence_feature,
    match_kidney_diagnoses,
    stage_features,
)
from cohortloom.plans.phenotypes.medication import (
    CURRENT_SINCE,
    DRUG_CLASSES,
    exposure_features,
    prescriptions,
)
from cohortloom.sources.sinks import write_csv
from cohortloom.sources.study import ClinicalRecords
from cohortloom.workspace import materialize

RESULT_CONCEPTS = (*OBESITY_CONCEPTS, *KIDNEY_FUNCTION_CONCEPTS, *LABORATORY_CONCEPTS)

# Output columns, in order.
PHENOTYPE_COLUMNS = (
    *("empi", "obese", "morbid_obese"),
    *("ckd_60", "ckd_45", "ckd_30", "esrd", "ckd_control"),
    *("max_a1c", "microalb_max", "max_hdl", "min_hdl", "max_trig", "min_trig"),
    *("statin_ever", "statin_now_max", "lipid_ever", "lipid_now_max", "lipidmed_name"),
    *("diamed_ever", "diamed_now_max", "insulin_ever", "insulin_now_max"),
    *("oadmed_ever", "oadmed_now_max", "oad_names"),
)


def require_concepts(concepts: Concepts) -> None:
    concepts.require(RESULT_CONCEPTS, "vitals", "labs")
    concepts.require(DRUG_CLASSES, "medications")
    concepts.require(KIDNEY_DIAGNOSES, "diagnoses")


def phenotypes(
    demographics: DataFrame,
    records: ClinicalRecords,
    members: DataFrame,
    concepts: Concepts,
    *,
    since: dt.date = CURRENT_SINCE,
    limits: ObesityThresholds = ObesityThresholds(),
    match_counts: bool = False,
) -> DataFrame:
    """Return ``PHENOTYPE_COLUMNS`` for each member with a demographics row or any matching record.

    A feature is null, never 0, when the subject has no relevant records. ``match_counts`` adds an ``n_<concept>``
    column with the subject's row count for each concept. It also includes members whose matches contribute to no
    feature; those rows are not flagged as ``in_table``.
    """
    require_concepts(concepts)
    results = convert_weights_to_pounds(
        measurements(records.vitals, records.labs, concepts, RESULT_CONCEPTS)
    )
    events = [
        with_lowest_egfr(
            semi_join(aggregate_result_ranges(results), members), demographics
        ),
        add_constant_columns(
            match_kidney_diagnoses(records.diagnoses, concepts), n_rows=1
        ),
        demographics.select("empi"),
    ]
    clinical_aggs = [
        *obesity_features(limits, "high"),
        *stage_features(),
        any_evidence_feature(),
        *laboratory_features("high", "low"),
    ]
    exposure_aggs = exposure_features(since)
    if match_counts:
        concept_names = (*RESULT_CONCEPTS, *KIDNEY_DIAGNOSES)
        clinical_aggs += [
            sum_where(col("concept") == name, "n_rows").alias(f"n_{name}")
            for name in concept_names
        ]
        exposure_aggs += [
            count_if(f"matches_{name}").alias(f"n_{name}") for name in DRUG_CLASSES
        ]

    # Drug names force a sort-based aggregate, so aggregate them separately from the numeric features. Both
    # sides end up partitioned by subject, so the join needs no extra shuffle.
    clinical = semi_join(stack(events).groupBy("empi").agg(*clinical_aggs), members)
    drugs = prescriptions(
        records.medications, concepts, all_matches=match_counts
    ).groupBy("empi")
    drugs = semi_join(
        drugs.agg(*exposure_aggs, bool_or("exposes").alias("exposed")), members
    )
    table = add_constant_columns(clinical, recorded=True).join(drugs, "empi", "full")
    count_columns = [name for name in table.columns if name.startswith("n_")]
    extra_columns = (
        [coalesce("recorded", "exposed").alias("in_table"), *count_columns]
        if match_counts
        else []
    )
    return table.select(*PHENOTYPE_COLUMNS, *extra_columns)


def deliver_phenotypes(
    demographics: DataFrame,
    records: ClinicalRecords,
    members: DataFrame,
    concepts: Concepts,
    output: str,
    header: bool = True,
    headers: Mapping[str, str] | None = None,
    **options,
) -> JobResult:
    """Write ``phenotypes`` as CSV and report the cohort's matched row and subject counts per concept."""
    phenotypes_with_counts = phenotypes(
        demographics, records, members, concepts, match_counts=True, **options
    )
    table = materialize(phenotypes_with_counts, "phenotypes")
    count_exprs = (
        f"struct(coalesce(sum({column}), 0) AS n_rows, count_if({column} > 0) AS n_subjects) AS {column[2:]}"
        for column in table.columns
        if column.startswith("n_")
    )
    written_df = write_csv(
        table.filter("in_table").select(*PHENOTYPE_COLUMNS), output, header, headers
    )
    return JobResult(
        written_df, table.selectExpr(*count_exprs).first().asDict(recursive=True)
    )

"""End-to-end study pipeline with checkpointed stages, from a clinic directory to its patients' diabetes status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.joins import semi_join
from cohortloom.operators.summaries import find_frequent_subjects
from cohortloom.outcome import JobResult
from cohortloom.plans.cohorts.visits import MIN_REGULAR_VISITS
from cohortloom.plans.diabetes.evidence import require_concepts
from cohortloom.plans.diabetes.status import (
    compute_period_status,
    summarize_status_by_subject,
)
from cohortloom.plans.vocabulary.clinics import export_clinic_terms
from cohortloom.sources.lines import read_list, scan_text
from cohortloom.sources.sinks import read_csv, write_csv, write_list
from cohortloom.sources.stages import CheckpointedStages
from cohortloom.sources.study import ClinicalRecords

VISITS_SCHEMA = StructType().add("empi", "string").add("n_visits", "long")
STATUS_SCHEMA = (
    StructType([*VISITS_SCHEMA])
    .add("rt2dcase", "double")
    .add("first_case_period", "integer")
)


def run_clinic_study(
    clinics: DataFrame,
    encounters: DataFrame,
    records: ClinicalRecords,
    concepts: Concepts,
    output_dir: str,
) -> JobResult:
    """Write the ``terms``, ``visits``, ``ids`` and ``status`` stages under ``output_dir``.

    ``clinics`` has one ``Name (code)`` clinic per ``line``. Each stage reads the output of earlier stages.
    Rerunning with the same ``output_dir`` skips completed stages; use a new directory for new data.
    """
    require_concepts(concepts)
    spark = encounters.sparkSession
    stages = CheckpointedStages(spark, output_dir)

    def find_regular_patients(terms: DataFrame) -> DataFrame:
        return find_frequent_subjects(
            semi_join(encounters, terms, "clinic_name"), MIN_REGULAR_VISITS, "n_visits"
        )

    def add_diabetes_status(visits: DataFrame, cohort: DataFrame) -> DataFrame:
        status = compute_period_status(records, concepts, cohort).filter(
            col("period") <= STUDY_PERIODS
        )
        summary = summarize_status_by_subject(status).withColumnRenamed(
            "top_status", "rt2dcase"
        )
        return visits.join(summary, "empi", "left").select(*STATUS_SCHEMA.names)

    stage_path = stages.run("terms", lambda path: export_clinic_terms(clinics, path))
    terms = read_list(spark, stage_path, "clinic_name")

    stage_path = stages.run(
        "visits", lambda path: write_csv(find_regular_patients(terms), path)
    )
    visits = read_csv(spark, [stage_path], VISITS_SCHEMA)

    stage_path = stages.run("ids", lambda path: write_list(visits, "empi", path))
    cohort = scan_text(spark, [stage_path]).select(col("line_text").alias("empi"))

    stage_path = stages.run(
        "status", lambda path: write_csv(add_diabetes_status(visits, cohort), path)
    )
    return JobResult(
        read_csv(spark, [stage_path], STATUS_SCHEMA), {"stages_run": stages.ran}
    )

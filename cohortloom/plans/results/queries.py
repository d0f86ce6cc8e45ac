"""Entry points that run the row-level and trajectory jobs on a directory of study tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import DIAGNOSES, LABS
from cohortloom.plans.results import data_request, selection, trajectories, typed
from cohortloom.sources.sinks import write_parquet
from cohortloom.sources.study import StudyData
from cohortloom.workspace import new_scratch_path

COHORT = "data_request"


def matched_scan_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2018 blood glucose results to the catalog table ``glucose_2018``."""
    study = StudyData(spark, data_dir)
    return selection.write_concept_table(
        study["labs"],
        LABS,
        study.concepts,
        "glucose",
        table_name="glucose_2018",
        path=new_scratch_path(spark, "glucose-2018"),
        start=data_request.REQUEST_START,
        end=data_request.REQUEST_END,
        columns=["empi", "seq_date_time", "group_id", "specimen_type", "result_value"],
    ).table


def concept_match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses that match the hypertension concept by name or code."""
    study = StudyData(spark, data_dir)
    return selection.match_any_column(
        study["diagnoses"], DIAGNOSES, study.concepts, "hypertension"
    )


def measurement_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw 2018 BMI, HbA1c and glucose rows for the requested subjects."""
    study = StudyData(spark, data_dir).during(
        data_request.REQUEST_START, data_request.REQUEST_END
    )
    output_paths = {
        measure: new_scratch_path(spark, f"requested-{measure}")
        for measure in data_request.MEASURES
    }
    extracts = study["crosswalk"], study["vitals"], study["labs"]
    return data_request.export_data_request(
        *extracts, study.members(COHORT), study.concepts, output_paths
    ).table


def measurement_legacy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested rows using the legacy cutoff: midnight at the start of the end date."""
    midnight = dt.datetime.combine(data_request.REQUEST_END, dt.time.min)
    study = StudyData(spark, data_dir).during(data_request.REQUEST_START, midnight)
    extracts = study["crosswalk"], study["vitals"], study["labs"]
    return data_request.requested_rows(
        *extracts, study.members(COHORT), study.concepts, end=midnight
    )


def typed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all vitals and lab measurements to a single typed Parquet table."""
    study = StudyData(spark, data_dir)
    results = typed.build_typed_results(study["vitals"], study["labs"], study.concepts)
    return write_parquet(results, new_scratch_path(spark, "typed-measurements"))


def lab_encounter_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each HbA1c and glucose lab result to the latest visit at or before it."""
    study = StudyData(spark, data_dir)
    return typed.link_to_visits(study["labs"], study["encounters"], study.concepts)


def bmi_period_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BMI statistics in long format, with one row per subject, period and statistic."""
    return trajectories.build_long_trajectory(StudyData(spark, data_dir)["vitals"])


def bmi_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export BMI statistics for all periods in wide format, with one row per subject."""
    vitals = StudyData(spark, data_dir)["vitals"]
    return trajectories.export_trajectory(
        vitals, new_scratch_path(spark, "trajectory")
    ).table

"""Entry points that run the data quality reports on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import ALL_LAYOUTS, EVENT_LAYOUTS
from cohortloom.operators.frames import union_tables
from cohortloom.operators.measurements import MEASUREMENT_CONCEPTS, measurements
from cohortloom.plans.quality import extracts, values
from cohortloom.plans.quality.dates import count_date_formats
from cohortloom.plans.quality.outliers import compute_plausible_ranges
from cohortloom.sources.study import StudyData


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's row and subject counts, and whether any subject has multiple rows."""
    return extracts.profile_extracts(StudyData(spark, data_dir).extracts(ALL_LAYOUTS))


def subject_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's rows in every extract and flag subjects missing from the crosswalk."""
    return extracts.count_rows_per_subject(
        StudyData(spark, data_dir).extracts(ALL_LAYOUTS)
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undated, late and new rows per event extract and delivery."""
    return extracts.summarize_delivery_quality(
        StudyData(spark, data_dir).extracts(EVENT_LAYOUTS)
    )


def date_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date column's values by format, including blank and unparseable values."""
    study = StudyData(spark, data_dir)
    layouts = (layout for layout in ALL_LAYOUTS if layout.date_columns)
    return union_tables(
        {
            layout.table: count_date_formats(study[layout.table], layout.date_columns)
            for layout in layouts
        }
    )


def result_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many results of each measurement fail to parse as numbers, by reason."""
    study = StudyData(spark, data_dir)
    return values.count_results_by_parse_status(
        measurements(study["vitals"], study["labs"], study.concepts)
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that appear in both vitals and labs and are therefore double-counted in period statistics."""
    study = StudyData(spark, data_dir)
    shared_concepts = set(study.concepts.names("vitals")) & set(
        study.concepts.names("labs")
    )
    names = [name for name in MEASUREMENT_CONCEPTS if name in shared_concepts]
    return values.find_cross_source_duplicates(
        measurements(study["vitals"], study["labs"], study.concepts, names)
    )


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per measurement and period."""
    study = StudyData(spark, data_dir)
    return values.compute_period_quantiles(
        measurements(study["vitals"], study["labs"], study.concepts)
    )


def outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a plausible range for each measurement by iteratively removing outliers until none remain."""
    study = StudyData(spark, data_dir)
    return compute_plausible_ranges(
        measurements(study["vitals"], study["labs"], study.concepts)
    )

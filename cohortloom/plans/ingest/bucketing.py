"""Write copies of extracts bucketed by subject to speed up repeated roster builds."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.operators.joins import SKEW_THRESHOLD_ROWS
from cohortloom.sources.study import StudyData
from cohortloom.sources.tables import write_bucketed_by_subject

ROSTER_TABLES = ("crosswalk", "contacts", "demographics", "encounters")


def bucket_by_subject(
    spark: SparkSession,
    data_dir: str,
    n_buckets: int,
    tables: Sequence[str] = ROSTER_TABLES,
) -> dict[str, dict]:
    """Write a bucketed ``<table>.by_subject`` copy of each table for ``StudyData.by_subject`` and return a report.

    Each bucket is read by a single task, so a table is skipped if one subject would more than double a bucket's size.
    Jobs continue to shuffle such skewed tables, which distributes the hot key across tasks.
    """
    if n_buckets < 1:
        raise InputError("there must be at least one bucket")
    study, report = StudyData(spark, data_dir), {}
    for table in tables:
        df = study.as_delivered(table)
        n_rows, max_subject_rows = (
            df.groupBy("empi")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        is_balanced = max_subject_rows <= max(n_rows / n_buckets, SKEW_THRESHOLD_ROWS)
        if is_balanced:
            write_bucketed_by_subject(
                df,
                f"{data_dir}/{table}.by_subject",
                n_buckets,
                f"{data_dir}/{table}.parquet",
            )
        report[table] = {
            "n_rows": n_rows,
            "rows_of_largest_subject": max_subject_rows,
            "bucketed": is_balanced,
        }
    return report

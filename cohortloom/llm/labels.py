"""Cleaning and holdout splitting for human-annotated document labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from cohortloom.errors import require_columns

NUM_FOLDS = 5


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, values other than 0 or 1, and ids with both labels."""
    require_columns(labels, ["doc_id", column], "the labels")
    parsed = labels.select(
        col("doc_id").cast("long"), col(column).try_cast("int").alias("label")
    )
    by_id = parsed.filter(col("doc_id").isNotNull() & col("label").isin(0, 1)).groupBy(
        "doc_id"
    )
    return (
        by_id.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
        .drop("most")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 20% holdout set for model evaluation; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)

"""Select and rank rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortloom.functions.logic import ColumnOrName
from cohortloom.workspace import materialize

NUMBERING_BUCKETS = 4096

# Each running aggregate, and the function that merges it with the prior buckets' result, which may be null.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda local, prior: coalesce(local + prior, local, prior)),
    "min": (F.min, least),
}


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the greatest row per key by ``order``. Nulls sort lowest, so dated rows take precedence over undated.

    This is an aggregate, so each task shuffles at most one row per key.
    """
    columns = df.columns
    payload = struct(*(column for column in columns if column not in keys))
    max_rows = df.groupBy(*keys).agg(max_by(payload, struct(*order)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*columns)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger limits are first applied per hash bucket.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    groupings: list[list[ColumnOrName]] = [list(keys)]
    if n > threshold:
        n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        groupings.insert(0, [*keys, pmod(xxhash64(*df.columns), lit(n_buckets))])
    for partition_keys in groupings:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        df = df.withColumn(rank_column, rank).filter(col(rank_column) <= n)
    return df


def number_within_group(
    df: DataFrame, keys: Sequence[str], id_column: str, rank_column: str
) -> DataFrame:
    """Number each group's rows 1..n in a deterministic, pseudo-random order by hashing the unique ``id_column``."""
    bucketed = df.withColumns(
        {"_bucket": pmod(xxhash64(id_column), lit(NUMBERING_BUCKETS)), "_one": lit(1)}
    )
    numbered = _accumulate_over_buckets(
        bucketed, keys, [xxhash64(id_column), id_column], "sum", "_one", rank_column
    )
    return numbered.select(*df.columns, rank_column)


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rank_column: str
) -> DataFrame:
    """Assign row numbers 1..n within each group, sorted by ``order``."""
    return with_running_aggregate(
        df.withColumn("_one", lit(1)), keys, order, "sum", "_one", rank_column
    ).drop("_one")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_name: str,
    column: str,
    result_column: str,
) -> DataFrame:
    """Add the running ``sum`` or ``min`` of ``column``, including the current row, within groups of any size."""
    bucketed = df.repartitionByRange(*keys, *order).withColumn(
        "_bucket", spark_partition_id()
    )
    result = _accumulate_over_buckets(
        materialize(bucketed, "ranges"), keys, order, agg_name, column, result_column
    )
    return result.select(*df.columns, result_column)


def _accumulate_over_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_name: str,
    column: str,
    result_column: str,
) -> DataFrame:
    """Compute a running aggregate per ``_bucket`` and merge in prior buckets, so that no task holds a whole group.

    Keys must not be null.
    """
    (agg_fn, merge_fn), bucket_keys = _RUNNING_AGGREGATES[agg_name], [*keys, "_bucket"]
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(*bucket_keys).agg(agg_fn(column).alias("_total"))
    prior = totals.select(
        *bucket_keys, agg_fn("_total").over(prior_window).alias("_carried")
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(prior, bucket_keys).withColumn(
        result_column, merge_fn(agg_fn(column).over(window), col("_carried"))
    )

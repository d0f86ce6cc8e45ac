"""Skew-tolerant joins on the subject id, for data where one subject has a large share of all rows.

Adaptive query execution (AQE) can split a skewed partition on either side of an inner join, and on the left of a left,
semi or anti join; ``semi_join`` and ``join_details`` keep event rows on a splittable side. However, AQE detects skew
from input bytes, so it misses keys whose rows fan out or compress well. ``skew_join`` uses output row counts
instead. No broadcast hints are used; Spark broadcasts a side when its measured size is small enough.
"""

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from cohortloom.functions.logic import any_of
from cohortloom.operators.frames import (
    add_pushdown_barrier,
    stack,
    add_constant_columns,
)
from cohortloom.operators.membership import build_membership_prefilter
from cohortloom.workspace import materialize

SKEW_THRESHOLD_ROWS = 10_000

# Salt buckets for a key at the skew threshold. Larger keys get proportionally more.
_MIN_SALT_BUCKETS = 8


def semi_join(
    df: DataFrame, lookup_df: DataFrame | None, key: str = "empi"
) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``lookup_df``, which may be of any size. ``None`` keeps all rows.

    Unmatched rows are dropped at the scans, even if ``df`` is an aggregate. The join itself drops them if Spark can
    broadcast ``lookup_df``; otherwise a Bloom filter drops nearly all of them.
    """
    if lookup_df is None:
        return df
    return df.filter(build_membership_prefilter(df, lookup_df, key)).join(
        lookup_df.select(key), key, "left_semi"
    )


def join_details(
    df: DataFrame,
    details: DataFrame,
    keys: Sequence[str] = ("empi",),
    how: str = "left",
) -> DataFrame:
    """Join the event rows in ``df`` to ``details``, which has few rows per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Passing the keys through ``add_pushdown_barrier`` ensures both, because
    Spark assumes nothing about how generated columns are partitioned.
    """
    columns = list(
        dict.fromkeys(
            [
                *df.columns,
                *(() if how in ("left_semi", "left_anti") else details.columns),
            ]
        )
    )
    joined = add_pushdown_barrier(df, *keys).join(
        add_pushdown_barrier(details, *keys), list(keys), how
    )
    return add_pushdown_barrier(joined, *keys).select(*columns)


def cohort_left_join(
    cohort: DataFrame, events: DataFrame, keys: Sequence[str] = ("empi",)
) -> DataFrame:
    """Left join a cohort to its events. A cohort row without events appears once, with nulls."""
    return skew_join([cohort, events], keys, "left")


def outer_join_subjects(
    frames: Sequence[DataFrame],
    large_key_rows: int = SKEW_THRESHOLD_ROWS,
    unique: Collection[DataFrame] = (),
) -> DataFrame:
    """Full outer join on ``empi``. Duplicate ids fan out, and an input that lacks an id contributes nulls.

    Unless a subject is skewed, each input is shuffled once, or not at all if they share the same bucketing by subject.
    """
    return skew_join(frames, ["empi"], "full", large_key_rows, unique)


def outer_join_panels(panels: Sequence[DataFrame]) -> DataFrame:
    """Full outer join of panels, each with at most one row per subject and period."""
    return reduce(
        lambda acc, panel: acc.join(panel, ["empi", "period"], "full"), panels
    )


def skew_join(
    frames: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    large_key_rows: int = SKEW_THRESHOLD_ROWS,
    unique: Collection[DataFrame] = (),
) -> DataFrame:
    """Run an inner, left or full join, salting any key that produces more than ``large_key_rows`` rows.

    A skewed key is salted in the input where it has the most rows, and its rows in the other inputs are replicated
    to each salt bucket. Rows are repartitioned by explicit partition id, which AQE leaves unchanged. Detecting skew
    takes one extra scan of the key columns and supports any number of skewed keys. Inputs listed in ``unique`` have
    at most one row per key, so they cannot cause skew and are computed only once.
    """
    frames_to_count = [df.limit(0) if df in unique else df for df in frames]
    skewed = materialize(
        _find_skewed_keys(frames_to_count, keys, large_key_rows), "large-keys"
    )
    if skewed.isEmpty():
        if how == "full" and len(frames) > 2:
            return _outer_join_by_grouping(frames, keys)
        return reduce(lambda acc, df: acc.join(df, list(keys), how), frames)

    n_tasks = _get_shuffle_partitions(skewed)
    salted = [
        _salt_rows(df.join(skewed, list(keys), "left"), index, keys, n_tasks)
        for index, df in enumerate(frames)
    ]
    joined = reduce(
        lambda left, right: left.repartitionById(n_tasks, "_task").join(
            right.repartitionById(n_tasks, "_task"), [*keys, "_task"], how
        ),
        salted,
    )
    # A bucket with no salted rows for a key holds only replicas, which must not be emitted as unmatched rows.
    original_flags = [f"_original_{index}" for index in range(len(frames))]
    return joined.filter(any_of(map(col, original_flags))).drop(
        "_task", *original_flags
    )


def _outer_join_by_grouping(
    frames: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join unskewed inputs in one aggregation. Chained joins would reshuffle each intermediate result."""
    sides = [f"_side_{index}" for index in range(len(frames))]
    tagged = [add_constant_columns(df, _frame=index) for index, df in enumerate(frames)]
    unioned = stack(
        df.select(*keys, "_frame", struct(*df.drop(*keys).columns).alias(side))
        for df, side in zip(tagged, sides)
    )
    # Preserve join semantics: null keys never match.
    null_key_group = when(any_of(col(key).isNull() for key in keys), col("_frame"))
    merged = unioned.groupBy(*keys, null_key_group).agg(
        *(collect_list(side).alias(side) for side in sides)
    )
    for side in sides:
        merged = merged.withColumn(side, explode_outer(side))
    return merged.select(*keys, *(f"{side}.*" for side in sides)).drop("_frame")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_keys(
    frames: Sequence[DataFrame], keys: Sequence[str], large_key_rows: int
) -> DataFrame:
    """Return each skewed key with the index of the input to salt (``_dealt``) and its bucket count (``_slices``)."""
    keys_df = stack(
        df.select(*keys, lit(index).alias("_frame")) for index, df in enumerate(frames)
    )
    counts = [count_if(col("_frame") == index) for index in range(len(frames))]
    key_sizes = keys_df.groupBy(*keys).agg(
        (
            math.prod(greatest(count, lit(1.0)) for count in counts) / large_key_rows
        ).alias("_size"),
        (array_position(array(*counts), array_max(array(*counts))) - 1).alias("_dealt"),
    )
    n_buckets = ceil(
        least(_MIN_SALT_BUCKETS * col("_size"), lit(_get_shuffle_partitions(keys_df)))
    )
    return key_sizes.filter(col("_size") > 1).select(
        *keys, "_dealt", n_buckets.alias("_slices")
    )


def _salt_rows(
    df: DataFrame, index: int, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Assign each row of input ``index`` a ``_task``, or replicate it per bucket if another input salts its key.

    Salts are assigned round-robin, which also distributes duplicate rows. Rows are first sorted by content, as
    Spark does before its own round-robin shuffle, so that the assignment is deterministic across task retries.
    """
    columns = [column for column in df.columns if column not in ("_dealt", "_slices")]
    is_original = coalesce("_dealt", lit(index)) == index
    sorted_df = df.sortWithinPartitions(
        when(col("_dealt") == index, xxhash64(to_json(struct(*columns))))
    )
    numbered = sorted_df.withColumn(
        "_turn", monotonically_increasing_id() + spark_partition_id()
    )
    row_salt = array(zeroifnull(col("_turn") % col("_slices")))
    salts = when(is_original, row_salt).otherwise(sequence(lit(0), col("_slices") - 1))
    salted = numbered.select(
        *columns, is_original.alias(f"_original_{index}"), explode(salts).alias("_task")
    )
    return salted.withColumn(
        "_task",
        ((pmod(xxhash64(*keys), lit(n_tasks)) + col("_task")) % n_tasks).cast("int"),
    )

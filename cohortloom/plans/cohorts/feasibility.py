"""Estimate study size quickly from sketches: small, mergeable summaries of sets of subjects."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from cohortloom.functions.logic import any_of
from cohortloom.functions.times import get_period
from cohortloom.layouts import get_layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack, union_tables

# 2**14 buckets give a standard error below 1%, using at most 16 kB (HyperLogLog) or 256 kB (theta) per sketch.
SKETCH_BITS = 14


def item_sketches(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact ``n_rows`` and a HyperLogLog sketch of ``subjects`` per table, item and period.

    Persist the result so that ``count_subjects`` can query any selection without rescanning the extracts.
    """

    def get_items(table: str, df: DataFrame) -> DataFrame:
        layout = get_layout(table)
        return df.select(
            "empi",
            col(layout.item_column).alias("item"),
            get_period(layout.time()).alias("period"),
        )

    rows = union_tables(
        {name: get_items(name, df) for name, df in extracts.items()}
    ).filter(col("item").isNotNull())
    return rows.groupBy("source_table", "item", "period").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("empi"), SKETCH_BITS).alias("subjects"),
    )


def estimate_item_counts(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated subject counts per item and period, plus item totals with a null period."""
    item_keys = ["source_table", "item"]
    return sketches.groupingSets(
        [[*item_keys, "period"], item_keys], *item_keys, "period"
    ).agg(*_sketch_count_aggregates())


def count_subjects(
    sketches: DataFrame,
    items: Mapping[str, Collection[str]],
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Return the total rows and estimated subjects matching any of ``items`` (keyed by table) in ``periods``."""
    filtered = sketches.filter(
        any_of(
            (col("source_table") == table) & col("item").isin(list(names))
            for table, names in items.items()
        )
    )
    if periods is not None:
        filtered = filtered.filter(col("period").isin(list(periods)))
    return filtered.agg(*_sketch_count_aggregates())


def estimate_concept_overlap(
    extracts: Mapping[str, DataFrame], concepts: Concepts
) -> DataFrame:
    """Estimate the number of subjects in the union and intersection of each pair of non-empty concepts.

    Subjects are reduced to one theta sketch per concept in a single pass. Only those sketches are then
    combined, so the cost per pair does not grow with the data.
    """
    matches = stack(
        concepts.label(df, table).select("concept", "empi")
        for table, df in extracts.items()
    )
    sketches = matches.groupBy("concept").agg(
        theta_sketch_agg(xxhash64("empi"), SKETCH_BITS).alias("subjects")
    )
    pair_sketches = sketches.withColumn(
        "other", explode(lit(concepts.names()).cast("array<string>"))
    )
    pair_keys = (
        least("concept", "other").alias("concept_a"),
        greatest("concept", "other").alias("concept_b"),
    )
    n_union = theta_sketch_estimate(theta_union_agg("subjects", SKETCH_BITS))
    n_overlap = theta_sketch_estimate(theta_intersection_agg("subjects"))
    estimates = pair_sketches.groupBy(*pair_keys).agg(
        n_union.alias("approx_either"),
        least(n_overlap, n_union).alias("approx_both"),
        count("*").alias("halves"),
    )
    return estimates.filter(col("halves") == 2).drop("halves")


def _sketch_count_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("subjects")).alias("approx_subjects"),
    ]

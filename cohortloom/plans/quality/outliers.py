"""Compute plausible ranges by iterative sigma clipping, since an extreme outlier inflates the SD and masks others.

The extracts are scanned once and aggregated to counts per distinct value, which every iteration reuses. The
retained values always form an interval, so only two bounds per concept are carried between iterations.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cohortloom.errors import InputError
from cohortloom.functions.logic import case_when
from cohortloom.operators.filters import drop_missing
from cohortloom.operators.frames import create_small_table
from cohortloom.workspace import materialize

# Moments lose precision if the values span only a small fraction of the interval used to scale them.
_MIN_FILL_RATIO = 1 / 16


class _Interval(NamedTuple):
    low: float
    high: float

    @property
    def centre(self) -> float:
        return self.low / 2 + self.high / 2

    @property
    def radius(self) -> float:
        return self.high / 2 - self.low / 2


def compute_plausible_ranges(results: DataFrame, max_stddevs: float = 5.0) -> DataFrame:
    """Summarize ``measurements`` per concept after trimming until all are within ``max_stddevs`` SDs of the mean."""
    if max_stddevs < 1:
        raise InputError("a limit below one deviation could remove every value")
    counts = materialize(
        drop_missing(results, "value").groupBy("concept", "value").count(),
        "value-counts",
    )
    initial_stats = (
        counts.groupBy("concept")
        .agg(F.sum("count").alias("n"), F.min("value"), F.max("value"))
        .collect()
    )
    pending = {row.concept: _Interval(*row[2:]) for row in initial_stats}
    trim_rounds, converged = Counter(), {}

    while pending:
        for stats in _compute_moments(counts, pending).collect():
            scaling_interval = pending.pop(stats.concept)
            observed = _Interval(stats.least, stats.greatest)
            if observed.radius < scaling_interval.radius * _MIN_FILL_RATIO:
                pending[stats.concept] = observed
            elif (
                observed.radius == 0
                or (trimmed := _trim_interval(stats, scaling_interval, max_stddevs))
                == observed
            ):
                converged[stats.concept] = stats
            else:
                pending[stats.concept] = trimmed
                trim_rounds[stats.concept] += 1

    initial_counts = {row.concept: row.n for row in initial_stats}
    rows = [
        (
            concept,
            initial_counts[concept],
            stats.n,
            trim_rounds[concept],
            stats.least,
            stats.greatest,
            stats.mean,
        )
        for concept, stats in converged.items()
    ]
    stat_types = dict.fromkeys(["kept_min", "kept_max", "kept_mean"], "double")
    return create_small_table(
        results.sparkSession,
        rows,
        concept="string",
        n_values="long",
        n_kept="long",
        n_rounds="int",
        **stat_types,
    )


def _compute_moments(
    counts: DataFrame, intervals: Mapping[str, _Interval]
) -> DataFrame:
    """Compute statistics for the values in each concept's interval, scaling to [-1, 1] so squares cannot overflow."""

    def to_struct(interval: _Interval) -> Column:
        return struct(
            *(
                lit(getattr(interval, name)).alias(name)
                for name in ("low", "high", "centre", "radius")
            )
        )

    concept_bounds = case_when(
        (col("concept") == name, to_struct(interval))
        for name, interval in intervals.items()
    )
    return (
        counts.withColumn("bounds", concept_bounds)
        .select("concept", "value", "count", "bounds.*")
        .filter("value BETWEEN low AND high")
        .withColumn("scaled", expr("zeroifnull(try_divide(value - centre, radius))"))
        .groupBy("concept", "centre", "radius")
        .agg(
            expr("sum(count) AS n"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
            expr("centre + radius * (sum(count * scaled) / sum(count)) AS mean"),
            expr(
                "sum(count * scaled * scaled) - pow(sum(count * scaled), 2) / sum(count) AS scatter"
            ),
        )
    )


def _trim_interval(
    stats: Row, scaling_interval: _Interval, max_stddevs: float
) -> _Interval:
    margin = (
        max_stddevs * scaling_interval.radius * math.sqrt(stats.scatter / (stats.n - 1))
    )
    return _Interval(
        max(stats.least, stats.mean - margin), min(stats.greatest, stats.mean + margin)
    )

"""Cluster BMI trajectories with k-means on each subject's first and last period means.

Spark ML's k-means uses a random initialization that depends on partitioning, but published clusters must be
reproducible. This implementation initializes from a fixed-size histogram of the points and uses decimal sums in
Lloyd's iterations over all subjects, so the result is independent of row order and Spark cluster size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    max_by,
    min_by,
    struct,
)

from cohortloom.workspace import materialize

Point = tuple[float, float]

# At this width, the plausible BMI range covers at most 181 x 181 bins.
_HISTOGRAM_BIN_WIDTH = 0.5
# Iteration stops once every centroid is within this distance of its cluster mean.
_TOLERANCE = 0.02
_MAX_INIT_ITERATIONS = 200


def cluster_trajectories(periods_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster subjects with 2+ periods in ``aggregate_bmi_by_period``, numbering clusters by ascending first BMI."""
    endpoints_df = periods_df.groupBy("empi").agg(
        min_by("bmi", "period").alias("first_bmi"),
        max_by("bmi", "period").alias("last_bmi"),
        count("*").alias("n"),
    )
    points_df = materialize(endpoints_df.filter(col("n") >= 2).drop("n"), "bmi-courses")

    centroids = _init_centroids(points_df, n_clusters)
    while centroids:
        farthest_agg = F.max(struct("distance", "first_bmi", "last_bmi")).alias(
            "farthest"
        )
        clusters = (
            _assign_clusters(points_df, centroids)
            .groupBy("cluster_no")
            .agg(*_exact_means(), farthest_agg)
            .collect()
        )
        means = [(cluster.x, cluster.y) for cluster in clusters]
        max_shift = max(
            np.hypot(*np.subtract(mean, centroids[cluster.cluster_no - 1]))
            for cluster, mean in zip(clusters, means)
        )
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(clusters) < n_clusters and max_distance > 1e-18:
            centroids = sorted(
                [
                    *(centroids[cluster.cluster_no - 1] for cluster in clusters),
                    tuple(farthest_point),
                ]
            )
        elif max_shift > _TOLERANCE or len(clusters) < len(centroids):
            centroids = sorted(means)
        else:
            break
    return _assign_clusters(points_df, centroids or [(0.0, 0.0)]).drop("distance")


def _exact_means() -> list[Column]:
    axes = {"x": "first_bmi", "y": "last_bmi"}
    return [
        avg(col(column).cast("decimal(15,12)")).cast("double").alias(name)
        for name, column in axes.items()
    ]


def _assign_clusters(points_df: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the squared ``distance``, cluster number and coordinates of the nearest centroid."""
    candidates = [
        struct(
            ((col("first_bmi") - x) ** 2 + (col("last_bmi") - y) ** 2).alias(
                "distance"
            ),
            lit(cluster_no).alias("cluster_no"),
            lit(x).alias("centre_first"),
            lit(y).alias("centre_last"),
        )
        for cluster_no, (x, y) in enumerate(centroids, start=1)
    ]
    return points_df.withColumn("nearest", array_min(array(*candidates))).select(
        *points_df.columns, "nearest.*"
    )


def _init_centroids(points_df: DataFrame, n_clusters: int) -> list[Point]:
    """Initialize centroids with weighted k-means on the histogram bins, starting from BMI quantile groups."""
    bin_cols = [
        floor(col(column) / _HISTOGRAM_BIN_WIDTH)
        for column in ("first_bmi", "last_bmi")
    ]
    bins = (
        points_df.groupBy(*bin_cols)
        .agg(*_exact_means(), count("*").alias("n"))
        .select("x", "y", "n")
        .collect()
    )
    if not bins:
        return []
    histogram = np.array(sorted(bins, key=lambda row: (row.x + row.y, row.x)))
    coords = histogram[:, :2]
    weights = histogram[:, 2]
    labels = ((weights.cumsum() - weights / 2) / weights.sum() * n_clusters).astype(int)
    for _ in range(_MAX_INIT_ITERATIONS):
        cluster_masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [
                np.average(coords[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        previous_labels, labels = labels, np.square(coords[:, None] - centroids).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return sorted(map(tuple, centroids.tolist()))

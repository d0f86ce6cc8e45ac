"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the edge list never grows.
Neighbourhoods are aggregated with ``min`` and joined back, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cohortloom.operators.joins import join_details
from cohortloom.workspace import IterationCheckpoints


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    src, dst = (col(column) for column in edge_list.columns)
    checkpoints = IterationCheckpoints("components")
    edges = checkpoints.advance(
        edge_list.filter(src != dst).select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoints.advance(
            _small_star(checkpoints.advance(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_details(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_details(edges, _get_min_neighbours(edges, "high"), ["high"])
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()

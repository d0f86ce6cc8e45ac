"""Connected components of similar texts, built from signatures without comparing all pairs within a component.

Only the components are needed, so pairs that are already connected skip verification. Texts are first compared with
the most representative texts (leaders) in their signature buckets, which merges a large component in linear time.
This repeats while it reduces the candidate count enough. Then all pairs that share a signature, pass the size and
positional filters and are still in different components are compared. If there are many, a skew join balances them
across tasks and a parity bitmap filter prunes most of them before verification. No edge that would change a
component is missed, and no bucket is capped.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    shiftright,
    size,
    struct,
    when,
)

from cohortloom.llm.tasks import stored
from cohortloom.operators.components import connected_components
from cohortloom.operators.frames import add_pushdown_barrier
from cohortloom.operators.joins import join_details, skew_join

# Number of 64-bit words in a set's ``parities`` bitmap. Each shared token flips the bit selected by its hash.
PARITY_LANES = 4

_MAX_PAIRS_PER_POSTING = 2
_LARGE_CELL_PAIRS = 1000
_CELL = ("key", "size", "spent")
_OTHER_CELL = ("key", "other_size", "other_spent")

# Reserved ids for the scopes (``contest``) in which a signature's leaders are chosen. Size ranges use ids from 0.
_ALL, _STRAYS = -1, -2


def find_similarity_components(index: DataFrame, percent: int) -> DataFrame:
    """Assign a ``component`` to each ``node`` with ``signatures``, using its set's ``size`` and ``shared`` tokens."""
    sets = index.filter(size("shared") > 0).select("node", "size", "shared")
    postings = index.select(
        "node", "size", size("shared").alias("n_shared"), inline("signatures")
    )
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    postings = stored(
        join_details(postings, shared_keys, ["key"], "left_semi"), "postings"
    )

    def merge_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
        roots = connected_components(_verify(pairs, sets, percent)).withColumnRenamed(
            "node", "component"
        )
        with_roots = join_details(nodes, roots, ["component"])
        return stored(
            with_roots.select("node", coalesce("root", "component").alias("component")),
            "nodes",
        )

    singleton_cols = {"component": col("node"), "stray": lit(True)}
    nodes, mixed = sets.withColumns(singleton_cols), postings.withColumns(
        singleton_cols
    )
    pair_budget = _MAX_PAIRS_PER_POSTING * postings.count()
    prev_n_pairs = math.inf
    for iteration in itertools.count():
        nodes = merge_components(nodes, _pair_with_leaders(mixed, percent, iteration))
        mixed = _cross_group_postings(postings, nodes)
        cells = stored(_compatible_cells(mixed, percent), "cells")
        n_pairs = (
            cells.agg(F.sum(col("count").cast("double") * col("other_count"))).first()[
                0
            ]
            or 0
        )
        if n_pairs <= pair_budget or n_pairs > prev_n_pairs / 2:
            break
        prev_n_pairs = n_pairs
    if n_pairs > pair_budget:
        pairs = _dealt_pairs(
            stored(mixed.join(index.select("node", "parities"), "node"), "mixed"), cells
        )
        return merge_components(
            nodes, _deduplicate_pairs(pairs.filter(_passes_parity_filter(percent)))
        )
    return (
        merge_components(
            nodes,
            _deduplicate_pairs(
                join_details(*_build_join_sides(mixed, cells), _OTHER_CELL, "inner")
            ),
        )
        if n_pairs
        else nodes
    )


def _pair_with_leaders(mixed: DataFrame, percent: int, iteration: int) -> DataFrame:
    """For each signature, pair each component's most representative text with a few leaders.

    A representative text has many shared and few unique tokens. The best is chosen as leader for the whole bucket
    and for each of many overlapping size ranges. After the first iteration, a pseudorandom leader is also chosen
    among the ``stray`` texts, which are those outside the signature's largest component.
    """
    log_size = log("size") / math.log(101 / percent) * 2
    stray_scope = when(col("stray") & lit(iteration > 0), _STRAYS)
    scopes = array_compact(
        array(
            lit(_ALL), stray_scope, floor(log_size) * 2, floor(log_size + 0.5) * 2 + 1
        )
    )
    random_rank = when(col("contest") == _STRAYS, F.hash("node", lit(iteration)))
    rank = coalesce(random_rank, col("size") - 2 * col("n_shared")).alias("oddity")

    scope_keys = ["key", "contest"]
    best_candidate = F.min("entry").alias("entry")
    candidate = struct(rank, "node", "component", "size", "spent").alias("entry")
    candidates = mixed.withColumn("contest", explode(scopes)).select(
        *scope_keys, candidate
    )
    if iteration:
        candidates = candidates.groupBy(*scope_keys, "entry.component").agg(
            best_candidate
        )
    leaders = (
        candidates.groupBy(*scope_keys)
        .agg(best_candidate)
        .select(*scope_keys, "entry.*")
    )
    pairs = join_details(
        candidates.select(*scope_keys, "entry.*"),
        _add_other_prefix(leaders, scope_keys),
        scope_keys,
    )
    return _deduplicate_pairs(pairs.filter(_passes_positional_filter(percent)))


def _cross_group_postings(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return postings whose signature spans several components, flagging those outside the largest as ``stray``."""
    members = join_details(nodes, nodes.groupBy("component").count(), ["component"])
    postings = stored(postings.join(members, "node"), "postings")
    sort_key = struct("count", "component")
    buckets = postings.groupBy("key").agg(
        F.min(sort_key).alias("smallest"), F.max(sort_key).alias("largest")
    )
    mixed = join_details(
        postings, buckets.filter("smallest != largest"), ["key"], "inner"
    )
    is_outside_largest = (sort_key != col("largest")).alias("stray")
    return stored(
        mixed.select(*_CELL, "n_shared", "node", "component", is_outside_largest),
        "mixed",
    )


def _compatible_cells(mixed: DataFrame, percent: int) -> DataFrame:
    """Return pairs of (signature, size, position) cells in which a ``stray`` text could match another, with counts.

    Every cross-component pair includes a ``stray`` text. The number of cells does not grow with bucket size.
    """
    stray_cells, all_cells = (
        df.groupBy(*_CELL).count() for df in (mixed.filter("stray"), mixed)
    )
    return stray_cells.join(_add_other_prefix(all_cells), "key").filter(
        _passes_positional_filter(percent)
    )


def _build_join_sides(mixed: DataFrame, cells: DataFrame) -> list[DataFrame]:
    """Return all postings, and the ``stray`` postings replicated once per compatible ``_OTHER_CELL``."""
    return [
        _add_other_prefix(mixed),
        join_details(mixed.filter("stray"), cells, _CELL, "inner"),
    ]


def _dealt_pairs(mixed: DataFrame, cells: DataFrame) -> DataFrame:
    return skew_join(
        _build_join_sides(mixed, cells), _OTHER_CELL, "inner", _LARGE_CELL_PAIRS
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct cross-component pairs, treating (a, b) and (b, a) as the same pair."""
    left = struct("node", "component")
    right = struct(
        col("other_node").alias("node"), col("other_component").alias("component")
    )
    endpoints = least(left, right).alias("low"), greatest(left, right).alias("high")
    ordered = (
        pairs.filter("component != other_component")
        .select(*endpoints)
        .select("low.*", "high.*")
    )
    return ordered.toDF("node", "component", "other_node", "other_component").distinct()


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the two components of each candidate pair whose full sets meet the Jaccard threshold."""
    with_sets = join_details(
        join_details(pairs, sets, ["node"]), _add_other_prefix(sets), ["other_node"]
    )
    with_overlap = with_sets.withColumn(
        "overlap", size(array_intersect("shared", "other_shared"))
    )
    edges = add_pushdown_barrier(with_overlap, "overlap").filter(
        _meets_jaccard_threshold(col("overlap"), percent)
    )
    return stored(edges.select("component", "other_component"), "links")


def _passes_positional_filter(percent: int) -> Column:
    """Check whether two sets can meet the threshold, assuming this is their first shared signature."""
    return _meets_jaccard_threshold(
        expr("least(size - spent, other_size - other_spent)"), percent
    )


def _passes_parity_filter(percent: int) -> Column:
    """Check whether two sets can meet the threshold: each differing parity bit implies a token in only one set."""
    diff_bits = (
        col("parities")[lane].bitwiseXOR(col("other_parities")[lane])
        for lane in range(PARITY_LANES)
    )
    twice_max_overlap = (
        col("n_shared").cast("long")
        + col("other_n_shared")
        - sum(map(bit_count, diff_bits))
    )
    return _meets_jaccard_threshold(shiftright(twice_max_overlap, 1), percent)


def _meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    union_size = col("size").cast("long") + col("other_size") - overlap
    return 100 * overlap.cast("long") >= percent * union_size


def _add_other_prefix(df: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))

"""Per-step removal counts for every possible filter order, and each filter's Shapley value.

The rows a step removes depend only on the *set* of preceding filters. Each order is therefore a path through the
subset lattice, and documents are counted once per edge rather than once per order. A forward pass counts the paths
into each subset and a backward pass counts the paths out of it. Their product is the number of orders through an
edge, which weights its removals in the filter's Shapley value. Per-step counts are read from the same edges.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from cohortloom.errors import InputError
from cohortloom.functions.aggregates import sum_where
from cohortloom.functions.logic import holds
from cohortloom.operators.frames import create_small_table

# Bounds the size of the two broadcast tables: seven filters give 5,040 orders, or 35,280 steps per part.
MAX_FILTERS = 7
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails")


class FilterEdge(NamedTuple):
    """One filter step, as two bitmasks: the filters already ``applied`` and the filter being ``added``."""

    applied: int
    added: int


class FilterLattice:
    """Lattice of filter subsets, with edges constrained by the (earlier, later) name pairs in ``precedence``."""

    def __init__(
        self, names: Sequence[str], precedence: Iterable[tuple[str, str]] = ()
    ):
        if not 1 <= len(names) <= MAX_FILTERS:
            raise InputError(f"an audit takes from 1 to {MAX_FILTERS} filters")
        self.bits = {name: 1 << i for i, name in enumerate(names)}
        self._needs = dict.fromkeys(self.bits.values(), 0)
        self._all = (1 << len(names)) - 1
        for earlier, later in precedence:
            if not {earlier, later} <= self.bits.keys():
                raise InputError(f"{earlier} before {later} names an unknown filter")
            self._needs[self.bits[later]] |= self.bits[earlier]

        allowed_edges = [
            edge for applied in range(self._all) for edge in self._edges_from(applied)
        ]
        self.reaching, self.leaving = [1] + [0] * self._all, [0] * self._all + [1]
        for applied, added in allowed_edges:
            self.reaching[applied | added] += self.reaching[applied]
        for applied, added in reversed(allowed_edges):
            self.leaving[applied] += self.leaving[applied | added]
        if not self.leaving[0]:
            raise InputError("no order of the filters meets the precedence")
        self.edges = [edge for edge in allowed_edges if self.orders_through(edge)]

    def orders_through(self, edge: FilterEdge) -> int:
        return self.reaching[edge.applied] * self.leaving[edge.applied | edge.added]

    def paths(self, applied: int = 0) -> Iterator[tuple[FilterEdge, ...]]:
        """Yield every valid order of the remaining filters as a tuple of edges."""
        if applied == self._all:
            yield ()
        for edge in self._edges_from(applied):
            yield from ((edge, *rest) for rest in self.paths(applied | edge.added))

    def _edges_from(self, applied: int) -> list[FilterEdge]:
        return [
            FilterEdge(applied, bit)
            for bit, deps in self._needs.items()
            if not applied & bit | deps & ~applied
        ]


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    precedence: Iterable[tuple[str, str]] = (),
    separator: str = "",
) -> DataFrame:
    """Return row counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``failures`` maps each filter name to its failure condition. ``filter_order`` is those names joined with
    ``separator``; orders that violate ``precedence`` are excluded. The count columns are:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only that filter;
    - one column per name and condition in ``losses``: rows removed by the step that meet the condition;
    - ``shapley``: the filter's ``removed`` summed over all orders. Divide by the order count for the Shapley value.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are all counted. Input
    columns are used only through the given expressions, so their names cannot conflict. Empty input returns no rows.
    The input is scanned once and pre-aggregated in each task by set of failed filters, so a part can be any size.
    """
    lattice, losses = FilterLattice(list(failures), precedence), losses or {}
    failed_mask = sum(
        when(condition, lattice.bits[name]).otherwise(0)
        for name, condition in failures.items()
    )
    part = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    loss_cols = [f"loss_{i}" for i in range(len(losses))]
    flags = docs.select(part, failed_mask, *map(holds, losses.values())).toDF(
        "part", "failed", *loss_cols
    )
    counts = flags.groupBy("part", "failed").agg(
        count("*").alias("n"), *(count_if(c).alias(c) for c in loss_cols)
    )

    names_by_bit = {bit: name for name, bit in lattice.bits.items()}
    steps = [
        (
            separator.join(names_by_bit[path_edge.added] for path_edge in path),
            step,
            *edge,
        )
        for path in lattice.paths()
        for step, edge in enumerate(path, 1)
    ]
    steps = create_small_table(
        docs.sparkSession,
        steps,
        filter_order="string",
        step="int",
        applied="int",
        added="int",
    )
    step_counts = _edge_counts(counts, lattice, loss_cols).join(
        broadcast(steps), list(FilterEdge._fields)
    )
    loss_counts = (
        col(loss_col).alias(name) for loss_col, name in zip(loss_cols, losses)
    )
    return step_counts.select(
        "part", "filter_order", "step", *STEP_COUNTS, *loss_counts, "shapley"
    )


def _edge_counts(
    mask_counts: DataFrame, lattice: FilterLattice, loss_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the row counts ``n`` for each ``failed`` bitmask into counts per part and lattice edge."""
    edge_rows = [
        (edge_id, *edge, lattice.orders_through(edge))
        for edge_id, edge in enumerate(lattice.edges)
    ]
    edges = create_small_table(
        mask_counts.sparkSession,
        edge_rows,
        edge="int",
        applied="int",
        added="int",
        orders="long",
    )
    edge_ids = explode(sequence(lit(0), lit(len(edge_rows) - 1)))
    with_edges = mask_counts.withColumn("edge", edge_ids).join(broadcast(edges), "edge")

    fails_prior, fails = (
        col("failed").bitwiseAND(col(mask_col)) != 0 for mask_col in FilterEdge._fields
    )
    conditions = (
        ~fails_prior & ~fails,
        ~fails_prior & fails,
        fails_prior & fails,
        col("failed") == col("added"),
    )
    counts = with_edges.groupBy("part", *FilterEdge._fields, "orders").agg(
        *(
            sum_where(condition, "n").alias(name)
            for condition, name in zip(conditions, STEP_COUNTS)
        ),
        *(
            sum_where(~fails_prior & fails, loss_col).alias(loss_col)
            for loss_col in loss_cols
        ),
    )
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "added")
    )
    return counts.withColumn("shapley", shapley)

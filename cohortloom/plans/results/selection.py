"""Filter an extract by concept and date range."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cohortloom.errors import InputError, require_columns
from cohortloom.functions.logic import all_of, holds
from cohortloom.functions.text import contains_pattern
from cohortloom.layouts import Layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import within_bounds
from cohortloom.operators.frames import add_pushdown_barrier, add_constant_columns
from cohortloom.operators.summaries import count_rows_and_subjects
from cohortloom.outcome import JobResult
from cohortloom.sources.sinks import write_table
from cohortloom.workspace import materialize


def select_concept_rows(
    df: DataFrame, layout: Layout, concepts: Concepts, concept: str, **options
) -> DataFrame:
    """Return the concept's rows within the date range, with the time column parsed and a ``<concept>`` flag set to 1.

    The options are ``logic``, the ``start`` and ``end`` dates, the ``columns`` to keep, and ``excluding``, a
    regular expression that filters out similarly named items.
    """
    return _unpack_selected_rows(
        _match_concept_rows(df, layout, concepts, concept, **options), concept
    )


def select_concept_rows_with_counts(
    df: DataFrame, layout: Layout, concepts: Concepts, concept: str, **options
) -> JobResult:
    """Return the output of ``select_concept_rows`` and the match counts before filtering, scanning ``df`` once."""
    matches = materialize(
        _match_concept_rows(df, layout, concepts, concept, **options), "matches"
    )
    n_rows, n_subjects = count_rows_and_subjects(matches).first()
    return JobResult(
        _unpack_selected_rows(matches, concept),
        {"matched_rows": n_rows, "matched_subjects": n_subjects},
    )


def write_concept_table(
    df: DataFrame,
    layout: Layout,
    concepts: Concepts,
    concept: str,
    table_name: str,
    path: str | None = None,
    **options,
) -> JobResult:
    """Create or replace a catalog table with the output of ``select_concept_rows_with_counts``."""
    result = select_concept_rows_with_counts(df, layout, concepts, concept, **options)
    return replace(result, table=write_table(result.table, table_name, path))


def match_any_column(
    df: DataFrame, layout: Layout, concepts: Concepts, concept: str
) -> DataFrame:
    """Return rows that match any of the concept's conditions; ``passes_all`` flags those that match all of them."""
    matches = concepts.with_lists(df, layout.table, [concept]).filter(
        concepts.matches(concept, layout.table, "OR")
    )
    return matches.select(
        *layout.columns,
        holds(concepts.matches(concept, layout.table)).alias("passes_all"),
    )


def _match_concept_rows(
    df: DataFrame,
    layout: Layout,
    concepts: Concepts,
    concept: str,
    *,
    logic: str = "AND",
    start: dt.date | None = None,
    end: dt.date | None = None,
    excluding: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``empi`` and a ``selected`` struct for each concept match. The struct is null for filtered-out rows."""
    concepts.require([concept], layout.table)
    if ((start or end) and not layout.time_column) or (
        excluding and not layout.item_column
    ):
        raise InputError(f"{layout.table} has no date or item column to filter on")
    require_columns(
        df,
        ["empi", *filter(None, [layout.time_column]), *(columns or ())],
        layout.table,
    )
    matches = concepts.select(df, layout.table, concept, logic)
    predicates = []
    if excluding:
        predicates.append(~contains_pattern(layout.item_column, excluding))
    if layout.time_column:
        matches = add_pushdown_barrier(
            matches.withColumn(layout.time_column, layout.time()), layout.time_column
        )
        predicates.append(within_bounds(col(layout.time_column), start, end))
    return matches.select(
        "empi",
        when(all_of(predicates), struct(*(columns or matches.columns))).alias(
            "selected"
        ),
    )


def _unpack_selected_rows(matches: DataFrame, concept: str) -> DataFrame:
    return add_constant_columns(
        matches.filter(col("selected").isNotNull()).select("selected.*"), **{concept: 1}
    )

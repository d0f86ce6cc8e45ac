"""Concepts: named sets of term lists used to filter rows of the extracts.

A concept tests one or more columns of a table. A column passes if any of its terms matches, and a row
matches if every tested column passes (or any, with ``OR`` logic). The tests compile to literal
expressions, so matching happens during the scan and exact terms are pushed down to Parquet. Long lists,
such as all codes in a chapter or all brand names in a formulary, stay in DataFrames: exact terms are joined, and
literal patterns are looked up in a ``word_index``. Both approaches select the same rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    when,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.functions.logic import all_of, any_of, holds
from cohortloom.functions.terms import match_exact, match_pattern
from cohortloom.functions.text import WHITESPACE, strip
from cohortloom.operators.frames import add_pushdown_barrier, select_required
from cohortloom.operators.joins import join_details
from cohortloom.operators.word_index import find_terms, index_terms, is_literal
from cohortloom.workspace import materialize

TERM_COLUMNS = ("concept", "source_table", "tested_column", "match_method", "term")
METHODS = ("exact", "pattern")
LOGICAL_OPERATORS = {"AND": all_of, "OR": any_of}

# Longer lists of exact terms or literal patterns are joined, since inlining them slows down planning and matching.
MAX_INLINE_TERMS = 500

_TERM_LIST_KEYS = TERM_COLUMNS[:-1]
_FIELD_KEYS = ("source_table", "tested_column")


@dataclass
class ColumnTest:
    """The terms that one column is tested against.

    Long lists are not stored inline: ``joined`` names the concepts whose exact terms are matched by a join, and
    ``indexed`` names those whose literal patterns are looked up in the word index.
    """

    exact: set[str] = field(default_factory=set)
    patterns: set[str] = field(default_factory=set)
    joined: set[str] = field(default_factory=set)
    indexed: set[str] = field(default_factory=set)

    def absorb(self, other: "ColumnTest") -> None:
        self.exact |= other.exact
        self.patterns |= other.patterns
        self.joined |= other.joined
        self.indexed |= other.indexed

    def passes(self, column: str) -> Column:
        predicates = [match_exact(column, self.exact)] if self.exact else []
        predicates += [
            array_contains(_matched_lists_column(column), concept)
            for concept in sorted(self.joined)
        ]
        predicates += [
            array_contains(_matched_concepts_column(column), concept)
            for concept in sorted(self.indexed)
        ]
        predicates += [match_pattern(column, self.patterns)] if self.patterns else []
        return any_of(predicates)


class Concepts:
    """The concepts of a study, built from ``(concept, table, column, method, term)`` rows.

    Terms are stripped and blank ones ignored, so a list with only blank terms matches nothing.
    """

    def __init__(self, term_rows: Iterable[Sequence[str]]):
        self._tests: dict[tuple[str, str], dict[str, ColumnTest]] = {}
        self._long_lists: DataFrame | None = None
        self._index: DataFrame | None = None
        for concept, table, column, method, term in term_rows:
            if method not in METHODS:
                raise InputError(
                    f"concept {concept} has unknown method {method!r}; use exact or pattern"
                )
            test = self._test(concept, table, column)
            if term := term.strip(WHITESPACE):
                (test.exact if method == "exact" else test.patterns).add(term)

    @classmethod
    def from_table(
        cls, terms: DataFrame, inline_terms: int = MAX_INLINE_TERMS
    ) -> "Concepts":
        """Load a term table of any size, collecting only short lists and non-literal patterns to the driver."""
        terms = select_required(terms, TERM_COLUMNS, "the term table")
        if len(term_rows := terms.take(inline_terms + 1)) <= inline_terms:
            return cls(term_rows)

        terms = terms.withColumn("term", strip("term"))
        is_exact = col("match_method") == "exact"
        can_join = holds(
            is_exact | ((col("match_method") == "pattern") & is_literal("term"))
        )
        list_sizes = terms.filter(can_join).groupBy(*_TERM_LIST_KEYS).count()
        long_lists = materialize(
            list_sizes.filter(col("count") > inline_terms), "long-lists"
        )
        terms = terms.join(long_lists, list(_TERM_LIST_KEYS), "left")
        in_long_list = can_join & col("count").isNotNull()
        concepts = cls(
            terms.filter(~in_long_list).select(*TERM_COLUMNS).distinct().collect()
        )
        for concept, table, column, method, _ in long_lists.collect():
            test = concepts._test(concept, table, column)
            (test.joined if method == "exact" else test.indexed).add(concept)

        by_term = terms.filter(in_long_list & is_exact & (col("term") != "")).groupBy(
            *_FIELD_KEYS, "term"
        )
        concepts._long_lists = materialize(
            by_term.agg(collect_set("concept").alias("concepts")), "listed-terms"
        )
        literal_patterns = terms.filter(in_long_list & ~is_exact).select(
            "concept", *_FIELD_KEYS, "term"
        )
        concepts._index = materialize(
            index_terms(literal_patterns, _FIELD_KEYS), "word-index"
        )
        return concepts

    def names(self, table: str | None = None) -> list[str]:
        """Return the sorted concept names, optionally limited to those defined for ``table``."""
        return sorted(
            {concept for concept, source in self._tests if table in (None, source)}
        )

    def tests(self, concept: str, table: str) -> dict[str, ColumnTest]:
        """Return the concept's tests for ``table``, keyed by column."""
        return self._tests.get((concept, table), {})

    def terms_by_column(self) -> dict[tuple[str, str], ColumnTest]:
        """Merge the terms of all concepts by table and column."""
        merged: dict[tuple[str, str], ColumnTest] = defaultdict(ColumnTest)
        for (_, table), tests in self._tests.items():
            for column, test in tests.items():
                merged[table, column].absorb(test)
        return dict(merged)

    def require(self, concepts: Iterable[str], *tables: str) -> None:
        """Raise ``InputError`` if a concept is defined for none of ``tables``, since its columns would be empty."""
        missing = [
            name
            for name in concepts
            if not any(self.tests(name, table) for table in tables)
        ]
        if missing:
            raise InputError(
                f"missing concept for {' or '.join(tables)}: {', '.join(missing)}"
            )

    def with_lists(
        self, df: DataFrame, table: str, concepts: Iterable[str]
    ) -> DataFrame:
        """Add the helper columns that ``matches`` and ``hits`` need for columns tested against long lists.

        Raises an error if a concept tests a column that is missing from ``df``.
        """
        tests = [
            entry for name in concepts for entry in self.tests(name, table).items()
        ]
        require_columns(df, sorted({column for column, _ in tests}), table)
        enriched = df
        for column in sorted({column for column, test in tests if test.joined}):
            term_lookup = _filter_terms_for_column(
                self._long_lists, table, column
            ).select("term", "concepts")
            enriched = join_details(
                enriched,
                term_lookup.toDF(column, _matched_lists_column(column)),
                [column],
            )
        for column in sorted({column for column, test in tests if test.indexed}):
            indexed_concepts = sorted(
                {
                    name
                    for tested_column, test in tests
                    if tested_column == column
                    for name in test.indexed
                }
            )
            index = _filter_terms_for_column(self._index, table, column).filter(
                col("concept").isin(indexed_concepts)
            )
            enriched = _with_indexed_matches(
                enriched, column, df.select(column).toDF("value"), index
            )
        return enriched

    def indexed_terms_in(self, values: DataFrame) -> DataFrame:
        """Expand each ``(source_table, tested_column, value)`` row to one row per indexed ``term`` in its value."""
        if self._index is None:
            return values.limit(0).withColumn("term", lit(""))
        return find_terms(values, self._index.drop("concept").distinct(), _FIELD_KEYS)

    def matches(self, concept: str, table: str, logic: str = "AND") -> Column:
        """Build the concept's predicate for the output of ``with_lists``. It may be null for non-matching rows."""
        if logic not in LOGICAL_OPERATORS:
            raise InputError(f"unknown logic {logic!r}; use AND or OR")
        tests = self._cheapest_first(concept, table)
        return (
            LOGICAL_OPERATORS[logic](test.passes(column) for column, test in tests)
            if tests
            else lit(False)
        )

    def hits(self, concepts: Iterable[str], table: str) -> Column:
        """Build an array with one element per concept: its name if the row matches, otherwise null."""
        return array(*(when(self.matches(name, table), name) for name in concepts))

    def select(
        self, df: DataFrame, table: str, concept: str, logic: str = "AND"
    ) -> DataFrame:
        """Return the rows that match ``concept``."""
        return self._without_lists(
            self.with_lists(df, table, [concept]).filter(
                self.matches(concept, table, logic)
            )
        )

    def flag(self, df: DataFrame, table: str, concepts: Sequence[str]) -> DataFrame:
        """Return the rows that match any of ``concepts``, with a boolean column named after each concept."""
        flags = {concept: holds(self.matches(concept, table)) for concept in concepts}
        flagged = self._without_lists(
            self._screened(df, table, concepts).withColumns(flags)
        )
        return add_pushdown_barrier(flagged, *concepts).filter(
            any_of(col(concept) for concept in concepts)
        )

    def label(
        self, df: DataFrame, table: str, concepts: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per input row and matching concept, with the name in a ``concept`` column."""
        concept_names = [
            name for name in self.names(table) if concepts is None or name in concepts
        ]
        if not concept_names:
            return df.limit(0).withColumn("concept", lit(None).cast("string"))
        if len(concept_names) == 1:
            return self.select(df, table, concept_names[0]).withColumn(
                "concept", lit(concept_names[0])
            )
        labelled = self._screened(df, table, concept_names).withColumn(
            "concept", explode(self.hits(concept_names, table))
        )
        return self._without_lists(labelled).filter(col("concept").isNotNull())

    def candidates(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows that pass any concept's cheapest test, a superset of the matching rows."""
        return self._without_lists(self._screened(df, table, self.names(table)))

    def unmatched(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows that match no concept."""
        concept_names = self.names(table)
        single_column_concepts = [
            name for name in concept_names if len(self.tests(name, table)) == 1
        ]
        multi_column_predicates = [
            self.matches(name, table)
            for name in concept_names
            if name not in single_column_concepts
        ]
        is_matched = holds(
            any_of(
                [self._pooled(single_column_concepts, table), *multi_column_predicates]
            )
        )
        return self._without_lists(
            self.with_lists(df, table, concept_names).filter(~is_matched)
        )

    def _test(self, concept: str, table: str, column: str) -> ColumnTest:
        return self._tests.setdefault((concept, table), {}).setdefault(
            column, ColumnTest()
        )

    def _without_lists(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._long_lists is None
            else df.drop(
                *map(_matched_lists_column, df.columns),
                *map(_matched_concepts_column, df.columns),
            )
        )

    def _screened(
        self, df: DataFrame, table: str, concepts: Sequence[str]
    ) -> DataFrame:
        return self.with_lists(df, table, concepts).filter(
            self._pooled(concepts, table)
        )

    def _pooled(self, concepts: Iterable[str], table: str) -> Column:
        """Merge each concept's cheapest test by column into a prefilter that every matching row passes.

        Most rows match nothing, and this filters them out with one search instead of one per concept.
        """
        merged: dict[str, ColumnTest] = defaultdict(ColumnTest)
        for concept in concepts:
            for column, test in self._cheapest_first(concept, table)[:1]:
                merged[column].absorb(test)
        return any_of(
            test.passes(column)
            for column, test in sorted(merged.items(), key=_match_cost)
        )

    def _cheapest_first(self, concept: str, table: str) -> list[tuple[str, ColumnTest]]:
        return sorted(self.tests(concept, table).items(), key=_match_cost)


def _matched_lists_column(column: str) -> str:
    return f"_lists_with_{column}"


def _matched_concepts_column(column: str) -> str:
    return f"_names_in_{column}"


def _filter_terms_for_column(terms: DataFrame, table: str, column: str) -> DataFrame:
    return terms.filter(
        (col("source_table") == table) & (col("tested_column") == column)
    )


def _with_indexed_matches(
    df: DataFrame, column: str, values: DataFrame, index: DataFrame
) -> DataFrame:
    """Add an array of the concepts in ``index`` that match ``column``, searching each distinct value once.

    A streaming DataFrame cannot be deduplicated and joined back to itself, so it falls back to inlining the terms.
    """
    if df.isStreaming:
        term_lists = index.groupBy("concept").agg(collect_list("term")).collect()
        match_exprs = (
            when(match_pattern(column, terms), concept) for concept, terms in term_lists
        )
        return df.withColumn(_matched_concepts_column(column), array(*match_exprs))
    concepts_by_value = (
        find_terms(values.distinct(), index)
        .groupBy("value")
        .agg(collect_set("concept"))
    )
    return join_details(
        df,
        materialize(
            concepts_by_value.toDF(column, _matched_concepts_column(column)),
            "named-values",
        ),
        [column],
    )


def _match_cost(entry: tuple[str, ColumnTest]) -> tuple[int, str]:
    column, test = entry
    return len(test.patterns), column

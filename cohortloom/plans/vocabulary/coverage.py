"""Measure how well the term lists cover the extracts."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    posexplode,
    when,
    zeroifnull,
)

from cohortloom.functions.terms import match_pattern
from cohortloom.layouts import get_layout
from cohortloom.operators.concepts import TERM_COLUMNS, ColumnTest, Concepts
from cohortloom.operators.frames import stack, union_tables
from cohortloom.operators.joins import join_details
from cohortloom.operators.ranking import get_top_n_per_group
from cohortloom.operators.summaries import count_rows_and_subjects
from cohortloom.sources.lines import parse_list_entries


def count_concept_matches(
    extracts: Mapping[str, DataFrame], terms: DataFrame
) -> DataFrame:
    """Count matching rows and subjects for each concept and source table in ``terms``, including zero counts."""
    concepts = Concepts.from_table(terms)
    keys = ["concept", "source_table"]
    matches = union_tables(
        {
            table: concepts.label(df, table).select("concept", "empi")
            for table, df in extracts.items()
        }
    )
    return (
        terms.select(*keys)
        .distinct()
        .join(count_rows_and_subjects(matches, *keys), keys, "left")
        .fillna(0)
    )


def count_term_hits(extracts: Mapping[str, DataFrame], terms: DataFrame) -> DataFrame:
    """Count matching rows and distinct values per term. Unused terms show 0; overly broad terms show many values.

    Rows are pre-aggregated by value, so a pattern is evaluated once per distinct value rather than once per row.
    """
    concepts = Concepts.from_table(terms)
    column_tests = concepts.terms_by_column()
    columns_by_table: dict[str, list[str]] = defaultdict(list)
    for table, column in column_tests:
        columns_by_table[table].append(column)
    unpivoted_df = union_tables(
        {
            table: extracts[table].unpivot([], names, "tested_column", "value")
            for table, names in columns_by_table.items()
        }
    )
    value_counts = (
        unpivoted_df.dropna().groupBy("source_table", "tested_column", "value").count()
    )

    candidate_terms = coalesce(
        *(
            when(
                (col("source_table") == table) & (col("tested_column") == column),
                _hits(column_test),
            )
            for (table, column), column_test in column_tests.items()
        )
    )
    candidates = value_counts.select(
        "*", posexplode(candidate_terms).alias("slot", "term")
    ).dropna()
    candidates = stack([candidates, concepts.indexed_terms_in(value_counts)])
    candidates = candidates.withColumn(
        "match_method", when(col("slot") == 0, "exact").otherwise("pattern")
    )

    keys = ["concept", "source_table", "tested_column", "term"]
    parsed_terms = parse_list_entries(
        terms, "term", "term", keep=TERM_COLUMNS[:-1]
    ).distinct()
    matches = (
        join_details(candidates, parsed_terms, TERM_COLUMNS[1:], "inner")
        .select(*keys, "value", "count")
        .distinct()
    )
    return (
        stack([matches, parsed_terms.select(*keys)])
        .groupBy(*keys)
        .agg(
            zeroifnull(F.sum("count")).alias("n_rows"), count("value").alias("n_values")
        )
    )


def get_top_unmatched_items(
    extracts: Mapping[str, DataFrame], concepts: Concepts, size: int = 50
) -> DataFrame:
    """Return the ``size`` most frequent items per table among rows that match no concept."""

    def select_unmatched_items(table: str, df: DataFrame) -> DataFrame:
        return concepts.unmatched(df, table).select(
            "empi", col(get_layout(table).item_column).alias("item")
        )

    unmatched_df = union_tables(
        {table: select_unmatched_items(table, df) for table, df in extracts.items()}
    )
    counts = count_rows_and_subjects(
        unmatched_df.filter(col("item").isNotNull()), "source_table", "item"
    )
    ranked_df = get_top_n_per_group(
        counts, ["source_table"], [desc("n_rows"), "item"], size, "item_rank"
    )
    return ranked_df.select("source_table", "item_rank", "item", "n_rows", "n_subjects")


def _hits(column_test: ColumnTest) -> Column:
    """Build an array of candidate terms: ``value`` as an exact term, then each pattern (null if it does not match)."""
    return array(
        "value",
        *(
            when(match_pattern("value", [term]), term)
            for term in sorted(column_test.patterns)
        )
    )

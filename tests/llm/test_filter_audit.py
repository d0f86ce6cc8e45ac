"""Test the lattice-based audit against a brute-force reference that applies every filter order to every document."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit, when

from cohortloom.definitions import build_sql_definition
from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.basic_filters import audit_basic_filters
from cohortloom.llm.filter_audit import FilterLattice, audit_filters
from cohortloom.llm.tasks import MAX_DOC_ID
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


def brute_force_audit(docs, orders, separator: str = ""):
    """Yield the expected audit rows. Each entry in ``docs`` is ``(group key, set of failed filters, *label flags)``."""
    for group_key in {doc[0] for doc in docs}:
        group_docs, steps, shapley = (
            [doc[1:] for doc in docs if doc[0] == group_key],
            [],
            Counter(),
        )
        for order in orders:
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                n_failed = sum(name in doc[0] for doc in group_docs)
                n_exclusive = sum(doc[0] == {name} for doc in group_docs)
                removed_by_label = [
                    sum(doc[i] for doc in removed) for i in range(1, len(group_docs[0]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    n_failed - len(removed),
                    n_exclusive,
                    *removed_by_label,
                )
                steps.append((name, (group_key, separator.join(order), step, *counts)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, doc_id="long", quality="int", toxic="int")
    )


def test_unconstrained_orders_have_factorial_weights():
    lattice = FilterLattice("ABCDE")
    for edge in lattice.edges:
        n_applied = edge.applied.bit_count()
        assert lattice.orders_through(edge) == math.factorial(
            n_applied
        ) * math.factorial(4 - n_applied)
    assert (
        len(lattice.edges) == 80 and lattice.leaving[0] == lattice.reaching[-1] == 120
    )


def test_custom_filters_with_precedence_constraints(spark):
    rng = random.Random(5)
    names = ["language", "length", "copies", "toxicity"]
    rows = [
        (rng.choice([1, 2, None]), *rng.choices([True, False, False, None], k=5))
        for _ in range(300)
    ]
    docs = create_small_table(
        spark, rows, failed="int", n="boolean", **dict.fromkeys(names, "boolean")
    )
    precedence = [("language", "toxicity"), ("length", "toxicity")]
    failures = {name: col(name) for name in names}
    losses = {"n": col("n")}
    audit = audit_filters(docs, failures, col("failed"), losses, precedence, ">")

    orders = [
        order
        for order in permutations(names)
        if all(order.index(a) < order.index(b) for a, b in precedence)
    ]
    filter_results = [
        (
            str(row[0] or ""),
            {name for name, failed in zip(names, row[2:]) if failed},
            bool(row[1]),
        )
        for row in rows
    ]
    assert_rows_equal(audit, brute_force_audit(filter_results, orders, ">"))


def test_basic_filters_on_boundary_values_and_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(200)]
    texts = [
        distinct_words,
        distinct_words[1:],
        distinct_words[:100] * 2,
        [*distinct_words[:100] * 2, "w0"],
    ]
    texts += [
        ["A" + "é" * 49],
        ["A" + "é" * 48],
        ["É" * 9],
        ["a|b"],
        ["<a>"],
        distinct_words,
        ["x", "X", "x", "X"],
    ]
    rows = [*enumerate(map(" ".join, texts)), *edge_case_rows()]
    labels = [
        (1, 1, 0),
        (1, 1, None),
        (7, 0, 1),
        (9, 1, 1),
        (903, None, 1),
        (None, 1, 1),
        (5000, 1, 1),
    ]
    source = when(col("doc_id") % 2 == 0, "even").when(col("doc_id") == 1, "")
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"source": source, "quality": lit(1)}
    )

    def evaluate_filters(doc_id, text):
        words = text.encode().split()
        sort_key = MAX_DOC_ID if doc_id is None else doc_id
        failures = (
            len(words) < 200,
            2 * len(set(words)) < len(words),
            50 * len(re.findall("[A-Z]", text)) > len(text),
            re.search("[#$%&*|]", text),
            any(
                other_id is not None
                and other_id < sort_key
                and (other_text or "") == text
                for other_id, other_text in rows
            ),
        )
        group_key = "even" if doc_id is not None and doc_id % 2 == 0 else ""
        return (
            group_key,
            {name for name, failed in zip("ABCDE", failures) if failed},
            doc_id in (1, 9),
            doc_id in (7, 9, 903),
        )

    expected = brute_force_audit(
        [evaluate_filters(doc_id, text or "") for doc_id, text in rows],
        list(permutations("ABCDE")),
    )
    assert_rows_equal(
        audit_basic_filters(docs, make_labels_df(spark, labels)), expected
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "short")]).withColumn("source", lit("web"))
    labels = make_labels_df(spark, [])
    assert audit_basic_filters(docs.limit(0), labels).collect() == []
    assert (
        audit_basic_filters(docs, labels)
        .filter("good_lost = 0 AND toxic_lost = 0")
        .count()
        == 600
    )


@pytest.mark.parametrize(
    ("names", "precedence", "message"),
    [
        ("", [], "from 1 to"),
        ("ABCDEFGH", [], "from 1 to"),
        ("AB", ["AC"], "unknown"),
        ("AB", ["AB", "BA"], "no order"),
    ],
)
def test_rejects_invalid_filter_config(names, precedence, message):
    with pytest.raises(InputError, match=message):
        FilterLattice(names, precedence)


def test_query_matches_sql_definition(spark, sample_dir, sample_db):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir),
        sample_db,
        build_sql_definition("filter_interactions"),
    )

"""Test word index matching of large pattern lists against regex matching. All drug names are synthetic."""

import random
import re

from pyspark.sql import functions as F

from cohortloom.operators.concepts import TERM_COLUMNS, Concepts
from cohortloom.operators.word_index import index_terms, is_literal
from cohortloom.plans.vocabulary.coverage import count_term_hits
from tests.builders import table
from tests.compare import assert_rows_equal, collect_sorted_rows

TERM_SCHEMA = ", ".join(f"{column} string" for column in TERM_COLUMNS)


def lines(terms, concept_fn=lambda i: "drug"):
    return [
        (concept_fn(i), "medications", "medication", "pattern", term)
        for i, term in enumerate(terms)
    ]


def medications(spark, names):
    return table(
        spark,
        "empi string, medication string",
        [(str(i), name) for i, name in enumerate(names)],
    )


def test_is_literal_accepts_only_literal_terms(spark):
    literals = ["zolam", "beta-blocker 5%", r"250\.01", r"\(101\)", "Ürek"]
    non_literals = ["a.b", r"a\w", "a|b", "-", "", "a\\"]
    actual = table(spark, "term string", zip(literals + non_literals)).filter(
        is_literal("term")
    )
    assert_rows_equal(actual, zip(literals))


def test_index_agrees_with_regex_on_unicode_and_punctuation(spark):
    rng = random.Random(2)
    symbols = [*"aAbiIİıßẞσςΣé_7 -(.k\u212a\u0301", "ss", "漢", "  "]
    texts = ["".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(3000)]
    terms = lines(
        [re.sub(r"([(.])", r"\\\1", text[:3]) for text in texts[:300]] + ["a+b"],
        lambda i: f"c{i % 12}",
    )
    df = medications(spark, [*texts, None])
    indexed = Concepts.from_table(table(spark, TERM_SCHEMA, terms), 0)
    for method in (Concepts.label, Concepts.unmatched):
        actual, expected = (
            method(concepts, df, "medications")
            for concepts in (indexed, Concepts(terms))
        )
        assert actual.columns == expected.columns and expected.count() > 300
        assert_rows_equal(actual, expected)


def test_large_term_list_matches_without_inlining_literals(spark):
    rng = random.Random(3)
    names = [
        f"drug{i}{form}"
        for i in range(16_667)
        for form in ("", " forte", " oral tablet", "-retard")
    ]
    terms = [name for name in names if not name.isalnum()] + [
        r"\w+zolam",
        "(pre|post)drug",
        "solo",
    ]
    texts = [
        f"{rng.choice(['', 'Take ', 'x'])}{rng.choice(names).upper()}{rng.choice(' s,')}"
        for _ in range(300)
    ]
    texts += ["Quazolam", "solo", "oral tablet", "note " * 20_000 + "drug9 forte"]
    terms_df = table(spark, TERM_SCHEMA, lines(terms))
    concepts = Concepts.from_table(terms_df)
    df = medications(spark, texts)

    assert len(terms) > 50_000 and concepts.tests("drug", "medications")[
        "medication"
    ].patterns == set(terms[-3:-1])
    alternation = re.compile(rf"\b(?:{'|'.join(terms)})\b", re.IGNORECASE)
    expected = [text for text in texts if alternation.search(text[-40:])]
    assert_rows_equal(
        concepts.select(df, "medications", "drug").select("medication"), zip(expected)
    )
    assert count_term_hits({"medications": df}, terms_df).agg(F.sum("n_rows")).first()[
        0
    ] == len(expected)


def test_term_is_indexed_under_its_rarest_word(spark):
    terms_df = table(
        spark,
        "term string",
        zip(["insulin alfa", "Insulin beta", "beta tablet", "tablet gamma"]),
    )
    assert collect_sorted_rows(
        index_terms(terms_df).filter("term LIKE '%a'"), "word"
    ) == [("ALFA",), ("GAMMA",), ("INSULIN",)]


def test_streaming_query_matches_indexed_terms(spark, tmp_path):
    df = medications(spark, ["Zolam forte", "zolamide"])
    df.write.parquet(f"{tmp_path}/in")
    concepts = Concepts.from_table(
        table(spark, TERM_SCHEMA, lines(["zolam"])), inline_terms=0
    )
    matches = concepts.select(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"),
        "medications",
        "drug",
    )
    writer = matches.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("0", "Zolam forte")
    ]

"""Tests for the subword toxicity classifier on held-out rows and misspellings. The insults are made-up words."""

import random
import string
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from cohortloom.llm import queries, toxicity
from cohortloom.llm.arrays import mix_hash64
from cohortloom.llm.labels import is_held_out
from cohortloom.llm.subwords import NUM_HASH_BUCKETS, Bags
from cohortloom.llm.toxicity import train_toxicity_classifier, with_toxicity
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grumblewick", "snarfgoblin", "plonkerdoodle"]


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        f"{generate_text((seed, i), 20)} {random.Random(seed + i).choice(insults)}"
        for i in range(4)
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, doc_id="long", toxic="int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 80)
                if doc_id % 5
                else generate_toxic_text(doc_id, INSULTS)
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] * 2
    labels += [
        (900, 0),
        (903, 0),
        (903, 1),
        (904, 0),
        (905, None),
        (None, 1),
        (5000, 1),
    ]
    return train_toxicity_classifier(
        with_conflicting_columns(documents(spark, rows + edge_case_rows())),
        make_labels_df(spark, labels),
    )


def test_spread_is_transpose_of_mean_pooling():
    rng = np.random.default_rng(1)
    bags = Bags(pa.array(["", "é ?? a", generate_text(1, 30), "so so so so so"]))
    bucket_values = rng.normal(size=NUM_HASH_BUCKETS)
    text_values = rng.normal(size=4)
    assert bags.means(bucket_values) @ text_values == pytest.approx(
        bags.spread(text_values) @ bucket_values, rel=1e-4
    )


def reference_score(model, text: str) -> float:
    bucket_ids = []
    for raw_word in text.encode().split():
        word = raw_word.decode().lower().strip(string.punctuation)
        padded_word = f"<{word}>"
        bucket_ids.append(xxhash.xxh3_64_intdigest(word.encode()) % NUM_HASH_BUCKETS)
        for ngram in (
            padded_word[start : start + n]
            for n in (3, 4, 5)
            for start in range(len(padded_word) - n + 1)
        ):
            bucket_ids.append(
                int(
                    reduce(
                        lambda acc, char: mix_hash64(acc + ord(char)),
                        ngram,
                        np.zeros(1, np.uint64),
                    )[0]
                )
                % NUM_HASH_BUCKETS
            )
    logits = model.bias + (
        model.embeddings[bucket_ids].astype(float).mean(axis=0) @ model.output
        if bucket_ids
        else 0
    )
    return np.exp(logits[1] - np.logaddexp(*logits))


def test_score_matches_softmax_over_mean_pooled_subwords(spark, model):
    texts = [
        "",
        "é ??",
        generate_text(1, 30),
        f"{generate_text(2, 300)} {'Snarfgoblin! ' * 8}",
        f"{'so ' * 200} grumblewick",
    ]
    texts += [
        f"{word} " * repeats
        for word in ("snarfgoblin", "grumb", "plain")
        for repeats in (1, 300)
    ]
    scores = [
        row.score
        for row in with_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3
    )
    assert scores[-6::2] == pytest.approx(scores[-5::2])


def test_detects_unseen_misspellings(spark, model):
    misspellings = ["grumb1ewick", "SNARFGOBLINS!", "plonkerdooodle"]
    rows = [(i, generate_toxic_text(1000 + i, misspellings)) for i in range(20)]
    rows += [(20 + i, generate_text(1000 + i, 80)) for i in range(20)]
    predictions_df = with_toxicity(documents(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(
        predictions_df, [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        *edge_case_rows(),
        (
            1,
            generate_text("start", 20_000)
            + " snarfgoblin grumblewick plonkerdoodle" * 400,
        ),
    ]
    scored_rows = with_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert_rows_equal(
        [(row.doc_id, row.predicted) for row in scored_rows],
        [(doc_id, int(doc_id == 1)) for doc_id, _ in rows],
    )


def test_handles_empty_inputs(spark, model, caplog):
    assert with_toxicity(documents(spark, []), model).collect() == []
    docs_df = documents(spark, [(1, "snarfgoblin"), (2, None)])
    untrained_model = train_toxicity_classifier(docs_df, make_labels_df(spark, []))
    assert_rows_equal(
        with_toxicity(docs_df, untrained_model).select("score", "predicted"),
        [(1 / 3, 0)] * 2,
    )
    assert "not of both kinds" in caplog.text
    null_text_model = train_toxicity_classifier(
        docs_df, make_labels_df(spark, [(2, 0)])
    )
    assert_rows_equal(
        with_toxicity(docs_df, null_text_model).select("predicted"), [(0,)] * 2
    )


@pytest.mark.parametrize(
    ("bounds", "expected"), [({"sample_rows": 7}, 7), ({"sample_bytes": 1250}, 12)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, bounds, expected
):
    monkeypatch.setattr(
        toxicity,
        "SubwordClassifier",
        lambda batches, _: sum(len(labels) for _, labels in batches),
    )
    docs_df = documents(spark, [(doc_id, "x" * 100) for doc_id in range(50)])
    assert (
        train_toxicity_classifier(
            docs_df,
            make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(99)]),
            **bounds,
        )
        == expected
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.toxicity_scores(spark, sample_dir).cache()
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in [(1, 0.8), (0, 0.97)]:
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )

    docs_df.withColumns({"lang": lit("?"), "source": lit("?")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scored_df)

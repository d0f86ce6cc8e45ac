"""Tests for the optimized encoder and the whole-token fast path, validated against the ``tokenizers`` library."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.arrays import ArrowCache
from cohortloom.llm.token_counts import (
    TokenCounter,
    prove_whole_tokens,
    with_token_counts,
)
from cohortloom.llm.tokenizing import Encoder, read_tokenizer_json, get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns

# Synthetic fragments that exercise both safe and unsafe text split boundaries.
FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301\u0338",
    *"'.,!|<>=×÷éßàΣİ漢😀019",
]
FRAGMENTS += [
    "  ",
    "'s",
    "'ll",
    "the",
    "The",
    "ing",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@cache
def tools(name: str) -> tuple[Tokenizer, Encoder, TokenCounter]:
    tokenizer_json = read_tokenizer_json(get_tokenizer_path(name))
    return (
        Tokenizer.from_str(tokenizer_json),
        Encoder(tokenizer_json),
        TokenCounter(tokenizer_json, prove_whole_tokens(tokenizer_json)),
    )


def expected_counts(rows, limit=512):
    tokenizer = tools(queries.BYTE_VOCABULARY)[0]
    for doc_id, text in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > limit


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, max_size=12))
def test_token_ids_and_counts_match_reference_tokenizer(name, texts):
    tokenizer, encoder, counter = tools(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]] == [
        [*token_ids, 7] for token_ids in expected
    ]
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_vocabulary_entry_unreachable_by_bpe_merges_is_not_a_whole_token():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    whole_token_ids = prove_whole_tokens(tokenizer.to_str())
    assert whole_token_ids == (0, 1, 2, 3, 4)
    assert TokenCounter(tokenizer.to_str(), whole_token_ids).count(
        pa.array(["ab", "abc"])
    ).tolist() == [1, 2]


def test_texts_are_not_split_for_unrecognized_pre_tokenizer(byte_vocabulary):
    tokenizer_config = json.loads(read_tokenizer_json(byte_vocabulary))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    text = "one, two.\nthree"
    assert encoder.pieces(pa.array([text])).distinct.to_pylist() == [text]
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
        *encoder.library.encode(text).ids,
        0,
    ]


def test_full_cache_returns_correct_values_without_recomputing_cached_keys():
    computed_keys = []
    arrow_cache = ArrowCache(
        lambda keys: computed_keys.extend(keys.to_pylist()) or pc.binary_length(keys),
        pa.int32(),
        capacity=100,
    )
    for size in range(2, 40):
        assert arrow_cache.lookup(pa.array(["x", "y" * size])).to_pylist() == [1, size]
    assert computed_keys.count("x") == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, byte_vocabulary):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    counts_df = with_token_counts(docs, byte_vocabulary, limit=2)
    assert counts_df.columns == docs.columns
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected_counts(edge_case_rows(), 2),
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, byte_vocabulary):
    # Deliberately corrupted text.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows_equal(
        with_token_counts(docs, byte_vocabulary).drop("text"),
        expected_counts([(1, "a\ufffdb")]),
    )


def test_handles_empty_input_and_rejects_non_json_tokenizer_file(
    spark, byte_vocabulary
):
    assert with_token_counts(documents(spark, []), byte_vocabulary).collect() == []
    with pytest.raises(InputError, match="not a JSON file"):
        with_token_counts(documents(spark, []), "pieces.model")


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.document_token_counts(spark, sample_dir), expected_counts(sample_texts)
    )

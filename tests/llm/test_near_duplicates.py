"""Tests for the Jaccard similarity join, validated against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.errors import InputError
from cohortloom.llm import linking, queries, shingle_counts
from cohortloom.llm.arrays import sizes_to_offsets
from cohortloom.llm.near_duplicates import (
    drop_near_duplicates,
    with_near_duplicate_groups,
)
from cohortloom.llm.prefixes import signatures
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    max_partition_fraction,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def is_similar(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_groups(rows, width: int, percent: int):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(
        sorted(range(len(rows)), key=lambda i: len(shingle_sets[i])), 2
    ):
        if 100 * len(shingle_sets[left]) >= percent * len(
            shingle_sets[right]
        ) and is_similar(shingle_sets[left], shingle_sets[right], percent):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 2)] = words(rng.random(), rng.randint(0, 2))
    return edited


def get_duplicate_groups(docs, width: int, percent: int):
    return with_near_duplicate_groups(docs, width, percent).select(
        "doc_id", "n_shingles", "component_id"
    )


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 9999),
    size=st.integers(1, 150),
    percent=st.sampled_from([20, 50, 80, 90, 100]),
)
def test_similar_sets_share_a_signature_that_passes_the_position_filter(
    seed, size, percent
):
    rng = random.Random(seed)
    ranks = rng.sample(range(1, 16), rng.randint(1, 4))
    universe = [rng.choice(ranks) << 60 | rng.getrandbits(60) for _ in range(size)]
    universe.sort(key=lambda token: rng.random() * (seed % 2) or token)
    suffixes = [
        universe[rng.randint(0, size * (100 - percent) // 90) :] for _ in range(8)
    ]
    token_sets = [
        {token if rng.random() < 0.97 else rng.getrandbits(60) for token in suffix}
        for suffix in suffixes
    ]
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)], np.uint64
    )
    positions = defaultdict(dict)
    for set_index, key, position in zip(
        *signatures(tokens, sizes_to_offsets(list(map(len, token_sets))), percent)
    ):
        assert key not in positions[set_index]
        positions[set_index][key] = position
    for left, right in combinations(range(len(token_sets)), 2):
        if is_similar(token_sets[left], token_sets[right], percent):
            shared_keys = positions[left].keys() & positions[right].keys()
            overlap_bounds = [
                min(len(token_sets[i]) - positions[i][key] for i in (left, right))
                for key in shared_keys
            ]
            assert max(overlap_bounds) >= len(token_sets[left] & token_sets[right])


def test_signature_count_is_bounded_for_long_text_of_frequent_tokens():
    tokens = np.sort(
        np.random.default_rng(1).integers(0, 1 << 60, 100_000, np.uint64)
    ) | np.uint64(15 << 60)
    assert len(signatures(tokens, np.array([0, len(tokens)]), 90)[0]) < len(tokens)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    base = [f"w{i}" for i in range(30)]
    texts = [
        base[:11],
        base[:12],
        base[:13],
        base[:10],
        ["A", "b"],
        ["a\t\vB\r\n"],
        ["É", "b"],
        ["é", "b"],
        ["a\xa0b"],
    ]
    actual = get_duplicate_groups(
        documents(spark, enumerate(" ".join(text) for text in texts)), 3, 90
    )
    expected = [
        (9, 0),
        (10, 0),
        (11, 0),
        (8, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
    ]
    assert_rows_equal(actual, [(doc_id, *rest) for doc_id, rest in enumerate(expected)])


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 60)])
def test_groups_edited_copies_with_shared_boilerplate(spark, width, percent):
    rng = random.Random(percent)
    lines = [words(("line", i), 12) for i in range(3)]
    texts = [
        rng.choice(lines) + words(i, rng.choice([0, 2, 30, 120])) for i in range(25)
    ]
    while len(texts) < 500:
        texts.append(
            apply_random_edits(
                rng.choice(texts[: rng.choice([3, 500])]), rng.randint(0, 6), rng
            )
        )
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    assert_rows_equal(
        get_duplicate_groups(documents(spark, rows), width, percent),
        brute_force_groups(rows, width, percent),
    )


def test_verification_scales_linearly_for_large_near_duplicate_group(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = linking._verify
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    rng, base = random.Random(2), words("base", 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(base, rng.randint(1, 2), rng)))
        for doc_id in range(1500)
    ]
    assert {
        row.component_id
        for row in get_duplicate_groups(documents(spark, rows), 5, 80).collect()
    } == {0}
    assert sum(verified_counts) < 5 * len(rows)


def test_cluster_below_threshold_avoids_skew_and_verifies_few_pairs(spark, monkeypatch):
    verified_counts = []
    pair_dfs = []
    original_verify = linking._verify
    original_dealt_pairs = linking._dealt_pairs
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    monkeypatch.setattr(
        linking,
        "_dealt_pairs",
        lambda *args: pair_dfs.append(original_dealt_pairs(*args)) or pair_dfs[0],
    )
    rng = random.Random(3)
    template = [f"w{pos}" for pos in range(200)]
    texts = [
        [word + rng.choice("ab") * (pos % 10 == 5) for pos, word in enumerate(template)]
        for _ in range(700)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    assert_rows_equal(
        get_duplicate_groups(documents(spark, rows), 3, 90),
        brute_force_groups(rows, 3, 90),
    )
    assert max_partition_fraction(pair_dfs[0]) < 0.15 and sum(
        verified_counts
    ) < 0.1 * math.comb(len(rows), 2)


def test_shingle_ranks_are_correct_when_buckets_exceed_memory(
    spark, configure, monkeypatch
):
    rows = [
        (
            node,
            f"{generate_text('everywhere', 30)} {generate_text(node % 7, 9)} {generate_text(node, 9)}",
        )
        for node in range(0, 200, 2)
    ]
    texts_df = documents(spark, rows, "node").selectExpr("*", "length(text) AS n_bytes")

    def extract_ranks(nodes, tokens, offsets):
        return np.repeat(nodes, np.diff(offsets)), tokens >> 60

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    monkeypatch.setattr(shingle_counts, "MEMORY_BYTES", 500)
    shingle_sets = {
        node: set(zip(text.split(), text.split()[1:])) for node, text in rows
    }
    counts = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    expected = [
        (node, (counts[shingle] - 1).bit_length())
        for node, shingles in shingle_sets.items()
        for shingle in shingles
    ]
    assert_rows_equal(
        shingle_counts.map_ranked_sets(
            texts_df, 2, extract_ranks, "node long, rank int"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text("one id", 46)),
        (950, generate_text("twice", 49)),
        (901, ""),
        (None, generate_text("no id", 39)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        get_duplicate_groups(docs, 5, 80), brute_force_groups(rows, 5, 80)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    distinct_row_ids = [doc_id for doc_id, _ in dict.fromkeys(edge_case_rows())]
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [*distinct_row_ids, 901]],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert get_duplicate_groups(documents(spark, []), 3, 90).collect() == []
    with pytest.raises(InputError, match="percentage"):
        drop_near_duplicates(documents(spark, []), percent=0)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_groups(sample_texts, 3, 90),
    )


def test_heavily_duplicated_blank_rows_are_retained_without_skew(lopsided):
    deduplicated_df = drop_near_duplicates(lopsided)
    assert (
        deduplicated_df.count() == lopsided.count()
        and max_partition_fraction(deduplicated_df) < 0.2
    )

"""Tests for spelling variant grouping against an all-pairs comparison. The words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import pytest

from cohortloom.errors import InputError
from cohortloom.llm.spelling import (
    find_candidate_pairs,
    count_words,
    group_variants,
    extract_words,
)
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


def is_spelling_neighbor(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force_corrections(counts: dict[str, int]):
    neighbors = {
        word: [other for other in counts if is_spelling_neighbor(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def make_vocabulary_df(spark, rows):
    return create_small_table(spark, list(rows), word="string", n="long")


def test_resolves_corrections_with_ties_and_chains(spark):
    counts = {
        "colour": 40,
        "color": 20,
        "colr": 10,
        "clr": 5,
        "cl": 2,
        "dolor": 40,
        "dolour": 21,
        "coluor": 1,
    }
    expected = [
        ("cl", "clr", "colour", 2, 1, 5),
        ("clr", "colr", "colour", 5, 2, 10),
        ("color", "colour", "colour", 20, 4, 40),
        ("colour", None, "colour", 40, 2, None),
        ("colr", "color", "colour", 10, 2, 20),
        ("coluor", "color", "colour", 1, 1, 20),
        ("dolor", None, "dolor", 40, 2, None),
        ("dolour", None, "dolour", 21, 2, None),
    ]
    assert (
        collect_sorted_rows(group_variants(make_vocabulary_df(spark, counts.items())))
        == expected
    )


@pytest.mark.parametrize("crowded", [1, 1000])
def test_matches_brute_force_on_random_words_with_multibyte_characters(spark, crowded):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("a:é漢😀", k=rng.randint(1, 6))): 2 ** rng.randint(0, 9)
        for _ in range(1200)
    }
    assert_rows_equal(
        group_variants(make_vocabulary_df(spark, counts.items()), crowded=crowded),
        brute_force_corrections(counts),
    )


def test_candidate_pairs_are_bounded_for_words_with_long_common_prefix(spark):
    suffixes = random.Random(4).sample(
        list(map("".join, product("abcdefgh", repeat=6))), 5000
    )
    vocabulary_df = make_vocabulary_df(
        spark, [(f"international{suffix}", 1) for suffix in suffixes]
    )
    assert find_candidate_pairs(vocabulary_df).count() < 20 * len(suffixes)


def test_counts_words_in_edge_case_documents(spark):
    rows = [*edge_case_rows(), (1, "ÉCOLE École écOLE-x×y÷z Ÿes don't 3rd")]
    expected_counts = Counter(
        word
        for _, text in rows
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
    )
    words_df = extract_words(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        count_words(words_df, min_length=1, min_count=1), expected_counts.items()
    )
    assert_rows_equal(
        count_words(words_df),
        [(word, n) for word, n in expected_counts.items() if len(word) >= 5 and n >= 3],
    )


def test_handles_edge_case_vocabulary_entries(spark):
    long_word = "ab" * 100_000
    rows = [
        ("twice", 2),
        ("twice", 2),
        ("twine", 2),
        (None, 9),
        ("", 9),
        ("twick", None),
        ("twic", 0),
    ]
    counts = {long_word: 9, long_word[1:]: 3, f"{long_word[:777]}c{long_word[778:]}": 1}
    actual = group_variants(
        with_conflicting_columns(make_vocabulary_df(spark, [*rows, *counts.items()]))
    )
    assert_rows_equal(
        actual, brute_force_corrections({"twice": 4, "twine": 2, **counts})
    )


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    empty_df = count_words(extract_words(documents(spark, [])))
    assert group_variants(empty_df).collect() == []
    with pytest.raises(InputError, match="ratio above 1"):
        group_variants(empty_df, ratio=1)

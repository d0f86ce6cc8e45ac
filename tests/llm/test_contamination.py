"""Test fuzzy matching against a dynamic-programming edit distance reference. All benchmark items here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.errors import InputError
from cohortloom.llm import contamination, queries
from cohortloom.llm.contamination import (
    min_edit_distance,
    least_distances,
    with_benchmark_matches,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def folded(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Apply a random mix of deletions, substitutions and insertions within a random window of the words."""
    width = rng.randint(n_edits, len(words))
    start = rng.randint(0, len(words) - width)
    edit_types = rng.sample([[], ["x"], ["{}", "x"]], rng.randint(1, 3))
    edits = {
        i: rng.choice(edit_types)
        for i in rng.sample(range(start, start + width), n_edits)
    }
    return [
        template.format(word)
        for i, word in enumerate(words)
        for template in edits.get(i, ["{}"])
    ]


def collect_matches(spark, rows, items, **options):
    benchmark = with_conflicting_columns(documents(spark, items, "item_id"))
    results = with_benchmark_matches(
        with_conflicting_columns(documents(spark, rows)), benchmark, **options
    ).collect()
    assert all(
        row.contaminated == bool(row.matches) and row.digest == "extra"
        for row in results
    )
    return [(row.doc_id, list(map(tuple, row.matches))) for row in results]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    padded_pattern = np.resize(pattern, (1, -(-len(pattern) // 64) * 64))
    padded_text = np.array([*text, 9, 9])[:, None]
    assert least_distances(padded_pattern, np.array([len(pattern)]), padded_text) == [
        reference_edit_distance(pattern, text)
    ]


@pytest.mark.parametrize("fewest_together", [0, 10**6])
@pytest.mark.parametrize(
    ("error_percent", "n_words"), [(5, 1000), (30, 1000), (30, 3), (60, 1000)]
)
def test_matches_items_of_any_length_within_edit_threshold(
    monkeypatch, fewest_together, error_percent, n_words
):
    monkeypatch.setattr(contamination, "_FEWEST_TOGETHER", fewest_together)
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(6)
    items = []
    texts = []
    expected = []
    for row, length in enumerate(
        [*range(1, 41)] * 4 + [63, 64, 65, 127, 128, 129, 200]
    ):
        vocabulary = [f"r{row}w{i}" for i in range(n_words)]
        max_edits = length * error_percent // 100
        item = rng.choices(vocabulary, k=length)
        text = [
            *rng.choices(vocabulary, k=row % 3),
            *apply_random_edits(item, max_edits + (row % 5 == 0), rng),
        ]
        items.append(" ".join(item))
        texts.append(" ".join(text))
        expected += (
            [(row, row, distance)]
            if (distance := reference_edit_distance(item, text)) <= max_edits
            else []
        )
    index = contamination.PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), error_percent
    )
    assert sorted(index.matches(pa.array(texts))) == expected and 130 < len(
        expected
    ) < len(items)


def test_edit_threshold_is_inclusive_and_ignores_case_and_punctuation(spark):
    items = [
        (1, "One two three four five six seven eight nine straße."),
        (2, "春眠不覺曉處處聞啼鳥"),
    ]
    rows = [
        (1, "So: ONE, TWO!!\nthree—“four” five six seven eight nine STRASSE ..."),
        (2, "one x three four y six seven z nine straße"),
        (3, "one x three w y six seven z nine straße"),
        (4, "one two and three four five seven eight nine straße"),
        (5, "one two three four five"),
        (6, "six seven eight nine straße"),
        (7, "他說春眠不覺曉,處處有啼鳥。"),
    ]
    expected = [
        (1, [(1, 0)]),
        (2, [(1, 3)]),
        (3, []),
        (4, [(1, 2)]),
        (5, []),
        (6, []),
        (7, [(2, 1)]),
    ]
    assert_rows_equal(collect_matches(spark, rows, items), expected)


@pytest.mark.parametrize(
    "options", [{"error_percent": 0}, {"error_percent": 30, "block_bytes": 700}]
)
def test_random_texts_with_small_vocabulary_match_reference(spark, options):
    rng = random.Random(4)
    items = [
        (i, " ".join(rng.choices("abcd", k=rng.randint(1, 24)))) for i in range(40)
    ]
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 70)))) for i in range(50)]
    rows += [(100 + i, f"d {text} a") for i, text in items[:10]]
    expected = []
    for doc_id, text in rows:
        distances = [
            (item_id, reference_edit_distance(item.split(), text.split()))
            for item_id, item in items
        ]
        thresholds = [
            len(item.split()) * options["error_percent"] // 100 for _, item in items
        ]
        expected.append(
            (
                doc_id,
                [
                    match
                    for match, max_edits in zip(distances, thresholds)
                    if match[1] <= max_edits
                ],
            )
        )
    assert_rows_equal(collect_matches(spark, rows, items, **options), expected)


def test_prefilters_prune_most_candidates_before_verification(
    sample_texts, monkeypatch
):
    verified = []
    monkeypatch.setattr(contamination, "_FEWEST_TOGETHER", 0)
    monkeypatch.setattr(
        contamination,
        "least_distances",
        lambda *args: verified.extend(args[1]) or least_distances(*args),
    )
    texts = [text for _, text in sample_texts]
    rng = random.Random(5)
    corpus_words = " ".join(texts).split()
    items = [" ".join(rng.choices(corpus_words, k=35)) for _ in range(20_000)]
    index = contamination.PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), 30
    )
    query_texts = [*texts[:200], f"so {items[77]}"]
    matches = list(index.matches(pa.array(query_texts)))
    n_verified = len(verified)

    monkeypatch.setattr(contamination, "_SCREENED_PIECES", ())
    monkeypatch.setattr(contamination._WordSets, "between", lambda *_: ~np.uint64(0))
    assert_rows_equal(matches, index.matches(pa.array(query_texts)))
    assert (200, 77, 0) in matches and n_verified < 0.1 * len(verified)


def test_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, generate_text("twice", 20)),
        (3, generate_text("twice", 20)),
        (None, generate_text(2499, 100)),
    ]
    expected_by_id = {903: [(3, 0)], 906: [(None, 0)]}
    assert_rows_equal(
        collect_matches(spark, edge_case_rows(), items),
        [(doc_id, expected_by_id.get(doc_id, [])) for doc_id, _ in edge_case_rows()],
    )


def test_empty_tables_and_invalid_error_percent(spark):
    assert collect_matches(spark, [], [(1, "a b")]) == []
    assert collect_matches(spark, [(1, "a b")], []) == [(1, [])]
    with pytest.raises(InputError, match="percentage"):
        collect_matches(spark, [], [], error_percent=100)


def test_query_on_sample_data(spark, sample_dir, sample_db, sample_texts):
    items = sample_db.sql(
        "SELECT item_id, text FROM benchmark ORDER BY item_id"
    ).fetchall()
    items = [(item_id, " ".join(folded(text))) for item_id, text in items]
    texts = [(doc_id, " ".join(folded(text))) for doc_id, text in sample_texts]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).select("doc_id", "item_ids"),
        expected,
    )

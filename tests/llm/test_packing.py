"""Tests that splitting and packing place every token exactly once and that the search beats best-fit decreasing."""

import zlib
from collections import defaultdict
from itertools import islice

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from cohortloom.llm.packing_search import UNPLACED, PackingIsland
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    edge_case_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, tokenizer_path: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def generate_triplet_lengths(n_bins: int) -> list[int]:
    """Generate length triplets that exactly fill ``n_bins`` bins of capacity 100, a packing greedy heuristics miss."""
    rng = np.random.default_rng(3)
    first = rng.integers(38, 50, n_bins)
    second = rng.integers(25, (100 - first) // 2 + 1)
    return np.r_[first, second, 100 - first - second].tolist()


def test_crossover_injects_whole_bins_and_clears_conflicting_bins():
    island = PackingIsland(np.array(generate_triplet_lengths(20)), 100, (1,))
    recipient, _, donor = island.founders(3)
    child = island.cross(recipient, donor)
    injected = child > recipient.max()
    assert injected.any() and set(donor[injected]).isdisjoint(donor[~injected])
    assert (
        (child == UNPLACED) == (np.isin(recipient, recipient[injected]) & ~injected)
    ).all()
    assert (
        np.bincount(island.best_fit(child), generate_triplet_lengths(20)).max() <= 100
    )


def brute_force_min_bins(lengths, capacity: int, loads=()) -> int:
    """Return the minimum number of bins by trying every bin for every length."""
    if not lengths:
        return len(loads)
    extended_loads = (*loads, 0)
    candidates = {
        tuple(sorted((*extended_loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate(extended_loads)
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_wide_search_finds_optimum_for_small_inputs_where_best_fit_is_suboptimal(spark):
    random_cases = (
        np.random.default_rng(seed).integers(20, 50, 9).tolist() for seed in range(1000)
    )
    hard_cases = (
        lengths
        for lengths in random_cases
        if brute_force_min_bins(lengths, 100) < best_fit_decreasing(lengths, 100)
    )
    for lengths in islice(hard_cases, 3):
        packed_df = pack(
            create_small_table(spark, list(zip(lengths)), length="long"),
            100,
            SearchConfig(islands=8, population=16),
        )
        assert count_sequences(packed_df.collect(), 100) == brute_force_min_bins(
            lengths, 100
        )


def test_island_search_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(40)
    pieces_df = create_small_table(
        spark, [(length,) for length in lengths], length="long"
    )
    packed_rows = pack(pieces_df, 100, SearchConfig(children=300)).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 100) <= 42 < best_fit_decreasing(lengths, 100)


def test_packs_skewed_lengths_across_many_small_pools(spark):
    lengths = [50] * 600 + list(range(1, 101)) * 4
    pieces_df = create_small_table(
        spark, [(length,) for length in lengths], length="long"
    )
    packed_rows = pack(
        pieces_df, 100, SearchConfig(pool_size=250, islands=2, epochs=2)
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 100) <= sum(lengths) / 100 + 4


def test_edge_case_rows_are_split_packed_and_assembled(spark, byte_vocabulary):
    rows = edge_case_rows() + [(count, " the" * count) for count in (255, 256, 511)]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), byte_vocabulary, 2, 256
    )
    packed_df = pack(with_conflicting_columns(pieces_df), 256).cache()
    packed_rows = packed_df.collect()
    assert_rows_equal(
        packed_df.select(*pieces_df.columns),
        expected_pieces(rows, byte_vocabulary, 256),
    )
    assert {row.row for row in packed_rows} == {"extra"}
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 256)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, byte_vocabulary):
    assert (
        pack(tokenize_and_split(documents(spark, []), byte_vocabulary, 2)).collect()
        == []
    )
    with pytest.raises(InputError, match="3 pieces"):
        pack(create_small_table(spark, [(0,), (None,), (5,), (11,)], length="long"), 10)


def test_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts, byte_vocabulary
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(sample_texts, byte_vocabulary, 1024)
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert count_sequences(packed_rows, 1024) <= best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )

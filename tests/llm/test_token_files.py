"""Tests for patched block encoding and token files: lossless round trips and the documented binary layout."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.errors import InputError
from cohortloom.llm import queries
from cohortloom.llm.arrays import sizes_to_offsets
from cohortloom.llm.patched_blocks import decode_blocks, encode_blocks
from cohortloom.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 100),
    st.integers(0, 99),
)
def test_blocks_round_trip(count, typical_bits, outlier_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    bits = np.where(rng.random(count) < 0.05, outlier_bits, typical_bits)
    values = rng.integers(0, 2**bits).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[4] += 0x1234 << 2
    data, sizes = encode_blocks(values, 90)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100] * 32) + bytes([4, 0x34, 0x12])
    assert sizes.tolist() == [42]
    assert encode_blocks(np.full(128, 2**32 - 1, np.uint32), 90)[1].tolist() == [7]


def test_block_index_supports_arbitrary_range_reads():
    values = np.random.default_rng(1).integers(0, 50_000, 1000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 90)
    writer.add(pa.array([5], pa.int64()), values[:70], np.array([0, 70]))
    writer.add(pa.array([6, None], pa.int64()), values[70:], np.array([0, 900, 930]))
    writer.finish()
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert (token_file.doc_ids.to_pylist(), token_file.offsets.tolist()) == (
        [5, 6, None],
        [0, 70, 970, 1000],
    )
    for start, stop in [
        (0, 0),
        (0, 128),
        (127, 129),
        (128, 256),
        (500, 1000),
        (999, 2000),
    ]:
        assert token_file.ids(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(InputError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, word_vocabulary, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = edge_case_rows() + [(i * 37 % 101, generate_text(i, i)) for i in range(101)]
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(output_dir),
        word_vocabulary,
        1,
        file_tokens=500,
    )
    assert len(list(output_dir.glob("*.ids"))) > 12
    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "shard-00000000-000000-99999.ids").write_bytes(b"half a file")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None] * 3
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]


def test_handles_empty_input_and_rejects_non_empty_output_dir(
    spark, tmp_path, word_vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), word_vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        write_token_files(documents(spark, []), str(tmp_path), word_vocabulary, 1)


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, sample_texts, word_vocabulary
):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = []
    start = 0
    for doc_id, text in sample_texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)

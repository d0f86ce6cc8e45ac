"""Compute the statistics used by quality rules for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.arrays import (
    WHITESPACE,
    Words,
    byte_class,
    to_flat_bytes,
    sizes_to_run_ids,
    ranges,
    run_starts,
    run_sums,
    window_hashes,
)

REPEAT_WINDOW = 8
STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_upper_words", "n_plain_words", "n_echoed_words"),
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_NON_WHITESPACE = ~byte_class(WHITESPACE)


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return one array per entry in ``STATISTICS``. See ``quality.with_rule_statistics`` for their definitions."""
    words = Words.of(texts)
    vocabulary = words.distinct
    return (
        words.counts,
        words.totals(pc.utf8_length(vocabulary).to_numpy()),
        words.totals(_count_bytes(vocabulary, _SYMBOLS)),
        _count_duplicate_lines(Words.of(texts, b"\n")),
        _count_repeated_ngram_words(words),
        words.totals(pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)),
        words.totals(pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)),
        run_sums(~run_starts(_encode_words_per_text(words)), words.offsets),
    )


def _count_bytes(values: pa.Array, lookup_table: np.ndarray) -> np.ndarray:
    data, offsets = to_flat_bytes(values)
    return run_sums(lookup_table.take(data), offsets)


def _encode_words_per_text(words: Words) -> np.ndarray:
    """Return composite keys that are equal only for the same word in the same text."""
    return sizes_to_run_ids(words.counts) << 32 | words.codes


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    codes = np.sort(
        _encode_words_per_text(lines)[
            (_count_bytes(lines.distinct, _NON_WHITESPACE) > 0)[lines.codes]
        ]
    )
    return np.bincount(
        codes[1:][codes[1:] == codes[:-1]] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. An n-gram spanning two texts has keys from both, so it never matches."""
    hashes = window_hashes(_encode_words_per_text(words).view(np.uint64), REPEAT_WINDOW)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.union1d(duplicate_indices, duplicate_indices + 1)]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[ranges(starts, np.full(len(starts), REPEAT_WINDOW))] = True
    return run_sums(is_repeated, words.offsets)

"""Split texts into segments so that equal windows always fall in segments with equal keys.

A window's key is its minimizer: the minimum hash of the n-grams it contains (Roberts et al., "Reducing Storage
Requirements for Biological Sequence Comparison", 2004). A segment is a run of consecutive windows with the same key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import to_flat_bytes, sizes_to_run_ids, ranges, run_starts

MAX_WINDOWS = 128
MIN_GRAM_SIZE = 8

_POSITIONS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Segments as parallel arrays. A segment's windows start in ``[starts, stops)`` of the text indexed by ``rows``.

    A segment can contain two equal windows only if it is ``recurring``, meaning its minimizer occurs in it more than
    once.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    recurring: np.ndarray


def find_segments(texts: pa.Array, window: int, gram_size: int) -> Segments:
    data, offsets = to_flat_bytes(texts)
    change_points, keys, recurrences = _minimizers(data, window, gram_size)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_points, offsets[:-1], ends]), kind="stable"
    )
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1

    # Drop runs whose windows extend into the next text. Split long runs, which occur in periodic text.
    counts = np.where(
        boundaries[:-1] < ends[rows], -(-np.diff(boundaries) // MAX_WINDOWS), 0
    )
    run_ids = sizes_to_run_ids(counts)
    rows = rows[run_ids]
    starts = boundaries[run_ids] + ranges(0, counts) * MAX_WINDOWS
    stops = np.minimum(starts + MAX_WINDOWS, boundaries[run_ids + 1])
    keys = keys[np.searchsorted(change_points, starts, "right") - 1].view(np.int64)
    recurring = np.searchsorted(recurrences, stops - 1) > np.searchsorted(
        recurrences, starts
    )
    return Segments(
        rows, starts - offsets[rows], stops - offsets[rows], keys, recurring
    )


def _minimizers(
    data: np.ndarray, window: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, its values there, and the positions where it recurs.

    A minimizer recurs when its n-gram slides out of the window but the next window has the same minimum hash.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(data) - window + 1, _POSITIONS_PER_CHUNK):
        minima = hashes = _gram_hashes(
            data[start : start + _POSITIONS_PER_CHUNK + window], gram_size
        )
        covered_bytes = gram_size
        while covered_bytes < window:
            step = min(covered_bytes - gram_size + 1, window - covered_bytes)
            minima = np.minimum(minima[:-step], minima[step:])
            covered_bytes = covered_bytes + step
        changed = run_starts(minima)
        change_points = np.flatnonzero(changed)
        recurrences = np.flatnonzero(
            (hashes[: len(minima)] == minima)[:-1] & ~changed[1:]
        )
        results.append(
            (start + change_points, minima[change_points], start + recurrences)
        )
    change_points, values, recurrences = map(np.concatenate, zip(*results))
    changed = run_starts(values)
    return change_points[changed], values[changed], recurrences


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = words[gram_size - 8 :].copy()
    for offset in range(0, gram_size - 8, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes

"""Vectorised building blocks for the Arrow batches that tasks receive."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
MAX_CACHE_BYTES = 40 << 20
WHITESPACE = b" \t\n\v\f\r"

_COMPUTE_BATCH_SIZE = 8 << 10

# The two multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, not copied, and the ``len + 1`` offsets of its values in them."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    kind = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, kind, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive runs of whole rows that span about ``size`` each."""
    rows = len(offsets) - 1
    cuts = np.searchsorted(offsets, np.arange(size, offsets[-1], size))
    return (slice(*ends) for ends in pairwise(np.unique(np.r_[0, cuts, rows]).tolist()))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """For runs of the given sizes, the run of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of ``start, ..., start + size - 1`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run between two offsets; 0 for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """True for the first element and for each that differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def positions_in_runs(starts: np.ndarray) -> np.ndarray:
    """The number of each element within its run, from 0, given the result of ``run_starts``."""
    index = np.arange(len(starts))
    return index - np.maximum.accumulate(index * starts)


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(members))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = mix_hash64(combined) + hashes[shift : shift + count]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Words are the longest runs of bytes other than the ASCII ``separators``."""
        data, offsets = to_flat_bytes(texts)
        inside = ~byte_class(separators).take(data)
        continues = np.r_[False, inside[:-1] & inside[1:], False]
        continues[offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        lasts = np.flatnonzero(inside & ~continues[1:])
        coded = pc.dictionary_encode(
            from_flat_bytes(
                data[inside], sizes_to_offsets(lasts + 1 - starts), pa.string()
            )
        )
        return cls(
            coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct_hashes(self) -> np.ndarray:
        spellings = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def totals(self, per_distinct: np.ndarray) -> np.ndarray:
        """For a number given to each distinct word, its sum over each text."""
        return run_sums(per_distinct.take(self.codes), self.offsets)


class ArrowCache:
    """Values computed from strings, kept in Arrow arrays. When full, it forgets the later and so rarer half."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        capacity: int = MAX_CACHE_BYTES,
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def lookup(self, distinct: pa.Array) -> pa.Array:
        places = pc.index_in(self._keys, value_set=distinct)
        slots = np.full(len(distinct), -1)
        slots[places.drop_null().to_numpy()] = np.flatnonzero(
            places.is_valid().to_numpy(zero_copy_only=False)
        )
        missing = np.flatnonzero(slots < 0)
        slots[missing] = len(self._keys) + np.arange(len(missing))

        new = distinct.take(missing)
        computed = (
            self._compute(new[rows])
            for rows in row_slices(to_flat_bytes(new)[1], _COMPUTE_BATCH_SIZE)
        )
        self._keys, self._values = pa.concat_arrays(
            [self._keys, new]
        ), pa.concat_arrays([self._values, *computed])
        found = self._values.take(slots)
        while (
            len(self._keys) and self._keys.nbytes + self._values.nbytes > self._capacity
        ):
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return found

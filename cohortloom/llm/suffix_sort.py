"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (DCC 2009), and
Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (ALENEX 2013).

A suffix is *L-type* if it is greater than the next one and *S-type* otherwise. The *seeds* are the leftmost S-type
(LMS) suffixes: those that directly follow an L-type suffix. Given sorted seeds, an ascending sweep over the alphabet
sorts all L-type suffixes, because each suffix popped from the priority queue pushes its predecessor. A descending
sweep does the same for S-type suffixes. To sort the seeds, both sweeps are first run on them unsorted. This sorts
and names the LMS substrings, and the reduced string of names, at most half as long, is sorted recursively.

Each suffix is stored as a tuple that caches its preceding symbols, so the text is read sequentially except for
unusually long LMS substrings. No array grows with the text: the data lives in queues that spill. A run of ``n``
equal symbols takes ``n`` small steps, so callers should break up long runs with ``SEPARATOR``.
"""

from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortloom.llm.arrays import sizes_to_offsets, run_starts
from cohortloom.llm.spill import PriorityQueue, Text

# A byte that never occurs in UTF-8. Common prefixes never extend across it.
SEPARATOR = 0xFF
MAX_DEPTH = 254

_CARRIED_SYMBOLS = 9
_BANDS_PER_BLOCK = 2
_PAIR_DTYPE = np.dtype([("key", np.int64), ("value", np.int64)])

# Initial values for the seeds and the last suffix. Equivalence class IDs start at 1.
_SEED, _LAST = -1, -2

# Finalizes ``value`` in a sorted batch of tuples, and returns the values for the predecessors of the given rows.
_Labeler = Callable[[np.ndarray, np.ndarray], np.ndarray | int]
_Batches = Iterator[tuple[np.ndarray, np.ndarray | bool]]


def sorted_suffixes(text: Text, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions and LCP lengths, in descending suffix order.

    ``text`` must be bytes ending in ``SEPARATOR``. Each LCP is with the previous suffix and is capped at ``depth``.
    """
    level = _RecursionLevel(text, np.arange(257))
    for tuples, _ in level.induce(
        level.ordered_seeds(depth), _LcpInducer(text, depth), _LcpInducer(text, depth)
    ):
        yield tuples["at"], tuples["value"]


class _RecursionLevel:
    """One level of the recursion. Symbols are range-partitioned into bands: band ``i`` starts at ``bounds[i]``.

    A band is either a single symbol of any frequency, or several symbols rare enough to fit in memory together.
    """

    def __init__(self, text: Text, bounds: np.ndarray):
        self._text = text
        self._spill = text.spill
        self._bounds = bounds
        symbol_fields = [(name, text.symbol) for name in ("symbol", "before", "unread")]
        fields = [
            ("at", np.int64),
            ("value", np.int64),
            *symbol_fields,
            ("carried", text.symbol, _CARRIED_SYMBOLS),
        ]
        self._tuple = np.dtype(fields, align=True)

    def induce(
        self,
        seeds: PriorityQueue,
        ascending_labeler: _Labeler,
        descending_labeler: _Labeler,
    ) -> _Batches:
        """Yield all suffixes in descending order, each batch with a mask of its S-type suffixes."""
        queue, l_type_queue = self._queue(), self._queue()
        end = len(self._text)
        last = self._tuples(end - 1, end, np.array([end - 1]))
        last["value"] = _LAST
        queue.push(self._band_of(last), last)
        for tuples, induced in self._sweep(queue, seeds.drain, True, ascending_labeler):
            if induced is not False:
                l_type_queue.append(
                    int(self._band_of(tuples[:1])[0]), _filter_by_mask(tuples, induced)
                )

        def drain_l_type_descending(band_id: int) -> Iterator[np.ndarray]:
            for tuples in l_type_queue.drain(band_id, backwards=True):
                # Reversing the order swaps each adjacent pair, so shift the LCP lengths by one.
                if isinstance(descending_labeler, _LcpInducer):
                    tuples["value"] = np.roll(tuples["value"], 1)
                yield tuples

        yield from self._sweep(
            queue, drain_l_type_descending, False, descending_labeler
        )

    def ordered_seeds(self, depth: int = 0) -> PriorityQueue:
        """Return the seeds in suffix order. Their values are LCP lengths capped at ``depth``."""
        ranks, n_seeds = self._rank_seeds()
        record_dtype = np.dtype(
            [
                ("tuple", f"V{self._tuple.itemsize}"),
                ("rank", np.int64),
                ("ahead", np.uint8, depth + 1),
            ]
        )
        by_rank = PriorityQueue(self._spill, record_dtype)
        block_size = self._spill.block // 4
        for chunk, start, stop, positions in self._find_seeds():
            records = np.empty(len(positions), record_dtype)
            records["tuple"] = self._tuples(start, stop, positions).view(
                record_dtype["tuple"]
            )
            records["rank"] = _sort_values_by_key(ranks.pop_all(chunk))
            records["ahead"] = sliding_window_view(
                self._text.read(start, stop + depth), depth + 1
            )[positions - start]
            records["ahead"][:, depth] = SEPARATOR
            by_rank.push(records["rank"] // block_size, records)

        seeds = self._queue()
        prev_prefix = np.full((1, depth + 1), SEPARATOR, np.uint8)
        for first_rank in range(0, n_seeds, block_size):
            records = by_rank.pop_all(first_rank // block_size)
            records = records.take(
                _sort_values_by_key(
                    _make_pairs(records["rank"], np.arange(len(records)))
                )
            )
            tuples = records["tuple"].copy().view(self._tuple)
            prefixes = np.concatenate([prev_prefix, records["ahead"]])
            tuples["value"], prev_prefix = (
                _adjacent_lcp_lengths(prefixes),
                prefixes[-1:],
            )
            seeds.push(self._band_of(tuples), tuples)
        return seeds

    def _rank_seeds(self) -> tuple[PriorityQueue, int]:
        """Return the seed ranks, grouped by text chunk and keyed in text order, and the number of seeds."""
        seeds = self._queue()
        counts = np.zeros(len(self._text.starts) - 1, np.int64)
        for chunk, start, stop, positions in self._find_seeds():
            tuples, counts[chunk] = self._tuples(start, stop, positions), len(positions)
            seeds.push(self._band_of(tuples), tuples)
        n_seeds = int(counts.sum())
        names, bounds = self._name_seeds(seeds, n_seeds)
        if bounds[0] == 0:
            return names, n_seeds

        reduced = Text(self._spill, np.min_scalar_type(max(n_seeds, 1 << 16)))
        for chunk in np.flatnonzero(counts).tolist():
            reduced.append(_sort_values_by_key(names.pop_all(chunk)))
        next_level = _RecursionLevel(reduced, bounds)
        ranks = PriorityQueue(self._spill, _PAIR_DTYPE)
        chunk_offsets = sizes_to_offsets(counts)
        rank = n_seeds
        for tuples, _ in next_level.induce(
            next_level.ordered_seeds(), _zero_label, _zero_label
        ):
            pairs = _make_pairs(tuples["at"], rank - 1 - np.arange(len(tuples)))
            ranks.push(np.searchsorted(chunk_offsets, pairs["key"], "right") - 1, pairs)
            rank -= len(tuples)
        return ranks, n_seeds

    def _name_seeds(
        self, seeds: PriorityQueue, n_seeds: int
    ) -> tuple[PriorityQueue, np.ndarray]:
        """Name each distinct LMS substring, counting down from ``n_seeds - 1``, so 0 is reached only if all differ.

        Return the names grouped by text chunk, and the band boundaries that partition them.
        """
        names = PriorityQueue(self._spill, _PAIR_DTYPE)
        labeler = _EquivalenceClassLabeler()
        chunk_starts = np.array(self._text.starts)
        name, prev_class, n_seen, stride, pivots = (
            n_seeds,
            -1,
            0,
            max(self._spill.block // _BANDS_PER_BLOCK, 4),
            [],
        )
        for tuples, is_s_type in self.induce(seeds, labeler, labeler):
            rows = np.flatnonzero(is_s_type & (tuples["before"] > tuples["symbol"]))
            if len(rows):
                class_ids = tuples["value"][rows]
                pairs = _make_pairs(
                    tuples["at"][rows],
                    name - np.cumsum(np.diff(class_ids, prepend=prev_class) != 0),
                )
                names.push(
                    np.searchsorted(chunk_starts, pairs["key"], "right") - 1, pairs
                )
                pivots += pairs["value"][
                    (stride - 1 - n_seen) % stride :: stride
                ].tolist()
                name = int(pairs["value"][-1])
                prev_class = class_ids[-1]
                n_seen = n_seen + len(rows)
        return names, np.unique(
            [name, n_seeds, *pivots, *(pivot + 1 for pivot in pivots)]
        )

    def _find_seeds(self) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield the index, start, stop and seed positions of each chunk that has seeds, last chunk first."""
        chunk_starts = self._text.starts
        next_is_s_type = False
        for chunk in reversed(range(len(chunk_starts) - 1)):
            start = max(chunk_starts[chunk], 1)
            stop = chunk_starts[chunk + 1]
            symbols = self._text.read(start - 1, stop)
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            is_s_type = np.append((symbols[1:] > symbols[:-1])[changes], next_is_s_type)
            positions = start + changes[~is_s_type[:-1] & is_s_type[1:]]
            next_is_s_type = is_s_type[0]
            if len(positions):
                yield chunk, start, stop, positions

    def _sweep(
        self,
        queue: PriorityQueue,
        read_inputs: Callable[[int], Iterator],
        ascending: bool,
        labeler: _Labeler,
    ) -> _Batches:
        """Scan each band's queued suffixes, flagged as induced, followed by those from ``read_inputs``."""
        band_ids = range(len(self._bounds) - 1)
        for band_id in band_ids if ascending else reversed(band_ids):
            band = _Band(*self._bounds[band_id : band_id + 2].tolist(), ascending)
            if band.is_one_symbol:
                batches = chain(
                    zip(queue.drain(band_id), repeat(True)),
                    zip(read_inputs(band_id), repeat(False)),
                )
            else:
                batches = self._settle(
                    band, queue.pop_all(band_id), self._joined(*read_inputs(band_id))
                )
            for tuples, induced in batches:
                inducing = _induction_mask(tuples, induced, ascending)
                rows = np.flatnonzero(
                    inducing
                    if band.is_one_symbol
                    else inducing & ~band.holds(tuples["before"])
                )
                values = labeler(tuples, rows)
                predecessors = self._predecessors(tuples, rows)
                predecessors["value"] = values
                queue.push(self._band_of(predecessors), predecessors)
                yield tuples, induced

    def _settle(
        self, band: "_Band", queued: np.ndarray, inputs: np.ndarray
    ) -> _Batches:
        """Yield a multi-symbol band as one sorted batch, including the predecessors induced within the band."""
        if len(queued) + len(inputs):
            in_band = self._chains_within(band, queued, inputs)
            tuples = self._joined(queued, in_band, inputs)
            order = np.argsort(band.places(tuples), kind="stable")
            yield tuples.take(order), order < len(queued) + len(in_band)

    def _chains_within(
        self, band: "_Band", queued: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Return the sorted predecessors induced within a band. Only equivalent suffixes share a value.

        Each suffix is ordered by the symbols along its chain, then by the chain's root tuple. Prefix doubling
        compares twice as many symbols in each step, so long chains cost little more than short ones.
        """

        def find_inducing_rows(tuples: np.ndarray, induced: bool) -> np.ndarray:
            return np.flatnonzero(
                band.holds(tuples["before"])
                & _induction_mask(tuples, induced, band.upward)
            )

        queued = queued.take(find_inducing_rows(queued, True))
        inputs = inputs.take(find_inducing_rows(inputs, False))
        n_roots = len(queued) + len(inputs)
        rows, offset = np.arange(n_roots), 0
        steps = [self._joined(queued, inputs)]
        successors = [rows]
        while len(rows):
            successors.append(offset + rows)
            offset += len(steps[-1])
            steps.append(self._predecessors(steps[-1], rows))
            rows = find_inducing_rows(steps[-1], True)

        tuples = self._joined(*steps)
        pointers = np.concatenate(successors)
        source_order = np.repeat(
            [0, 2, 1], [len(queued), len(inputs), len(tuples) - n_roots]
        )
        ranks = (band.places(tuples).astype(np.int64) * 3 + source_order) * (
            n_roots + 1
        )
        ranks[:n_roots] += _value_run_ids(steps[0]["value"], ranks[:n_roots])
        for _ in range(len(steps).bit_length()):
            ranks = np.unique(ranks, return_inverse=True)[1]
            ranks = ranks * len(ranks) + ranks[pointers]
            pointers = pointers[pointers]
        tuples["value"] = _LAST - 1 - ranks
        return tuples[n_roots:].take(np.lexsort((pointers[n_roots:], ranks[n_roots:])))

    def _predecessors(self, tuples: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the suffixes that start one position before those at ``rows``."""
        predecessors = tuples.take(rows)
        positions = predecessors["at"]
        unread = predecessors["unread"]
        carried = predecessors["carried"]
        positions -= 1
        for row in np.flatnonzero(unread == 0).tolist():
            carried[row], unread[row] = (
                self._text.read(
                    int(positions[row]) - _CARRIED_SYMBOLS, int(positions[row])
                ),
                _CARRIED_SYMBOLS,
            )
        unread -= 1
        predecessors["symbol"] = predecessors["before"]
        predecessors["before"] = carried[np.arange(len(predecessors)), unread]
        return predecessors

    def _tuples(self, start: int, stop: int, positions: np.ndarray) -> np.ndarray:
        lookbehind = sliding_window_view(
            self._text.read(start - _CARRIED_SYMBOLS - 1, stop), _CARRIED_SYMBOLS + 2
        )[positions - start]
        tuples = np.empty(len(positions), self._tuple)
        tuples["at"], tuples["value"], tuples["unread"] = (
            positions,
            _SEED,
            _CARRIED_SYMBOLS,
        )
        tuples["carried"], tuples["before"], tuples["symbol"] = (
            lookbehind[:, :-2],
            lookbehind[:, -2],
            lookbehind[:, -1],
        )
        return tuples

    def _band_of(self, tuples: np.ndarray) -> np.ndarray:
        symbols = tuples["symbol"]
        return (
            symbols
            if symbols.itemsize == 1
            else np.searchsorted(self._bounds, symbols, "right") - 1
        )

    def _joined(self, *batches: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            bytearray().join([batch.view(np.uint8) for batch in batches]), self._tuple
        )

    def _queue(self) -> PriorityQueue:
        return PriorityQueue(self._spill, self._tuple)


class _Band(NamedTuple):
    """The symbol range ``[low, high)`` and the direction of the sweep over it."""

    low: int
    high: int
    upward: bool

    @property
    def is_one_symbol(self) -> bool:
        return self.high - self.low == 1

    def holds(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols >= self.low) & (symbols < self.high)

    def places(self, tuples: np.ndarray) -> np.ndarray:
        sort_keys = (
            tuples["symbol"] - self.low
            if self.upward
            else self.high - 1 - tuples["symbol"]
        )
        return sort_keys.astype(np.min_scalar_type(self.high - self.low))


class _EquivalenceClassLabeler:
    """Assigns one class ID to suffixes that match up to the next seed: same symbol and same successor class."""

    def __init__(self) -> None:
        self._count, self._latest = 0, None

    def __call__(self, tuples: np.ndarray, rows: np.ndarray) -> np.ndarray:
        symbols = tuples["symbol"]
        successor_classes = tuples["value"]
        is_new_class = run_starts(symbols) | run_starts(successor_classes)
        is_new_class[0] = (symbols[0], successor_classes[0]) != self._latest
        class_ids = self._count + np.cumsum(is_new_class)
        self._count, self._latest = class_ids[-1], (symbols[-1], successor_classes[-1])
        tuples["value"] = class_ids
        return class_ids[rows]


class _LcpInducer:
    """Induces LCP lengths during one sweep.

    The LCP of two adjacent sorted suffixes with the same first byte is one plus the minimum LCP over the range
    between their successors. Only the first suffix of each batch needs a direct text comparison.
    """

    def __init__(self, text: Text, depth: int):
        self._text = text
        self._depth = depth
        self._latest = len(text) - 1
        self._least_since = np.zeros(256, np.uint8)

    def __call__(self, tuples: np.ndarray, rows: np.ndarray) -> np.ndarray:
        prefixes = np.array(
            [
                self._text.read(start, start + self._depth + 1)
                for start in (self._latest, int(tuples["at"][0]))
            ]
        )
        prefixes[:, -1] = SEPARATOR
        tuples["value"][:1], self._latest = _adjacent_lcp_lengths(prefixes), int(
            tuples["at"][-1]
        )
        lengths = np.append(tuples["value"].astype(np.uint8), np.uint8(self._depth))

        prev_symbols = tuples["before"][rows]
        order = np.argsort(prev_symbols, kind="stable")
        rows = rows[order]
        prev_symbols = prev_symbols[order]
        group_starts = np.flatnonzero(run_starts(prev_symbols))
        range_min = np.empty(len(rows), np.uint8)
        running_min = np.minimum.accumulate(lengths)
        range_min[1:] = np.minimum.reduceat(lengths, rows + 1)[:-1]
        range_min[group_starts] = np.minimum(
            running_min[rows[group_starts]],
            self._least_since[prev_symbols[group_starts]],
        )
        self._least_since = np.minimum(self._least_since, running_min[-1])
        self._least_since[prev_symbols[group_starts - 1]] = np.minimum.accumulate(
            lengths[::-1]
        )[::-1][rows[group_starts - 1] + 1]

        values = np.empty(len(rows), np.uint8)
        values[order] = np.minimum(range_min + 1, self._depth) * (
            prev_symbols != SEPARATOR
        )
        return values


def _zero_label(tuples: np.ndarray, rows: np.ndarray) -> int:
    return 0


def _adjacent_lcp_lengths(prefixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent byte rows. Every row must end in ``SEPARATOR``."""
    return ((prefixes[1:] != prefixes[:-1]) | (prefixes[1:] == SEPARATOR)).argmax(
        axis=1
    )


def _filter_by_mask(tuples: np.ndarray, mask: np.ndarray | bool) -> np.ndarray:
    return tuples if mask is True else tuples.take(np.flatnonzero(mask))


def _induction_mask(
    tuples: np.ndarray, induced: np.ndarray | bool, ascending: bool
) -> np.ndarray:
    """Flag the suffixes whose predecessor this sweep induces: L-type when ascending, S-type when descending."""
    symbols = tuples["symbol"]
    prev_symbols = tuples["before"]
    return (
        prev_symbols >= symbols
        if ascending
        else (prev_symbols < symbols) | ((prev_symbols == symbols) & induced)
    ) & (tuples["at"] > 0)


def _value_run_ids(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return run IDs that increase within each group whenever the value changes."""
    order = np.argsort(groups, kind="stable")
    run_ids = np.empty(len(values), np.int64)
    run_ids[order] = np.cumsum(run_starts(values[order]))
    return run_ids


def _make_pairs(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    pairs = np.empty(len(keys), _PAIR_DTYPE)
    pairs["key"], pairs["value"] = keys, values
    return pairs


def _sort_values_by_key(pairs: np.ndarray) -> np.ndarray:
    """Return the values sorted by key. Keys must be unique and span a small range."""
    keys = pairs["key"] - pairs["key"].min()
    slots = np.full(keys.max() + 1, -1)
    slots[keys] = pairs["value"]
    return slots[slots >= 0]

"""Grouping genetic algorithm for bin packing, as run on a single island.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (Journal of Heuristics, 1996). A packing
is an array mapping each item to its bin. Genes are whole bins, so a well-filled bin is inherited intact.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1

_INJECTED_BINS = 6
_DISSOLVED_BINS = 3


class PackingIsland:
    """Evolves packings of items with the given ``lengths``. Results are deterministic for a given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best fit with increasing noise in the item order.

        The first packing is plain best-fit decreasing, so the search result is never worse than that baseline.
        """
        empty_packing = np.full(len(self._lengths), UNPLACED)
        return [
            self.best_fit(empty_packing, noise)
            for noise in np.linspace(0, 0.5, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the best ``population_size`` packings and return the survivors in ascending order of cost.

        Each child replaces its base parent unless it has a higher cost.
        """
        population = sorted(
            packings, key=lambda bins: (self.cost(bins), bins.tobytes())
        )[:population_size]
        costs = [self.cost(bins) for bins in population]
        for first_idx, second_idx, donor_idx in self._random.integers(
            len(population), size=(n_children, 3)
        ).tolist():
            parent_idx = min(first_idx, second_idx, key=costs.__getitem__)
            child = self.best_fit(
                self.mutate(self.cross(population[parent_idx], population[donor_idx]))
            )
            if (cost := self.cost(child)) <= costs[parent_idx]:
                population[parent_idx], costs[parent_idx] = child, cost
        return [population[idx] for idx in np.argsort(costs, kind="stable")]

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, as uneven loads are closer to freeing a bin."""
        fill_ratios = self._loads(bins) / self._capacity
        return len(fill_ratios) - float(np.square(fill_ratios).mean())

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins and empty the ``parent`` bins that share their items."""
        is_selected = self._pick(self._capacity - self._loads(donor), _INJECTED_BINS)
        is_injected = is_selected[donor]
        has_conflict = np.zeros(parent.max() + 1, bool)
        has_conflict[parent[is_injected]] = True
        child = np.where(has_conflict[parent], UNPLACED, parent)
        child[is_injected] = len(has_conflict) + donor[is_injected]
        return child

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty a few underfilled bins, marking their items as unplaced."""
        loads = self._loads(bins)
        is_selected = self._pick(np.where(loads > 0, loads, np.inf), _DISSOLVED_BINS)
        return np.where(is_selected[bins], UNPLACED, bins)

    def best_fit(self, bins: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in. Bins are renumbered."""
        loads = self._loads(bins)
        items = np.flatnonzero(bins == UNPLACED)
        bins = np.append(np.cumsum(loads > 0) - 1, UNPLACED)[bins]
        weights = self._lengths[items] * (
            1 + noise * self._random.uniform(-1, 1, len(items))
        )
        items = items[np.argsort(-weights, kind="stable")]

        # Encode each bin as free_space * stride + bin_id, so one sorted integer list orders the bins by free space.
        free_space = self._capacity - loads[loads > 0]
        stride, n_bins = len(bins), len(free_space)
        open_bins = np.sort(
            (free_space * stride + np.arange(n_bins))[free_space > 0]
        ).tolist()
        assignments = []
        for scaled_length in (self._lengths[items] * stride).tolist():
            idx = bisect_left(open_bins, scaled_length)
            if idx < len(open_bins):
                entry = open_bins.pop(idx)
            else:
                entry = self._capacity * stride + n_bins
                n_bins = n_bins + 1
            assignments.append(entry % stride)
            insort(open_bins, entry - scaled_length)
        bins[items] = assignments
        return bins

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins - UNPLACED, self._lengths)[1:].astype(np.int64)

    def _pick(self, penalties: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` randomly sampled bins, favouring those with a low penalty."""
        count = min(int(self._random.integers(max_bins)) + 1, len(penalties))
        sort_keys = (penalties + 1) * (1 - self._random.random(len(penalties))) ** 0.25
        mask = np.zeros(len(penalties), bool)
        mask[np.argpartition(sort_keys, count - 1)[:count]] = True
        return mask

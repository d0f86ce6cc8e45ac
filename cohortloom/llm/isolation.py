"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

import math

import numpy as np


class IsolationForest:
    """Isolation forest with array-backed trees, where node ``i`` has children ``2i`` and ``2i + 1``.

    When a point is outside a node's training range, its remaining path length is discounted by the probability that
    it would have been isolated there. Otherwise, extreme outliers would score no higher than the sample's own
    extremes. The sample is jittered by ``resolution`` so that tiny deviations in a near-constant feature are not
    scored as extreme outliers.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int = 100,
        tree_size: int = 256,
        resolution: float = 0.0,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        size = min(tree_size, len(points))
        points = points + rng.uniform(-resolution, resolution, points.shape)
        self._height = math.ceil(math.log2(max(size, 2)))
        self._usual_length = _mean_path_length(max(size, 2))
        shape = trees, 2 << self._height
        self._feature = np.zeros(shape, np.int64)
        self._split = np.full(shape, np.inf)
        self._length = np.zeros(shape)
        self._centre = np.zeros(shape)
        self._radius = np.full(shape, np.inf)
        for tree in range(trees):
            self._grow(
                tree, 1, points[rng.choice(len(points), size, replace=False)], rng
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less; shorter paths score higher."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for feature, split, length, centre, radius in zip(
            self._feature, self._split, self._length, self._centre, self._radius
        ):
            nodes = np.ones(len(points), np.int64)
            reach_prob = np.ones(len(points))
            for _ in range(self._height + 1):
                values = points[rows, feature[nodes]]
                total_length += reach_prob * length[nodes]
                reach_prob *= 2 / (
                    1 + np.maximum(np.abs(values - centre[nodes]) / radius[nodes], 1)
                )
                nodes = 2 * nodes + (values > split[nodes])
        return 2 ** (-total_length / len(self._split) / self._usual_length)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        varying_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if not len(varying_features) or node >> self._height:
            self._length[tree, node] = _mean_path_length(len(points))
            return
        feature = rng.choice(varying_features)
        values, index = points[:, feature], (tree, node)
        low, high = values.min(), values.max()
        self._feature[index], self._split[index], self._length[index] = (
            feature,
            rng.uniform(low, high),
            1,
        )
        self._centre[index], self._radius[index] = (low + high) / 2, (high - low) / 2
        self._grow(tree, 2 * node, points[values <= self._split[index]], rng)
        self._grow(tree, 2 * node + 1, points[values > self._split[index]], rng)


def _mean_path_length(n_points: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))

"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): anomalies are isolated by few random splits."""

import numpy as np

NUM_TREES = 128
SAMPLES_PER_TREE = 256


class IsolationForest:
    """An ensemble of random trees fitted on the rows of `sample`, stored as array-backed complete binary trees.

    A standard forest cannot distinguish a point just outside the training range from one far outside it. Traversal
    therefore also stops when the split feature is outside the tree's sample range by more than the width of that
    range and by more than `resolution`. Had the point been in the sample, a split on that feature would more likely
    than not have isolated it.
    """

    def __init__(
        self,
        sample: np.ndarray,
        resolution: float = 0.0,
        num_trees: int = NUM_TREES,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        num_samples = min(SAMPLES_PER_TREE, len(sample))
        self._depth = max(1, (num_samples - 1).bit_length())
        self._typical_path = max(1.0, _expected_path_length(num_samples))
        shape = (num_trees, 2 << self._depth)
        self._feature = np.full(shape, -1)
        self._cut = np.zeros(shape)
        self._path = np.zeros(shape)
        self._limits = np.zeros((num_trees, 2, sample.shape[1]))
        for tree in range(num_trees if num_samples else 0):
            # Add jitter so that trees can split on near-constant features.
            subsample = rng.choice(sample, num_samples, replace=False)
            subsample = subsample + rng.uniform(
                -resolution / 2, resolution / 2, subsample.shape
            )
            width = np.ptp(subsample, axis=0)
            self._limits[tree] = (
                subsample.min(axis=0) - width,
                subsample.max(axis=0) + width,
            )
            self._grow(tree, 1, subsample, rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, higher for shorter paths. Inliers score about 0.5 or less."""
        rows = np.arange(len(points))
        total_path_lengths = np.zeros(len(points))
        for split_features, thresholds, path_lengths, (lower, upper) in zip(
            self._feature, self._cut, self._path, self._limits
        ):
            in_bounds = (lower <= points) & (points <= upper)
            nodes = np.ones(len(points), np.intp)
            for _ in range(self._depth):
                features = split_features[nodes]
                should_descend = (features >= 0) & in_bounds[rows, features]
                nodes = np.where(
                    should_descend,
                    2 * nodes + (points[rows, features] > thresholds[nodes]),
                    nodes,
                )
            total_path_lengths += path_lengths[nodes]
        return 2 ** (-total_path_lengths / len(self._path) / self._typical_path)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._depth or not len(splittable_features):
            self._path[tree, node] = depth + _expected_path_length(len(points))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._cut[tree, node], self._path[tree, node] = (
            feature,
            threshold,
            depth + 1,
        )
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def _expected_path_length(num_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_samples` points."""
    return 2 * sum(1 / count for count in range(2, num_samples + 1))

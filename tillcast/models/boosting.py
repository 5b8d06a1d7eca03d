"""Hyperparameters and array routines for histogram-based gradient-boosted trees.

Features are stored as bin indices, one array per feature. A split `(feature, threshold)` routes bins at or
above `threshold` to the right child. An unsplit node has a threshold greater than every bin index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for squared-error boosting. The defaults match the retail chain's demand model.

    A feature with more than `bins` values is discretized into that many quantiles. Calendar features are never binned.
    """

    trees: int = 500
    depth: int = 3
    rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    min_leaf_rows: float = 10
    leaf_l1: float = 0.1
    leaf_l2: float = 1.0
    seed: int = 42
    bins: int = 256

    def columns_by_tree(self, n_features: int) -> np.ndarray:
        """Sample the feature indices that each tree may split on."""
        shuffled = np.random.default_rng(self.seed).permuted(
            np.tile(np.arange(n_features), (self.trees, 1)), axis=1
        )
        return np.sort(
            shuffled[:, : max(1, int(n_features * self.column_sample))], axis=1
        )

    def leaf_steps(self, counts: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute regularized leaf values from row counts and residual sums, scaled by the learning rate."""
        return self.rate * self._shrunk(residuals) / self._weight(counts)

    def best_splits(
        self, counts: np.ndarray, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature, threshold and gain, from histograms of shape (node, feature, bin)."""
        # Only non-empty bins are candidate thresholds, and most bins of most features are empty.
        node, feature, _ = non_empty = np.nonzero(counts)
        left_counts, left_sums = (
            hist.cumsum(axis=2)[non_empty] - hist[non_empty]
            for hist in (counts, residuals)
        )
        total_counts, total_sums = (
            hist.sum(axis=2)[node, feature] for hist in (counts, residuals)
        )
        right_counts = total_counts - left_counts
        split_scores = self._score(left_counts, left_sums) + self._score(
            right_counts, total_sums - left_sums
        )
        gains = np.zeros(counts.shape)
        is_valid = np.minimum(left_counts, right_counts) >= self.min_leaf_rows
        gains[non_empty] = np.where(
            is_valid, split_scores - self._score(total_counts, total_sums), 0.0
        )
        gains = gains.reshape(len(counts), -1)
        features, thresholds = np.divmod(gains.argmax(axis=1), counts.shape[2])
        best_gains = gains.max(axis=1)
        return (
            features,
            np.where(best_gains > 0, thresholds, counts.shape[2]),
            best_gains,
        )

    def _shrunk(self, residuals: np.ndarray) -> np.ndarray:
        return residuals - np.minimum(
            np.maximum(residuals, -self.leaf_l1), self.leaf_l1
        )

    def _weight(self, counts: np.ndarray) -> np.ndarray:
        return counts + max(self.leaf_l2, 1e-9)

    def _score(self, counts: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        return self._shrunk(residuals) ** 2 / self._weight(counts)


def init_root_nodes(n_rows: int) -> np.ndarray:
    return np.zeros(n_rows, np.uint16)


def route_to_children(
    values: Sequence[np.ndarray],
    nodes: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return each row's child node index, given the split of each node at the current level."""
    children = nodes * 2
    for node, (feature, threshold) in enumerate(
        zip(features.tolist(), thresholds.tolist())
    ):
        children += (nodes == node) & (values[feature] >= threshold)
    return children

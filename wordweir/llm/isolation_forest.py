"""An isolation forest (Liu, Ting and Zhou, 2008) for features scaled to [0, 1]."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Random-split trees stored in heap order; points with short path lengths are anomalies.

    Thresholds are drawn from a node's full bounds rather than from the range of its samples, so a
    forest trained only on inliers can also isolate values outside the training range.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int = 200,
        points_per_tree: int = 256,
        max_depth: int = 8,
        seed: int = 0,
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        n_splits = 2**max_depth - 1
        n_features = points.shape[1]
        sample_size = min(points_per_tree, len(points))
        # Leaves and their descendants keep infinite thresholds, so points go left to the last level.
        features = np.zeros((n_trees, n_splits), np.int64)
        thresholds = np.full((n_trees, n_splits), np.inf)
        path_lengths = np.zeros((n_trees, 2**max_depth))

        def build_subtree(
            tree: int,
            node: int,
            node_points: np.ndarray,
            low: np.ndarray,
            high: np.ndarray,
        ) -> None:
            depth = (node + 1).bit_length() - 1
            if len(node_points) <= 1 or depth == max_depth:
                leftmost_leaf = ((node + 1) << (max_depth - depth)) - 2**max_depth
                path_lengths[tree, leftmost_leaf] = depth + _average_path_length(
                    len(node_points)
                )
                return
            feature = features[tree, node] = rng.integers(n_features)
            threshold = thresholds[tree, node] = rng.uniform(
                low[feature], high[feature]
            )
            feature_mask = np.arange(n_features) == feature
            goes_right = node_points[:, feature] >= threshold
            build_subtree(
                tree,
                2 * node + 1,
                node_points[~goes_right],
                low,
                np.where(feature_mask, threshold, high),
            )
            build_subtree(
                tree,
                2 * node + 2,
                node_points[goes_right],
                np.where(feature_mask, threshold, low),
                high,
            )

        for tree in range(n_trees):
            sample = points[rng.choice(len(points), sample_size, replace=False)]
            build_subtree(tree, 0, sample, np.zeros(n_features), np.ones(n_features))
        return cls(
            features,
            thresholds,
            path_lengths,
            max(_average_path_length(sample_size), 1.0),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from near 0 for inliers to 1 for immediately isolated points."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(points), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values >= self.thresholds[trees, nodes])
        return 2 ** (
            -self.path_lengths[trees, nodes - n_splits].mean(axis=1) / self.usual_path
        )


def _average_path_length(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Training hyperparameters. A split needs `min_leaf_rows` on each side, and `l2` regularises leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """Complete binary trees, one per array row, in heap order: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over rows and trees, one level per step."""
        n_trees, n_splits = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return `bins` - 1 ascending edges, each midway between two adjacent values, padded with infinity.

    Half are quantiles. The rest are evenly spaced, so that rare outlying values also get an edge.
    """
    distinct = np.unique(column).astype(np.float64)
    fractions = np.arange(1, bins // 2) / (bins // 2)
    candidates = np.concatenate(
        [np.quantile(column, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    edges = np.unique(midpoints[np.searchsorted(distinct, candidates, "right") - 1])
    return np.pad(edges, (0, bins - 1 - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    bin_offsets = nodes * params.bins
    total_bins = n_nodes * params.bins
    histograms = np.array(
        [
            [np.bincount(bin_offsets + column, w, total_bins) for column in binned]
            for w in (gradient, hessian, None)
        ]
    )
    left = (
        histograms.reshape(3, len(binned), n_nodes, params.bins)
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]
    right = total - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(total), -np.inf
    ).reshape(n_nodes, -1)
    feature, last_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, last_bin, params.bins - 1
    )


def fit_forest(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising logistic loss on labels in [0, 1]. With no training rows, it always predicts 1."""
    n_leaves = 1 << params.depth
    features = np.zeros((params.trees, n_leaves - 1), np.int64)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((params.trees, n_leaves))
    if not len(labels):
        return Forest(np.inf, features, thresholds, leaves)

    edges = np.array(
        [
            np.append(_compute_bin_edges(column, params.bins), np.inf)
            for column in values.T
        ]
    )
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    bias = float(np.log((labels.sum() + 0.25) / ((1 - labels).sum() + 0.25)))
    rows = np.arange(len(labels))
    margins = np.full(len(labels), bias)
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(params.depth):
            feature, last_bin = _find_best_splits(
                binned, nodes, n_nodes, gradient, hessian, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, last_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], rows] > last_bin[nodes])
        step = np.bincount(nodes, gradient, n_leaves) / (
            np.bincount(nodes, hessian, n_leaves) + params.l2
        )
        leaves[tree] = -params.learning_rate * step
        margins += leaves[tree, nodes]
    return Forest(bias, features, thresholds, leaves)

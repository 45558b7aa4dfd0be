"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tidymart.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A value above the threshold goes right. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, traversing all trees for all samples one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin that goes left, given (node, feature, bin) histograms."""
    left_gradient = gradients.cumsum(axis=2)
    left_hessian = hessians.cumsum(axis=2)
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_gradient**2 / (left_hessian + l2) + right_gradient**2 / (
        right_hessian + l2
    )
    gains = (scores - scores[..., -1:]).reshape(len(scores), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), scores.shape[2])
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, scores.shape[2] - 1)


def fit_forest(
    samples: np.ndarray,
    targets: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 4,
    n_bins: int = 128,
    learning_rate: float = 0.2,
    l2: float = 1.0,
    feature_fraction: float = 0.5,
) -> Forest:
    """Fit 0/1 targets by Newton boosting of the logistic loss. With no samples, class 1 has probability 1.

    Each tree uses a seeded random ``feature_fraction`` of the features, so that no single feature dominates.
    """
    if not len(samples):
        return Forest(
            np.inf, np.zeros((0, 0), np.intp), np.zeros((0, 0)), np.zeros((0, 1))
        )
    edges = np.array([_bin_edges(values, n_bins) for values in samples.T])
    bins = np.array(
        [
            np.searchsorted(upper, values)
            for upper, values in zip(edges, samples.T, strict=True)
        ]
    )
    prior = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
    shape = n_trees, 2**depth - 1
    forest = Forest(
        prior, np.zeros(shape, np.intp), np.zeros(shape), np.zeros((n_trees, 2**depth))
    )

    logits = np.full(len(samples), prior)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predicted = sigmoid(logits)
        grad_hess = predicted - targets, predicted * (1 - predicted)
        feature_ids = rng.permutation(len(bins))[
            : max(1, round(feature_fraction * len(bins)))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            hist_idx = nodes * n_bins + bins[feature_ids]
            hists = np.array(
                [
                    [np.bincount(idx, stat, n_nodes * n_bins) for idx in hist_idx]
                    for stat in grad_hess
                ]
            )
            best, split_bin = _find_best_splits(
                *hists.reshape(2, len(feature_ids), n_nodes, n_bins).swapaxes(1, 2), l2
            )
            feature = feature_ids[best]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        gradient, hessian = (np.bincount(nodes, stat, 2**depth) for stat in grad_hess)
        forest.leaves[tree] = -learning_rate * gradient / (hessian + l2)
        logits += forest.leaves[tree, nodes]
    return forest

"""Gradient-boosted trees with logistic loss (Friedman, 2001).

The trees are oblivious: all nodes at a level share the same split. Evaluating a tree takes only a few vectorized
comparisons and one table lookup, which lets a task score millions of DOM nodes in NumPy.
"""

from typing import NamedTuple

import numpy as np

BINS = 32
# Fraction of features sampled as split candidates at each level.
FEATURE_FRACTION = 0.3
L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """Oblivious tree ensemble. Level ``j`` of tree ``i`` splits on ``features[i, j]`` at ``thresholds[i, j]``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        scores = np.zeros(feature_matrix.shape[1], np.float32)
        for features, thresholds, leaves in zip(*self):
            leaf_ids = np.zeros(
                feature_matrix.shape[1], np.min_scalar_type(len(leaves))
            )
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
            scores += leaves.take(leaf_ids)
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    rate: float,
) -> BoostedTrees:
    """Fit the ensemble with Newton boosting, using gradient histograms over quantile-binned features."""
    edges = np.quantile(
        feature_matrix, np.linspace(0, 1, BINS)[:-1], axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(row_edges, row)
            for row_edges, row in zip(edges, feature_matrix)
        ],
        np.uint8,
    )
    model = BoostedTrees(
        np.zeros((num_trees, depth), int),
        np.zeros((num_trees, depth), np.float32),
        np.zeros((num_trees, 2**depth), np.float32),
    )
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-scores))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        # Skip samples with near-zero residuals, which contribute almost nothing to the histograms.
        active = np.flatnonzero(np.abs(residuals) > 1e-3)
        active_bins, leaf_ids = bins[:, active], np.zeros(len(labels), np.intp)
        for level in range(depth):
            candidates = rng.choice(
                len(feature_matrix),
                max(int(FEATURE_FRACTION * len(feature_matrix)), 1),
                replace=False,
            )
            histogram_args = (
                leaf_ids[active] * BINS,
                residuals[active],
                hessians[active],
                2**level,
            )
            gains = np.array(
                [
                    _split_gains(active_bins[feature], *histogram_args)
                    for feature in candidates
                ]
            )
            best, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            model.features[tree, level], model.thresholds[tree, level] = (
                candidates[best],
                edges[candidates[best], split_bin],
            )
            leaf_ids = 2 * leaf_ids + (bins[candidates[best]] > split_bin)
        steps = np.bincount(leaf_ids, residuals, 2**depth) / (
            np.bincount(leaf_ids, hessians, 2**depth) + L2_REGULARIZATION
        )
        model.leaves[tree] = rate * steps
        scores += model.leaves[tree][leaf_ids]
    return model


def _split_gains(
    bins: np.ndarray,
    offsets: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_leaves: int,
):
    """Compute the gain of splitting after each bin of one feature, summed over all leaves."""
    offsets = offsets + bins
    residual_sums, hessian_sums = (
        np.bincount(offsets, weights, num_leaves * BINS)
        .reshape(num_leaves, BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    left = residual_sums**2 / (hessian_sums + L2_REGULARIZATION)
    right = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + L2_REGULARIZATION
    )
    return (left + right).sum(axis=0)[:-1]

"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of dense rows."""

from typing import NamedTuple

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
NUM_BINS = 32
LEARNING_RATE = 0.25

# L2 penalty on leaf values, and the minimum log-likelihood gain required to split a node.
L2_REGULARIZATION = 2.0
MIN_SPLIT_GAIN = 3.0


class Forest(NamedTuple):
    """Complete trees in heap order, one per array row. Samples above a threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each feature row."""
        total = np.full(len(rows), self.bias)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(*self[1:], strict=True):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            total += leaves[nodes - len(features)]
        return total


class Classifier(NamedTuple):
    """A forest and the isotonic calibration curve that maps its margins to probabilities."""

    forest: Forest
    margins: np.ndarray
    probabilities: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each feature row."""
        return np.interp(self.forest.margins(rows), self.margins, self.probabilities)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges between distinct values. The last edge is infinite."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, NUM_BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-hand bin of the highest-gain split for each node."""
    hist_indices = nodes * NUM_BINS + bins

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = np.stack(
            [np.bincount(idx, weights, num_nodes * NUM_BINS) for idx in hist_indices]
        )
        return (
            sums.reshape(len(bins), num_nodes, NUM_BINS)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    def leaf_gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + L2_REGULARIZATION) / 2

    grad = cumulative_histogram(gradients)
    hess = cumulative_histogram(hessians)
    total_grad = grad[..., -1:]
    total_hess = hess[..., -1:]
    gains = leaf_gain(grad, hess) + leaf_gain(total_grad - grad, total_hess - hess)
    gains = (gains - leaf_gain(total_grad, total_hess)).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(
        gains.max(axis=1) >= MIN_SPLIT_GAIN, split_bins, NUM_BINS - 1
    )


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit boosted trees on the logistic loss, using Newton steps and binned features."""
    edges = np.stack([_compute_bin_edges(values) for values in rows.T])
    bins = np.stack(
        [np.searchsorted(*feature) for feature in zip(edges, rows.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_splits = 2**TREE_DEPTH - 1
    forest = Forest(
        bias,
        np.zeros((NUM_TREES, num_splits), int),
        np.zeros((NUM_TREES, num_splits)),
        np.zeros((NUM_TREES, num_splits + 1)),
    )
    margins = np.full(len(rows), bias)
    for tree in range(NUM_TREES):
        predicted = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for num_nodes in 2 ** np.arange(TREE_DEPTH):
            features, split_bins = _find_best_splits(
                bins, nodes, num_nodes, gradients, hessians
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        grad, hess = (
            np.bincount(nodes, stat, num_splits + 1) for stat in (gradients, hessians)
        )
        forest.leaves[tree] = LEARNING_RATE * grad / (hess + L2_REGULARIZATION)
        margins += forest.leaves[tree, nodes]
    return forest


def fit_isotonic_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression curve with the pool adjacent violators algorithm.

    Returns one point per pool: its mean margin and its fraction of positive labels.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse, labels, len(distinct))
    pools = []
    for pool in np.stack([counts, positives, counts * distinct], axis=1):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, margin_sums = np.array(pools or [[1.0, 0.0, 0.0]]).T
    return margin_sums / sizes, positives / sizes


def fit_classifier(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> Classifier:
    """Fit a forest on all rows and calibrate it on out-of-fold margins.

    If the training set is empty, every score is 0.
    """
    oof_margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        holdout = folds == fold
        oof_margins[holdout] = fit_forest(rows[~holdout], labels[~holdout]).margins(
            rows[holdout]
        )
    return Classifier(
        fit_forest(rows, labels), *fit_isotonic_curve(oof_margins, labels)
    )

"""Gradient-boosted trees for binary classification, with isotonic score calibration."""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32
# Added to each node's Hessian sum so that a few samples cannot produce an extreme leaf value.
L2_REGULARIZATION = 1.0


class TreeEnsemble(NamedTuple):
    """Complete binary trees indexed by (tree, node).

    The root is node 1, and the children of node n are 2n and 2n + 1.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        num_trees, num_leaves = self.leaves.shape
        tree_ids = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return self.prior + self.leaves[tree_ids, nodes - num_leaves].sum(1)


class CalibrationCurve(NamedTuple):
    """A monotonically increasing, piecewise linear mapping from margins to positive rates."""

    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each margin."""
        return np.interp(margins, self.margins, self.rates)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> TreeEnsemble:
    """Fit trees by Newton boosting on logistic loss, finding splits from quantile histograms."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (num_trees, 2**depth)
    ensemble = TreeEnsemble(
        prior, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    flat_bins = binned + np.arange(len(bin_edges)) * NUM_BINS
    margins = np.full(len(samples), prior)
    for tree_id in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            features, bins = _find_best_splits(
                flat_bins, nodes, num_nodes, residuals, hessians
            )
            ensemble.features[tree_id, num_nodes : 2 * num_nodes] = features
            ensemble.thresholds[tree_id, num_nodes : 2 * num_nodes] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                binned[np.arange(len(samples)), features[nodes]] > bins[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        ensemble.leaves[tree_id] = (
            learning_rate * residual_sum / (hessian_sum + L2_REGULARIZATION)
        )
        margins += ensemble.leaves[tree_id, nodes]
    return ensemble


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> CalibrationCurve:
    """Fit an isotonic calibration curve with the pool adjacent violators algorithm (PAVA).

    Each pool contributes one point: its mean margin and its positive rate.
    """
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, np.bincount(inverse, labels), unique_margins * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positive_counts, margin_sums = np.transpose(pools)
    return CalibrationCurve(margin_sums / sizes, positive_counts / sizes)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute bin edges from quantiles of distinct values, so sparse features still get bins."""
    quantiles = np.linspace(0, 1, NUM_BINS - 1, endpoint=False)
    values = np.unique(column) if len(column) else [0]
    return np.append(np.quantile(values, quantiles, method="lower"), np.inf)


def _find_best_splits(
    flat_bins, nodes, num_nodes, residuals, hessians
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    A node is split only if the gain exceeds the best expected by chance from this many candidates.
    """
    num_features = flat_bins.shape[1]
    hist_indices = (flat_bins + nodes[:, None] * num_features * NUM_BINS).ravel()
    left_residual, left_hessian = (
        np.bincount(
            hist_indices,
            np.repeat(weights, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        .reshape(num_nodes, num_features, NUM_BINS)
        .cumsum(2)
        for weights in (residuals, hessians)
    )
    right_gains = (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + L2_REGULARIZATION
    )
    gains = left_residual**2 / (left_hessian + L2_REGULARIZATION) + right_gains
    gains[..., -1] += np.log(num_features * NUM_BINS)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(1), NUM_BINS)

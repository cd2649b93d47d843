"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Model size and regularization against label noise. A split's log-likelihood gain must exceed ``min_gain``."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array.

    Node ``n`` routes values above its threshold to node ``2n + 2`` and the rest to ``2n + 1``. Unsplit nodes
    have an infinite threshold, so all paths have the same depth and traversal can be vectorized.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row, traversing all trees for all rows one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        rows = np.arange(len(inputs))[:, None]
        trees = np.arange(num_trees)
        nodes = np.zeros((len(inputs), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges as midpoints between distinct values near the quantiles. Unused bins get infinity."""
    edges = np.full(num_bins, np.inf)
    if len(distinct := np.unique(values)) > 1:
        quantiles = np.quantile(
            values, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_indices = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, ...]:
    """Return each node's best split feature and the last bin of its left child, from (node, feature, bin) histograms."""

    def leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + settings.l2) / 2

    left = gradients.cumsum(axis=2), hessians.cumsum(axis=2)
    parent = left[0][:, :, -1:], left[1][:, :, -1:]
    gains = (
        leaf_gain(*left)
        + leaf_gain(parent[0] - left[0], parent[1] - left[1])
        - leaf_gain(*parent)
    ).reshape(len(gradients), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, split_bins, settings.bins - 1
    )


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a model to 0/1 labels using Newton steps on the logistic loss. With no training rows, it predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, settings.bins) for column in inputs.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, inputs.T)
        ]
    )
    num_internal_nodes = 2**settings.depth - 1
    rows = np.arange(len(labels))
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((settings.trees, num_internal_nodes)),
        leaves=np.zeros((settings.trees, num_internal_nodes + 1)),
    )

    def build_histograms(
        weights: np.ndarray, bin_indices: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(column, weights, num_nodes * settings.bins)
                for column in bin_indices
            ]
        )
        return sums.reshape(len(bin_indices), num_nodes, settings.bins).swapaxes(0, 1)

    margins = np.full(len(labels), model.base)
    for tree in range(settings.trees):
        probabilities = _sigmoid(margins)
        gradients = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in (2**level for level in range(settings.depth)):
            bin_indices = binned + nodes * settings.bins
            histograms = build_histograms(
                gradients, bin_indices, num_nodes
            ), build_histograms(hessians, bin_indices, num_nodes)
            features, split_bins = _find_best_splits(*histograms, settings)
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        newton_steps = np.bincount(nodes, gradients, num_internal_nodes + 1) / (
            np.bincount(nodes, hessians, num_internal_nodes + 1) + settings.l2
        )
        model.leaves[tree] = settings.learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model

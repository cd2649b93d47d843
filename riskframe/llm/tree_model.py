"""A tree-structured conditional random field (CRF), with exact marginals by sum-product message passing.

Each node takes one of a few states. Its features define a unary potential for each state, and each edge has a
pairwise potential for each pair of parent and child states. Trees are processed in batches, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class Trees:
    """A forest stored as each node's parent index (-1 for roots) and parent edge type. Parents precede children.

    Feature ``features[i]`` is active for node ``owners[i]``.
    """

    parents: np.ndarray
    edge_kinds: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        depths = []
        for parent in self.parents.tolist():
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        return np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``logits`` along the first axis."""
    max_logit = logits.max(axis=0)
    weights = np.exp(logits - max_logit)
    total = weights.sum(axis=0)
    return weights / total, max_logit + np.log(total)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``unary`` indexed by (state, feature), ``pairwise`` by (child state, parent state, edge type)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return node marginals by (state, node) and edge marginals (0 for roots) by (state, parent state, node)."""
        num_states = len(self.unary)
        num_nodes = len(trees.parents)
        subtree_scores = np.array(
            [
                np.bincount(trees.owners, weights[trees.features], num_nodes)
                for weights in self.unary
            ],
            float,
        )
        edge_probs = np.zeros((num_states, num_states, num_nodes))
        roots, *child_levels = trees.levels
        # Upward pass: marginalize out each node, send the message to its parent, and store P(state | parent state).
        for nodes in reversed(child_levels):
            joint = (
                self.pairwise[:, :, trees.edge_kinds[nodes]]
                + subtree_scores[:, None, nodes]
            )
            edge_probs[:, :, nodes], messages = _softmax_with_logsumexp(joint)
            for state_scores, message in zip(subtree_scores, messages):
                np.add.at(state_scores, trees.parents[nodes], message)
        # Downward pass: weight those conditionals by the parent's belief, which includes all remaining evidence.
        beliefs = np.zeros((num_states, num_nodes))
        beliefs[:, roots] = _softmax_with_logsumexp(subtree_scores[:, roots])[0]
        for nodes in child_levels:
            edge_probs[:, :, nodes] *= beliefs[None, :, trees.parents[nodes]]
            beliefs[:, nodes] = edge_probs[:, :, nodes].sum(axis=1)
        return beliefs, edge_probs


def fit_tree_model(
    trees: Trees,
    labels: np.ndarray,
    num_states: int,
    num_edge_types: int,
    steps: int = 80,
    lr: float = 0.15,
    l2: float = 0.5,
) -> TreeModel:
    """Maximize the L2-regularized log-likelihood with Adam. The data gradient is observed minus expected counts."""
    num_features = trees.features.max() + 1
    children = np.flatnonzero(trees.parents >= 0)
    model = TreeModel(
        np.zeros((num_states, num_features)),
        np.zeros((num_states, num_states, num_edge_types)),
    )
    node_targets = np.eye(num_states)[:, labels]
    edge_targets = np.zeros((num_states, num_states, len(labels)))
    edge_targets[labels[children], labels[trees.parents[children]], children] = 1
    one_hot_types = np.eye(num_edge_types)[trees.edge_kinds]
    moments = [
        np.zeros((2, *weights.shape)) for weights in (model.unary, model.pairwise)
    ]
    for step in range(1, steps + 1):
        beliefs, edge_probs = model.marginals(trees)
        unary_grad = np.array(
            [
                np.bincount(trees.features, row[trees.owners], num_features)
                for row in node_targets - beliefs
            ]
        )
        gradients = (
            unary_grad - l2 * model.unary,
            (edge_targets - edge_probs) @ one_hot_types - l2 * model.pairwise,
        )
        for weights, gradient, (mean, mean_sq) in zip(
            (model.unary, model.pairwise), gradients, moments
        ):
            mean += (1 - _ADAM_BETAS[0]) * (gradient - mean)
            mean_sq += (1 - _ADAM_BETAS[1]) * (gradient**2 - mean_sq)
            weights += (
                lr
                * mean
                / (1 - _ADAM_BETAS[0] ** step)
                / (np.sqrt(mean_sq / (1 - _ADAM_BETAS[1] ** step)) + 1e-8)
            )
    return model

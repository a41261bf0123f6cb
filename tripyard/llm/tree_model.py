"""A tree-structured conditional random field (CRF) with binary node labels.

A node's potential is the sum of its feature weights, and each edge type has a potential for every
pair of parent and child labels. On a tree, one upward and one downward pass of sum-product belief
propagation give the exact marginals (Pearl, 1988). Trees are processed in batches, level by level.
"""

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

NUM_FEATURES = 1 << 16
NUM_EDGE_TYPES = 2

_LEARNING_RATE = 0.3
_PENALTY = 0.02


class Trees(NamedTuple):
    """A batch of trees. ``parents`` (-1 for a root), ``edge_kinds`` (type of the parent edge) and
    ``features`` are indexed by node. ``levels`` holds the non-root node indices by depth.
    """

    parents: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]


def group_nodes_by_depth(parents: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at depth 1, 2 and so on. Parents must precede their children."""
    depths = []
    for parent in parents.tolist():
        depths.append(0 if parent < 0 else depths[parent] + 1)
    return np.split(np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths)))[
        1:-1
    ]


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``weights`` by feature, and ``edges`` by type, parent and child label."""

    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, batches: list[tuple[Trees, np.ndarray]], steps: int) -> "TreeModel":
        """Maximize the L2-regularized log-likelihood with AdaGrad, using one batch per step."""
        model = cls(np.zeros(NUM_FEATURES), np.zeros((NUM_EDGE_TYPES, 2, 2)))
        params = (model.weights, model.edges)
        accumulators = [np.full_like(param, 1e-2) for param in params]
        for trees, labels in islice(cycle(batches), steps):
            for param, accumulator, grad in zip(
                params, accumulators, model._ascent(trees, labels)
            ):
                grad -= _PENALTY * param
                accumulator += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return each node's marginal probability of the positive label."""
        return _sigmoid(self._beliefs(trees)[1])

    def _beliefs(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log odds given only its subtree, and given its whole tree."""
        edges = self.edges[trees.edge_kinds]
        subtree_beliefs = self.weights[trees.features].sum(axis=1)
        upward_messages = np.zeros_like(subtree_beliefs)
        for nodes in reversed(trees.levels):
            upward_messages[nodes] = _compute_message(
                edges[nodes], subtree_beliefs[nodes]
            )
            np.add.at(subtree_beliefs, trees.parents[nodes], upward_messages[nodes])
        beliefs = subtree_beliefs.copy()
        for nodes in trees.levels:
            cavity_beliefs = beliefs[trees.parents[nodes]] - upward_messages[nodes]
            beliefs[nodes] += _compute_message(
                edges[nodes].swapaxes(1, 2), cavity_beliefs
            )
        return subtree_beliefs, beliefs

    def _ascent(
        self, trees: Trees, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients: observed minus expected counts of features and of label pairs."""
        subtree_beliefs, beliefs = self._beliefs(trees)
        probs = _sigmoid(beliefs)
        residuals = np.repeat(labels - probs, trees.features.shape[1])

        children = np.flatnonzero(trees.parents >= 0)
        parents = trees.parents[children]
        kinds = trees.edge_kinds[children]
        cond_prob = _sigmoid(
            subtree_beliefs[children, None] + np.diff(self.edges)[kinds, :, 0]
        )
        edge_grad = np.zeros_like(self.edges)
        np.add.at(edge_grad, (kinds, labels[parents], labels[children]), 1)
        expected = _binary_distribution(probs[parents])[
            ..., None
        ] * _binary_distribution(cond_prob)
        np.subtract.at(edge_grad, kinds, expected)
        return np.bincount(trees.features.ravel(), residuals, NUM_FEATURES), edge_grad


def _compute_message(edges: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Marginalize out the sender's label, which is the last axis of ``edges``."""
    totals = np.logaddexp(edges[..., 0], edges[..., 1] + log_odds[:, None])
    return totals[:, 1] - totals[:, 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _binary_distribution(probs: np.ndarray) -> np.ndarray:
    return np.stack([1 - probs, probs], axis=-1)

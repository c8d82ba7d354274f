"""Tree-structured conditional random field with exact inference by sum-product message passing.

Each node's features define a table of log-potentials over (parent state, node state). Trees are
processed in batches, one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lintel.llm.arrays import RaggedArray, run_offsets


@dataclass(frozen=True)
class TreeBatch:
    """A batch of trees stored as flat node arrays.

    Attributes:
        parents: each node's parent index. Roots use -1, a virtual parent fixed in state 0.
        depths: each node's depth, which must be greater than its parent's.
        kinds: each node's row index into ``features``.
        features: the feature indices for each node kind; at least one per kind.
    """

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: RaggedArray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's log-potential table, given one table of ``weights`` per feature."""
        kind_potentials = np.add.reduceat(
            weights[self.features.values], self.features.offsets[:-1]
        )
        return kind_potentials[self.kinds]

    def edge_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's marginals over (parent state, node state), given the whole tree."""
        potentials = self.potentials(weights)
        order = np.argsort(self.depths, kind="stable")
        levels = np.split(order, run_offsets(self.depths[order])[1:-1])

        # Upward pass: accumulate the log-messages from each node's children.
        child_messages = np.zeros((len(order) + 1, weights.shape[1]))
        conditionals = np.empty_like(potentials)
        for level in reversed(levels):
            log_joint = potentials[level] + child_messages[level, None, :]
            message = np.logaddexp.reduce(log_joint, axis=2)
            conditionals[level] = np.exp(log_joint - message[..., None])
            np.add.at(child_messages, self.parents[level], message)

        # Downward pass: a parent's belief already includes all evidence outside the child's subtree.
        beliefs = np.zeros_like(child_messages)
        marginals = np.empty_like(potentials)
        beliefs[-1, 0] = 1
        for level in levels:
            marginals[level] = (
                beliefs[self.parents[level], :, None] * conditionals[level]
            )
            beliefs[level] = marginals[level].sum(axis=1)
        return marginals

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient: expected minus observed feature counts."""
        residuals = self.edge_marginals(weights)
        residuals[
            np.arange(len(states)), np.append(states, 0)[self.parents], states
        ] -= 1
        kind_residuals = np.zeros((len(self.features), *weights.shape[1:]))
        np.add.at(kind_residuals, self.kinds, residuals)
        gradient = np.zeros_like(weights)
        np.add.at(
            gradient, self.features.values, kind_residuals[self.features.owners()]
        )
        return gradient


def fit_weights(
    batches: Sequence[tuple[TreeBatch, np.ndarray]],
    n_features: int,
    n_states: int,
    epochs: int = 10,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Fit weights with AdaGrad to maximize the likelihood of labeled (trees, states) batches.

    Returns the weights averaged over the final epoch, to reduce sensitivity to the last few batches.
    """
    weights = np.zeros((n_features, n_states, n_states))
    squared_grad_sum = np.ones_like(weights)
    mean_weights = np.zeros_like(weights)
    for epoch in range(epochs):
        for trees, states in batches:
            gradient = trees.gradient(weights, states) + l2_penalty * weights
            squared_grad_sum += gradient**2
            weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
            if epoch == epochs - 1:
                mean_weights += weights / len(batches)
    return mean_weights

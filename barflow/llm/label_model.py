"""A generative label model for weak supervision with noisy labelling functions (Ratner et al., 2016).

Each labelling function (LF) either fires or abstains. Given the latent class, its vote may depend on one other LF:
its parent in a maximum spanning forest of pairwise dependencies (Chow and Liu, 1968). This avoids double-counting
correlated LFs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.1

# Minimum normalized mutual information, conditional on the class, required to add an edge between two LFs.
# Weaker edges would let the model explain away the agreement it needs to infer the class.
_MIN_DEPENDENCE = 0.2


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``joint[y, a, b, i, j]`` is P(class = y, LF i votes a, LF j votes b)."""

    joint: np.ndarray
    parents: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds of class 1 for each row of binary votes."""
        lf_indices = np.arange(len(self.parents))
        prior = self.joint[..., 0, 0].sum(axis=(1, 2))
        parent_joint = self.joint[..., lf_indices, self.parents]
        # A root is its own parent and depends only on the class.
        parent_joint = np.where(
            self.parents == lf_indices,
            parent_joint.sum(axis=2, keepdims=True),
            parent_joint,
        )
        log_probs = np.log(parent_joint / parent_joint.sum(axis=1, keepdims=True))
        log_likelihood_ratios = (log_probs[1] - log_probs[0])[
            votes, votes[:, self.parents], lf_indices
        ]
        return np.log(prior[1] / prior[0]) + log_likelihood_ratios.sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return P(class = 1 | LF fires) for each LF."""
        fire_probs = self.joint[:, 1, 1].diagonal(axis1=1, axis2=2)
        return fire_probs[1] / fire_probs.sum(axis=0)

    def dependence(self) -> np.ndarray:
        """Return each LF pair's mutual information given the class, normalized by the larger of their entropies."""
        return _normalized_mutual_information(self.joint)


def fit_label_model(
    votes: np.ndarray,
    weights: np.ndarray,
    beliefs: np.ndarray,
    known: np.ndarray,
    iterations: int = 25,
) -> LabelModel:
    """Fit a label model to weighted rows of votes using expectation-maximisation.

    `beliefs` holds the initial probabilities of class 1. These stay fixed for rows where `known` is true.
    """
    one_hot = np.stack([1 - votes, votes]).astype(np.float64)
    for _ in range(iterations):
        weighted_posteriors = np.stack([1 - beliefs, beliefs]) * weights
        joint = (
            np.einsum(
                "yn,ani,bnj->yabij",
                weighted_posteriors,
                one_hot,
                one_hot,
                optimize=True,
            )
            + _SMOOTHING
        )
        joint /= joint.sum(axis=(0, 1, 2))
        model = LabelModel(
            joint, _spanning_forest(_normalized_mutual_information(joint))
        )
        beliefs = np.where(known, beliefs, logistic(model.log_odds(votes)))
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _normalized_mutual_information(joint: np.ndarray) -> np.ndarray:
    p_i, p_j, prior = (joint.sum(axis=axes, keepdims=True) for axes in (2, 1, (1, 2)))
    independent_joint = p_i * p_j / prior
    entropies = -(p_i * np.log(p_i / prior)).sum(axis=(0, 1, 2))[:, 0]
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 1, 2))
    return mutual_info / np.maximum.outer(entropies, entropies)


def _spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, or the LF itself if the edge is below `_MIN_DEPENDENCE`."""
    parents = np.arange(len(edge_weights))
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        visited[child] = True
        if edge_weights[parent, child] >= _MIN_DEPENDENCE:
            parents[child] = parent
    return parents

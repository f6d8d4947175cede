"""A generative label model that combines the votes of noisy labeling functions (LFs) into probabilistic labels.

Each LF's probability of firing depends on the latent label and on one other LF. The dependencies form a tree
(Chow and Liu, 1968), so correlated LFs are not counted as independent evidence. The tree and the probabilities are
learned by expectation maximization (EM), using only the frequency of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from devigil.llm.arrays import sigmoid

_ITERATIONS = 30

# Pseudocounts indexed by [label, vote]. They preserve the intended polarity of LFs with few observations.
_PRIOR_VOTES = np.array([[1.999, 0.001], [1.0, 1.0]])


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `firing[lf, label, parent vote]` is the probability that an LF fires. The root's parent is -1.

    `accuracies` holds each LF's rate of agreement with the label, and `correlations` the pairwise error correlations.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        firing_probs = self.firing[np.arange(votes.shape[1]), :, parent_votes]
        log_likelihoods = np.log(
            np.where(votes[:, :, None], firing_probs, 1 - firing_probs)
        ).sum(axis=1)
        return sigmoid(
            log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit the model on rows of 0/1 `votes` weighted by `counts`. `known_labels` is NaN for unlabeled rows."""
    posteriors = np.where(votes.any(axis=1), 1 - 0.3 ** votes.sum(axis=1), 0.0)
    for _ in range(_ITERATIONS):
        posteriors = np.where(np.isnan(known_labels), posteriors, known_labels)
        model = _estimate_parameters(votes, counts, posteriors)
        posteriors = model.posterior(votes)
    return model


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    label_weights = counts[:, None] * np.column_stack([1 - posteriors, posteriors])
    one_hot_votes = np.stack([1 - votes, votes], axis=2)
    joint_counts = np.einsum(
        "ry,ria,rjb->ijyab", label_weights, one_hot_votes, one_hot_votes, optimize=True
    )
    parents = _build_maximum_spanning_tree(
        _conditional_mutual_information(joint_counts)
    )

    conditional_counts = joint_counts[parents, lf_indices]
    conditional_counts[parents < 0] = conditional_counts[parents < 0].sum(
        axis=2, keepdims=True
    )
    conditional_counts += _PRIOR_VOTES[:, None, :]

    marginal_counts = joint_counts[lf_indices, lf_indices].sum(axis=2)
    firing_rates = marginal_counts[:, :, 1] / np.maximum(
        label_weights.sum(axis=0), 1e-9
    )
    covariance = (
        joint_counts[..., 1, 1].sum(axis=2)
        - (firing_rates * label_weights.sum(axis=0)) @ firing_rates.T
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return LabelModel(
        prior=(label_weights[:, 1].sum() + 1) / (label_weights.sum() + 10),
        parents=parents,
        firing=conditional_counts[..., 1] / conditional_counts.sum(axis=-1),
        accuracies=(marginal_counts[:, 0, 0] + marginal_counts[:, 1, 1])
        / max(label_weights.sum(), 1),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Compute pairwise mutual information given the label, from counts by [LF i, LF j, label, vote i, vote j]."""
    observed = joint_counts + 1e-9
    expected = (
        observed.sum(axis=4, keepdims=True)
        * observed.sum(axis=3, keepdims=True)
        / observed.sum(axis=(3, 4), keepdims=True)
    )
    return (observed * np.log(observed / expected)).sum(axis=(2, 3, 4))


def _build_maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return the parent of each node in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents

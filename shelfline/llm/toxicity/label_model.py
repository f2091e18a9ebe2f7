"""Generative model of a latent label and labeling function votes, fitted to vote pattern counts.

Each labeling function depends on the label and on one other labeling function. The dependencies
form a Chow-Liu tree (Chow and Liu, 1968), so correlated votes are not counted as independent
evidence. Expectation maximization alternates between computing the label posterior and estimating
the tree and its conditional probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_ITERATIONS = 30

# Pseudo-count for the prior that a labeling function is independent and flags only toxic texts.
_PRIOR_STRENGTH = 2.0
_PRIOR_RATES = np.array([[0.001], [0.1]])


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model of labeling function votes.

    ``rates[label, parent vote, function]`` is the probability that a labeling function flags a
    text. ``accuracy`` is the fraction of each function's flags that are correct (its precision),
    and ``dependence`` is its conditional mutual information with its parent given the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracy: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        num_functions: int,
    ) -> LabelModel:
        """Fit the model to text counts per vote bitmask and label (NaN if unlabeled).

        Labeled texts, if any, get at least as much total weight as unlabeled ones, which anchors
        the meaning of the latent label.
        """
        votes = _unpack_votes(patterns, num_functions)
        is_labeled = ~np.isnan(labels)
        weights = counts.astype(float)
        if 0 < weights[is_labeled].sum() < weights[~is_labeled].sum():
            weights[~is_labeled] *= (
                weights[is_labeled].sum() / weights[~is_labeled].sum()
            )
        toxic_probs = 1 - 0.25 ** votes.sum(axis=1)
        for _ in range(EM_ITERATIONS):
            toxic_probs = np.where(is_labeled, labels, toxic_probs)
            model = cls._most_likely(
                votes, np.array([1 - toxic_probs, toxic_probs]) * weights
            )
            toxic_probs = model.posterior(patterns)
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic for each vote bitmask."""
        votes = _unpack_votes(patterns, len(self.parents))
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, soft_counts: np.ndarray) -> LabelModel:
        """Run the M-step, given the expected text counts in ``soft_counts[label, pattern]``."""
        label_counts = soft_counts.sum(axis=1, keepdims=True)
        flag_counts = soft_counts @ votes
        marginal_rates = (flag_counts + _PRIOR_STRENGTH * _PRIOR_RATES) / (
            label_counts + _PRIOR_STRENGTH
        )
        mutual_info = _mutual_information(votes, soft_counts)
        parents = _maximum_spanning_tree(mutual_info)
        parent_votes = _parent_votes(votes, parents)
        rates = [
            (soft_counts @ (votes * mask) + _PRIOR_STRENGTH * marginal_rates)
            / (soft_counts @ mask + _PRIOR_STRENGTH)
            for mask in (1 - parent_votes, parent_votes)
        ]
        return cls(
            prior=float((label_counts[1, 0] + 0.1) / (label_counts.sum() + 1)),
            parents=parents,
            rates=np.stack(rates, axis=1),
            accuracy=(flag_counts[1] + 0.5) / (flag_counts.sum(axis=0) + 1),
            dependence=mutual_info[np.arange(len(parents)), parents] * (parents >= 0),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_votes(patterns: np.ndarray, num_functions: int) -> np.ndarray:
    return np.asarray(patterns, np.int64)[:, None] >> np.arange(num_functions) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _mutual_information(votes: np.ndarray, soft_counts: np.ndarray) -> np.ndarray:
    """Compute pairwise mutual information between labeling functions, conditioned on the label."""
    outcomes = np.hstack([votes, 1 - votes]).astype(float)
    total = np.zeros((outcomes.shape[1],) * 2)
    for counts in soft_counts:
        joint = outcomes.T * counts @ outcomes + 1e-9
        marginal = joint.diagonal()
        total += joint * np.log(
            joint * (counts.sum() + 1e-9) / np.outer(marginal, marginal)
        )
    return total.reshape(2, votes.shape[1], 2, -1).sum(axis=(0, 2)) / (
        soft_counts.sum() + 1
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm); -1 for the root."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents

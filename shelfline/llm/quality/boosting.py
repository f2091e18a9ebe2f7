"""Fit an additive model by cyclic gradient boosting.

Based on Lou et al., "Accurate intelligible models with pairwise interactions" (KDD 2013). Terms are
updated round-robin. Each update fits a shallow tree to the residuals using only that term's
features and adds it to the table with a small learning rate, so correlated features share the
effect. Feature pairs are then ranked by the gain of a tree on the remaining residuals, and the top
pairs are boosted in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from shelfline.llm.quality.additive import AdditiveModel, Term
from shelfline.llm.toxicity.label_model import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Each term fits one tree in each of ``cycles``, with learning rate ``rate``.

    ``bins`` caps the bins per feature and ``leaves`` the leaves per single-feature tree. ``pairs``
    caps the number of interaction terms and ``pair_bins`` their bins per axis. ``ridge`` is the L2
    penalty, which shrinks leaves with few samples towards zero.
    """

    cycles: int = 60
    rate: float = 0.05
    leaves: int = 3
    bins: int = 256
    pairs: int = 8
    pair_bins: int = 32
    ridge: float = 2.0

    def __post_init__(self) -> None:
        if (
            min(self.rate, self.ridge) <= 0
            or min(self.leaves, self.bins, self.pair_bins) < 2
        ):
            raise ValueError(
                "rate and ridge must be positive, and leaves and bins at least 2"
            )


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each at the midpoint of two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantiles = (np.cumsum(counts) - counts / 2) * max_bins // len(values)
    return midpoints[np.diff(quantiles) > 0]


@dataclass(frozen=True)
class _NewtonTrees:
    """Fits Newton trees on ``hist``, the stacked histograms of residuals and Hessians."""

    leaves: int
    ridge: float

    def fit(self, hist: np.ndarray) -> np.ndarray:
        """Fit a tree and return its prediction for each histogram cell."""
        if hist.ndim == 2:
            return self._on_line(hist, self.leaves)
        candidate_trees = self._on_plane(hist), self._on_plane(hist.swapaxes(1, 2)).T
        return max(candidate_trees, key=lambda values: (values * hist[0]).sum())

    def _worth(self, hist: np.ndarray) -> np.ndarray:
        return hist[0] ** 2 / (hist[1] + self.ridge)

    def _worth_of_cuts(self, hist: np.ndarray) -> np.ndarray:
        """Return the combined score of both leaves for a split after each bin of the last axis."""
        left = hist.cumsum(axis=-1)
        return self._worth(left) + self._worth(left[..., -1:] - left)

    def _on_line(self, hist: np.ndarray, max_leaves: int) -> np.ndarray:
        """Fit a single-feature tree by repeatedly splitting the leaf with the highest gain."""
        bounds = [0, hist.shape[1]]
        for _ in range(max_leaves - 1):
            split_scores = [
                self._worth_of_cuts(hist[:, start:end])
                for start, end in pairwise(bounds)
            ]
            gains = np.concatenate([scores - scores[-1] for scores in split_scores])
            bounds = sorted({*bounds, gains.argmax() + 1})
        residuals, hessians = np.add.reduceat(hist, bounds[:-1], axis=1)
        return np.repeat(residuals / (hessians + self.ridge), np.diff(bounds))

    def _on_plane(self, hist: np.ndarray) -> np.ndarray:
        """Fit a two-feature tree: split on the first feature, then each child on the second."""
        left = hist.cumsum(axis=1)
        children = left, left[:, -1:] - left
        split = sum(
            self._worth_of_cuts(child).max(axis=1) for child in children
        ).argmax()
        values = [self._on_line(child[:, split], 2) for child in children]
        return np.repeat(values, [split + 1, hist.shape[1] - split - 1], axis=0)


class _BoostingState:
    """The training data and its current predicted log odds."""

    def __init__(
        self, rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ):
        self._rows = rows
        self._labels = labels
        self._settings = settings
        self._trees = _NewtonTrees(settings.leaves, settings.ridge)
        self.bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self._log_odds = np.full(len(labels), self.bias)

    def edges(self, max_bins: int) -> list[np.ndarray]:
        return [bin_edges(values, max_bins) for values in self._rows.T]

    def boost(self, terms: Sequence[Term]) -> None:
        cells_by_term = [term.cells(self._rows) for term in terms]
        for _ in range(self._settings.cycles):
            for term, cells in zip(terms, cells_by_term):
                hist = _histograms(cells, term.table.shape, self._slopes())
                update = self._settings.rate * self._trees.fit(hist)
                term.table[:] += update
                self._log_odds += update.take(cells)

    def strongest_pairs(self) -> list[Term]:
        edges = self.edges(self._settings.pair_bins)
        derivatives = self._slopes()
        bins = list(map(np.searchsorted, edges, self._rows.T))

        def interaction_gain(term: Term) -> float:
            first_bins, second_bins = (bins[feature] for feature in term.features)
            hist = _histograms(
                first_bins * term.table.shape[1] + second_bins,
                term.table.shape,
                derivatives,
            )
            return (self._trees.fit(hist) * hist[0]).sum()

        non_constant_features = [
            feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        pairs = [
            Term.flat(pair, edges) for pair in combinations(non_constant_features, 2)
        ]
        return sorted(pairs, key=interaction_gain, reverse=True)[: self._settings.pairs]

    def _slopes(self) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(self._log_odds)
        return self._labels - probs, probs * (1 - probs)


def _histograms(
    cells: np.ndarray, shape: tuple, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, math.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to labels in [0, 1]. With no training rows, the model always predicts 0.5."""
    state = _BoostingState(rows, labels, settings)
    edges = state.edges(settings.bins)
    main_effects = [Term.flat((feature,), edges) for feature in range(len(edges))]
    state.boost(main_effects)
    interactions = state.strongest_pairs()
    state.boost(interactions)
    return AdditiveModel(state.bias, (*main_effects, *interactions))

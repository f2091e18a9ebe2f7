"""A generalised additive model with pairwise interactions, stored as lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfline.llm.toxicity.label_model import sigmoid


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two ``features``, each binned by its ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = tuple(map(np.searchsorted, self.edges, rows.T[list(self.features)]))
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose log odds for a row are ``bias`` plus one table entry from each term."""

    bias: float
    terms: tuple[Term, ...]

    @classmethod
    def from_dict(cls, data: dict) -> AdditiveModel:
        """Deserialise a model from the output of :meth:`as_dict`."""
        terms = (
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in data["terms"]
        )
        return cls(data["bias"], tuple(terms))

    def as_dict(self) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        terms = [
            [
                list(term.features),
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return {"bias": self.bias, "terms": terms}

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds of each row."""
        return np.column_stack(
            [term.table.take(term.cells(rows)) for term in self.terms]
        )

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(self.bias + self.contributions(rows).sum(axis=1))

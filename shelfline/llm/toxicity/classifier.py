"""Linear toxicity classifier over binary bag-of-words features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfline.llm.batches import text_or_empty
from shelfline.llm.toxicity.label_model import sigmoid
from shelfline.llm.toxicity.voters import extract_terms
from shelfline.storage import read_json, write_json

THRESHOLD = 0.5

_NUM_PASSES = 40
_L1_PENALTY = 0.05
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class ToxicityClassifier:
    """Models the log odds of toxicity as ``bias`` plus the weights of a text's distinct terms.

    Weights are non-negative, so adding benign text can never lower the score.
    """

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, vocabulary: Sequence[str], groups: Sequence[Row]
    ) -> ToxicityClassifier:
        """Fit an elastic-net logistic regression on soft labels using coordinate descent.

        Each group has ``held`` (term indices), ``texts`` (text count) and ``toxic`` (label sum).
        """
        rows_by_term = defaultdict(list)
        for row_index, group in enumerate(groups):
            for term in group.held:
                rows_by_term[term].append(row_index)
        columns = [
            (term, np.array(rows)) for term, rows in sorted(rows_by_term.items())
        ]
        # Add an empty pseudo-example with a near-zero label to keep the bias finite on any corpus.
        text_counts = np.array([*(group.texts for group in groups), 1.0])
        label_sums = np.array([*(group.toxic for group in groups), 0.01])
        bias, weights, log_odds = (
            0.0,
            np.zeros(len(vocabulary)),
            np.zeros(len(text_counts)),
        )

        def newton_step(rows: np.ndarray | slice, penalty: float) -> float:
            probs = sigmoid(log_odds[rows])
            expected = text_counts[rows] * probs
            gradient = expected.sum() - label_sums[rows].sum() + penalty
            return min(
                max(-gradient / (expected @ (1 - probs) + _L2_PENALTY), -1.0), 1.0
            )

        for _ in range(_NUM_PASSES):
            step = newton_step(slice(None), 0.0)
            bias += step
            log_odds += step
            for term, rows in columns:
                step = max(
                    newton_step(rows, _L1_PENALTY + _L2_PENALTY * weights[term]),
                    -weights[term],
                )
                weights[term] += step
                log_odds[rows] += step
        nonzero_weights = {
            term: weight
            for term, weight in zip(vocabulary, weights.tolist())
            if weight > 0
        }
        return cls(float(bias), nonzero_weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityClassifier:
        """Load a classifier written by ``save``."""
        if (params := read_json(spark, path)) is None:
            raise FileNotFoundError(path)
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a JSON file."""
        write_json(spark, path, asdict(self))

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the whole text is toxic; null or empty text scores lowest."""
        vocabulary = frozenset(self.weights)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            matched_terms = (
                vocabulary & extract_terms(text.as_py().decode(errors="replace"))
                for text in texts
            )
            weight_sums = [
                sum(map(self.weights.get, sorted(terms))) for terms in matched_terms
            ]
            return pa.array(sigmoid(self.bias + np.array(weight_sums, float)))

        return toxicity(text_or_empty(text_col).cast("binary"))

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Keep rows scoring below ``THRESHOLD``, unchanged. Each is scored on its text alone."""
        return docs.where(self.score(text_col) < THRESHOLD)

"""Train the quality model on labelled documents and score a corpus without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, map_from_arrays, xxhash64

from shelfline.llm.batches import (
    Batches,
    column,
    select_id_and_bytes,
    slice_batches,
    text_or_empty,
)
from shelfline.llm.examples import sample_texts
from shelfline.llm.quality.additive import AdditiveModel
from shelfline.llm.quality.boosting import BoostingSettings, fit_additive
from shelfline.llm.quality.signals import SIGNALS, compute_signals
from shelfline.operators.aggregates import summarize
from shelfline.storage import read_json, write_json

MIN_QUALITY = 0.3
MAX_EXAMPLES = 50_000


def _compute_signal_matrix(texts: pa.Array) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"text": texts})], "text")
    return np.vstack(
        [
            np.empty((0, len(SIGNALS))),
            *(compute_signals(batch["text"]) for batch in batches),
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each text independently, without truncation.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    model: AdditiveModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by ``save``."""
        if (data := read_json(spark, path)) is None:
            raise FileNotFoundError(path)
        if tuple(data["signals"]) != SIGNALS:
            raise ValueError(f"{path} was trained on other signals")
        return cls(AdditiveModel.from_dict(data))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lookup tables to a JSON file."""
        write_json(spark, path, {"signals": SIGNALS, **self.model.as_dict()})

    def score(self, text_col: str = "text") -> Column:
        """Return a column with the probability that the text is high quality."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probability(_compute_signal_matrix(texts)))

        return quality(text_or_empty(text_col).cast("binary"))

    def reasons(self, text_col: str = "text") -> Column:
        """Return a map column from each signal or signal pair to its log-odds contribution."""

        @arrow_udf("array<double>")
        def contributions(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(self.model.contributions(_compute_signal_matrix(texts))),
                pa.list_(pa.float64()),
            )

        term_names = [
            " & ".join(SIGNALS[feature] for feature in term.features)
            for term in self.model.terms
        ]
        return map_from_arrays(
            lit(term_names), contributions(text_or_empty(text_col).cast("binary"))
        )

    def drop_poor(
        self, docs: DataFrame, text_col: str = "text", threshold: float = MIN_QUALITY
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns."""
        return docs.where(self.score(text_col) >= threshold)


def _extract_example_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        signals = pa.array(list(compute_signals(batch["text"])), pa.list_(pa.float64()))
        yield batch.select(["id", "good"]).append_column("signals", signals)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityClassifier:
    """Train a classifier on at most ``max_examples`` texts that are labelled 1 or 0 in ``labels``.

    Signals are computed on the executors, and the texts are never collected. Sampling is
    hash-based, so the model does not depend on row order or partitioning. Null ids, null labels and
    labels with no matching text are ignored. Duplicate rows count once, and an id with conflicting
    labels gets a target of 0.5. With no labels, every text scores 0.5.
    """
    texts = select_id_and_bytes(docs, id_col, text_col)
    targets = labels.select(
        column(id_col).cast("long").alias("id"),
        (column(label_col).cast("double") >= 0.5).cast("int").alias("good"),
    )
    targets = summarize(targets.dropna(), ["id"], good="(min(good) + max(good)) / 2")
    sampled_df = sample_texts(texts, targets.join(texts, "id", "semi"), max_examples)
    signals_df = sampled_df.mapInArrow(
        _extract_example_signals, "id BIGINT, good DOUBLE, signals ARRAY<DOUBLE>"
    )
    # An id can have multiple texts, so apply the row limit again.
    deduplicated_df = signals_df.withColumn(
        "lot", xxhash64("id", "signals")
    ).dropDuplicates(["lot"])
    examples = deduplicated_df.orderBy("lot").limit(max_examples).toArrow()
    features = (
        examples["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    return QualityClassifier(
        fit_additive(features, examples["good"].to_numpy(), settings)
    )

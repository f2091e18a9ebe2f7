"""Toxicity training pipeline: build labeling functions, infer soft labels, fit the classifier.

Spark scans and aggregates the texts. Only counts of terms, vote patterns and term combinations are
collected to the driver, each with a documented size bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from shelfline.llm.batches import Batches, column, select_id_and_bytes, slice_batches
from shelfline.llm.examples import sample_texts
from shelfline.llm.toxicity.classifier import ToxicityClassifier
from shelfline.llm.toxicity.label_model import LabelModel
from shelfline.llm.toxicity.voters import LabelingFunctions, select_cues, extract_terms
from shelfline.operators.aggregates import summarize
from shelfline.session import collect_bounded, materialize, temporary_tables

# Limits the vote patterns collected to the driver to 2 ** MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 20

# Exceeding this many terms raises an error instead of truncating; use fewer examples if it does.
MAX_TERMS = 2_000_000

_COUNT_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class WeakSupervisionSettings:
    """Settings for training.

    Cues are mined from at most ``max_examples`` hand-labeled texts, and the classifier is fitted on
    at most as many soft-labeled texts; the label model counts the votes on all texts. A term is a
    candidate if it occurs in at least ``min_support`` toxic texts and at least ``min_precision`` of
    the texts containing it are toxic. All qualifying terms are used.
    """

    max_examples: int = 30_000
    min_support: int = 3
    min_precision: float = 0.8
    cue_lexicons: int = 8


@dataclass(frozen=True)
class TrainingResult:
    """The trained classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: ToxicityClassifier


def _decode_texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.decode(errors="replace") for text in batch["text"].to_pylist())


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
        text_counts, toxic_counts = Counter(), Counter()
        for text, label in zip(_decode_texts(batch), batch["toxic"].to_pylist()):
            text_counts.update(terms := extract_terms(text))
            toxic_counts.update(terms if label >= 0.5 else ())
        if text_counts:
            columns = [
                list(text_counts),
                list(text_counts.values()),
                [toxic_counts.get(term, 0) for term in text_counts],
            ]
            yield pa.record_batch(columns, ["term", "texts", "toxic"])


def _select_toxic_terms(
    examples: DataFrame, settings: WeakSupervisionSettings
) -> list[str]:
    """Return terms associated with toxic examples, by descending precision-weighted support."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term STRING, texts BIGINT, toxic BIGINT"
    )
    totals = summarize(partial_counts, ["term"], texts="sum(texts)", toxic="sum(toxic)")
    candidates = totals.where(
        f"toxic >= {settings.min_support} AND toxic >= texts * {settings.min_precision}"
    )
    scored = candidates.selectExpr("-toxic * pow(toxic / texts, 4)", "term")
    return [
        row.term for row in sorted(collect_bounded(scored, MAX_TERMS, "toxic terms"))
    ]


def _find_terms(
    vocabulary: Sequence[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
    known_terms = set(vocabulary)
    for batch in slice_batches(batches, "text"):
        term_ids = [
            sorted(map(term_to_id.get, known_terms & extract_terms(text)))
            for text in _decode_texts(batch)
        ]
        yield batch.select(["toxic"]).add_column(
            0, "held", pa.array(term_ids, pa.list_(pa.int32()))
        )


def _group_by_terms(examples: DataFrame, vocabulary: Sequence[str]) -> list[Row]:
    """Group examples by their term indices (``held``) and collect at most one row per example."""
    features = examples.mapInArrow(
        partial(_find_terms, vocabulary), "held ARRAY<INT>, toxic DOUBLE"
    )
    exact_sum = "double(sum(CAST(toxic AS DECIMAL(12, 9))))"
    return sorted(
        summarize(features, ["held"], texts="count(*)", toxic=exact_sum).collect()
    )


def _mine_cues(labeled: DataFrame, settings: WeakSupervisionSettings) -> list[str]:
    candidates = _select_toxic_terms(labeled, settings)
    toxic_groups = _group_by_terms(labeled.where("toxic >= 0.5"), candidates)
    toxic_texts = [group.held for group in toxic_groups for _ in range(group.texts)]
    return select_cues(candidates, toxic_texts, settings.min_support)


def _compute_votes(voters: LabelingFunctions, batch: pa.RecordBatch) -> np.ndarray:
    return np.array(
        [voters.votes(text, extract_terms(text)) for text in _decode_texts(batch)]
    )


def _apply_labeling_functions(
    voters: LabelingFunctions, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"votes": _compute_votes(voters, batch), "toxic": batch["toxic"]}
        )


def _fit_label_model(
    texts: DataFrame, labeled: DataFrame, voters: LabelingFunctions
) -> LabelModel:
    known_labels = broadcast(labeled.select("id", "toxic").distinct())
    votes = texts.join(known_labels, "id", "left").mapInArrow(
        partial(_apply_labeling_functions, voters), "votes BIGINT, toxic DOUBLE"
    )
    pattern_counts = votes.groupBy("votes", "toxic").count().collect()
    patterns, labels, counts = (
        np.array(sorted(pattern_counts, key=str), float).reshape(-1, 3).T
    )
    return LabelModel.fit(patterns, counts, labels, len(voters.names))


def _assign_soft_labels(
    voters: LabelingFunctions, model: LabelModel, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        posterior = model.posterior(_compute_votes(voters, batch))
        yield pa.record_batch({"text": batch["text"], "toxic": posterior})


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: WeakSupervisionSettings = WeakSupervisionSettings(),
    seeds: LabelingFunctions = LabelingFunctions.seeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> TrainingResult:
    """Train a toxicity classifier on ``docs``, given 0/1 ``labels`` for a subset of their ids.

    The labels are used to mine lexicons in the corpus's own languages and to anchor the label
    model. The classifier is trained on soft labels only. With no labels, only the ``seeds`` are
    applied; with no texts, the classifier flags nothing. Null labels and labels with no matching
    text are ignored, and an id with conflicting labels is toxic. Rows with a null id only
    contribute votes to the label model. Duplicate rows are counted separately.
    """
    if len(seeds.names) + settings.cue_lexicons > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"the label model takes at most {MAX_LABELING_FUNCTIONS} voters"
        )
    texts = select_id_and_bytes(docs, id_col, text_col)
    ids = texts.select("id").dropna().distinct()
    gold_labels = labels.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("double").alias("toxic"),
    )
    gold_labels = summarize(gold_labels.dropna(), ["id"], toxic="max(toxic)").join(
        ids, "id"
    )
    with temporary_tables(docs.sparkSession):
        labeled = materialize(sample_texts(texts, gold_labels, settings.max_examples))
        voters = seeds.with_cues(_mine_cues(labeled, settings), settings.cue_lexicons)
        label_model = _fit_label_model(texts, labeled, voters)
        soft_labeled = sample_texts(texts, ids, settings.max_examples).mapInArrow(
            partial(_assign_soft_labels, voters, label_model),
            "text BINARY, toxic DOUBLE",
        )
        soft_labeled = materialize(soft_labeled)
        vocabulary = _select_toxic_terms(soft_labeled, settings)
        classifier = ToxicityClassifier.fit(
            vocabulary, _group_by_terms(soft_labeled, vocabulary)
        )
    return TrainingResult(voters, label_model, classifier)

"""Tests for the quality model's signals, lookup tables and accuracy on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfline.llm import jobs
from shelfline.llm.quality.boosting import BoostingSettings, bin_edges, fit_additive
from shelfline.llm.quality.classifier import QualityClassifier, train_quality
from shelfline.llm.quality.signals import SIGNALS, compute_signals
from tests.conftest import get_sample_dir
from tests.llm.corpus import to_sorted_tuples, generate_text, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def signals_of(*texts):
    rows = compute_signals(pa.array([text.encode() for text in texts], pa.binary()))
    return [dict(zip(SIGNALS, row)) for row in rows]


def generate_spam(seed):
    """Generate synthetic spam text."""
    return " ".join(f"{word.upper()}!!!" for word in generate_text(seed, 5).split() * 8)


@pytest.fixture(scope="module")
def examples(spark):
    docs = table(
        spark,
        [(n, generate_text(n, 40) if n % 3 else generate_spam(n)) for n in range(120)],
    )
    return docs, table(spark, [(n, int(n % 3 > 0)) for n in range(120)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(examples):
    return train_quality(*examples)


def test_signals_match_hand_computed_values():
    (signals,) = signals_of("Ôi ôi 12.\n\n- a b…\n- a b…")
    expected = {
        "characters": 24,
        "upper_case": 1 / 24,
        "digits": 2 / 24,
        "punctuation": 5 / 24,
        "words": 9,
        "word_length": 15 / 9,
        "letterless_words": 3 / 9,
        "repeated_1_grams": 4 / 9,
        "top_1_grams": 1 / 9,
        "repeated_2_grams": 2 / 8,
        "lines": 3,
        "finished_lines": 1 / 3,
        "trailing_off_lines": 2 / 3,
        "bullet_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)
    assert not any(signals_of("")[0].values())


@given(st.lists(st.text("aB é1.#\n\0😀", max_size=40), min_size=1, max_size=5))
def test_signals_are_independent_of_batching(texts):
    assert signals_of(*texts) == [signals_of(text)[0] for text in texts]


def test_frequent_value_gets_its_own_bin():
    edges = bin_edges(np.concatenate([np.linspace(0, 0.9, 100), np.ones(900)]), 20)
    assert len(edges) < 20 and edges[-1] == 0.95


def test_additive_model_learns_nonlinear_effect_and_pairwise_interaction():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (6000, 5))
    labels = ((features[:, 1] > 0) == (features[:, 3] > 0.2)) & (
        abs(features[:, 4]) < 0.8
    )

    def accuracy(model):
        return ((model.probability(features[4000:]) >= 0.5) == labels[4000:]).mean()

    main_effects_model, pairwise_model = (
        fit_additive(
            features[:4000], labels[:4000].astype(float), BoostingSettings(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    curve = main_effects_model.terms[4].table
    assert max(curve[0], curve[-1]) < curve[len(curve) // 2] - 1
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.75 and accuracy(pairwise_model) > 0.97


def test_edge_case_rows_are_scored_on_full_text(spark, classifier):
    texts = {
        1: None,
        2: "",
        3: generate_text(-1, 40),
        None: generate_text(-1, 40),
        4: generate_spam(-2),
    }
    texts |= {
        5: generate_text(-3, 200_000),
        6: f"{generate_text(-3, 2_000)} {generate_spam(-4) * 5_000}",
    }
    docs = table(spark, [*texts.items(), (4, texts[4])])
    scores = dict(docs.select("doc_id", classifier.score()).collect())
    assert 0 < scores[1] == scores[2] < 1 and scores[3] == scores[None]
    assert min(scores[3], scores[5]) > 0.5 and max(scores[4], scores[6]) < 0.3
    filtered_df = classifier.drop_poor(docs.where("text != ''"))
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(3,), (5,), (None,)]
    # Synthetic corruption: these bytes are not valid UTF-8.
    assert (
        0
        < spark.sql("SELECT string(X'61FF') AS text")
        .select(classifier.score())
        .head()[0]
        < 1
    )


def test_saved_model_contributions_sum_to_score_logit(
    spark, classifier, examples, tmp_path
):
    classifier.save(spark, f"{tmp_path}/model.json")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/model.json")
    for score, contributions in (
        examples[0].select(classifier.score(), loaded.reasons()).take(5)
    ):
        assert set(SIGNALS) < set(contributions)
        assert loaded.model.bias + sum(contributions.values()) == pytest.approx(
            -np.log(1 / score - 1)
        )


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_nulls(
    spark, examples
):
    docs, labels = examples
    invalid_labels = table(spark, [(None, 1), (1, None), (999, 0)], LABELS_SCHEMA)
    baseline = train_quality(docs, labels, max_examples=30).model
    shuffled = train_quality(
        docs.union(docs).repartition(7),
        labels.union(labels).union(invalid_labels),
        max_examples=30,
    )
    assert shuffled.model.as_dict() == baseline.as_dict()
    positive_count = 32 / (1 + np.exp(-baseline.bias)) - 1
    assert positive_count == pytest.approx(round(positive_count))


def test_conflicting_or_missing_labels_give_neutral_scores(spark, examples):
    docs, _ = examples
    for labels in ([], [(1, 0), (1, 1), (1, 1)]):
        trained = train_quality(docs, table(spark, labels, LABELS_SCHEMA))
        assert docs.select(trained.score()).distinct().collect() == [(0.5,)]
    assert (
        train_quality(table(spark, []), examples[1])
        .drop_poor(table(spark, []))
        .isEmpty()
    )


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, tmp_path
):
    data_dir = get_sample_dir("sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = jobs.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    true_labels = dict(labels.select("doc_id", "quality").collect())
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 50 * confusion[1, 0]
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(jobs.held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_sorted_tuples(
        jobs.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scores)

import random

import numpy as np
import pytest

from shelfline.llm.toxicity.classifier import ToxicityClassifier
from shelfline.llm.toxicity.label_model import LabelModel
from shelfline.llm.toxicity.training import train_toxicity
from shelfline.llm.toxicity.voters import LabelingFunctions, select_cues, extract_terms
from tests.llm.corpus import to_sorted_tuples, generate_text, table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# All insults in this module are synthetic test data; the ones below are nonsense words.
INSULTS = "grumbak snorvel plitzo krazzle wumpet drobbin".split()
BENIGN_WORDS = generate_text(0, 300).split()


def generate_corpus(insults, count=600):
    """Generate (doc_id, text) rows where every fifth text contains three of the insults."""
    rng = random.Random(1)
    return [
        (
            n,
            " ".join(
                rng.choices(BENIGN_WORDS, k=40) + rng.sample(insults, 3) * (n % 5 == 0)
            ),
        )
        for n in range(count)
    ]


def predict_scores(spark, classifier, texts):
    scored_df = table(spark, enumerate(texts)).select("doc_id", classifier.score())
    return [score for _, score in sorted(scored_df.collect())]


def test_label_model_estimates_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    true_positive_rates = [0.7, 0.6, 0.6, 0.5, 0.7, 0.4]
    false_positive_rates = [0.01, 0.01, 0.02, 0.01, 0.01, 0.2]
    rates = np.where(is_toxic[:, None], true_positive_rates, false_positive_rates)
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 5]])
    patterns, counts = np.unique(votes @ (1 << np.arange(7)), return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), 7)

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        is_toxic @ votes.astype(int) / votes.sum(axis=0), abs=0.04
    )
    dependent_index = model.dependence.argmax()
    assert {dependent_index, model.parents[dependent_index]} == {5, 6}
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1100000, 0b11])
    )
    assert correlated_posterior < 0.1 < 0.9 < independent_posterior


def test_seed_labeling_functions_match_whole_phrases():
    seeds = LabelingFunctions.seeds()

    def get_matching_functions(text):
        votes = seeds.votes(text, extract_terms(text))
        return [name for bit, name in enumerate(seeds.names) if votes >> bit & 1]

    toxic_text = "You're such a JOKE, f**k, idiots"
    assert get_matching_functions(toxic_text) == [
        "dullness",
        "name_calling",
        "masked_profanity",
    ]
    assert get_matching_functions("a joke about 2*3 skills you have") == []


def test_cue_selection_excludes_terms_from_near_duplicates():
    texts = [[0, 1, 2, 3]] * 5 + [[0, 1, 2, 3, 4]] * 4 + [[5]] * 3
    assert select_cues("abcdef", texts, min_support=3) == list("abcdf")


def test_learns_unknown_insults_from_labels_despite_edge_case_rows(spark, tmp_path):
    rows = generate_corpus(INSULTS)
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = table(spark, [*rows, rows[0], (None, rows[5][1]), (700, None), (701, "")])
    classifier = train_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).classifier
    filtered_df = classifier.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs.where("doc_id % 5 != 0 OR doc_id = 700")
    )

    classifier.save(spark, str(tmp_path / "model.json"))
    loaded = ToxicityClassifier.load(spark, str(tmp_path / "model.json"))
    long_text = " ".join(BENIGN_WORDS * 500)
    texts = [None, "", long_text, f"{long_text} Grumbak, PLITZO wumpet!"]
    null_score, empty_score, clean_score, toxic_suffix_score = predict_scores(
        spark, loaded, texts
    )
    assert (
        0
        < null_score
        == empty_score
        <= clean_score
        < 0.1
        < 0.5
        < toxic_suffix_score
        <= 1
    )


def test_learns_large_insult_vocabulary(spark):
    insults = [generate_text(-1 - n, 3) for n in range(1500)]
    rows = [
        (n, f"{BENIGN_WORDS[n % 7]} {insults[n // 8] * (n % 2)}")
        for n in range(8 * len(insults))
    ]
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    classifier = train_toxicity(table(spark, rows), labels).classifier
    assert min(predict_scores(spark, classifier, insults)) > 0.5


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    docs = table(
        spark, generate_corpus(["idiot", "loser", "vile", "bastard", "grumbak"])
    )
    classifier = train_toxicity(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    ).classifier
    assert to_sorted_tuples(classifier.drop_toxic(docs)) == to_sorted_tuples(
        docs.where("doc_id % 5 != 0")
    )
    baseline_score, unlisted_insult_score = predict_scores(
        spark, classifier, ["idiot", "idiot grumbak"]
    )
    assert unlisted_insult_score > 2 * baseline_score


def test_classifier_trained_on_empty_table_flags_nothing(spark):
    classifier = train_toxicity(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    ).classifier
    assert predict_scores(spark, classifier, ["anything"])[0] < 0.5

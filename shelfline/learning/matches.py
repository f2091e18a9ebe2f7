"""Classify whether two listing names refer to the same drink, capacity and pack size."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, expr, sort_array

from shelfline.functions.names import product_words
from shelfline.functions.text import jaccard, trigrams
from shelfline.learning.classifier import train_classifier, with_probability
from shelfline.learning.features import item_count, item_millilitres, strip_measurements
from shelfline.operators.aggregates import summarize
from shelfline.session import checkpoint, collect_bounded, default_output_dir
from shelfline.sinks.reports import report
from shelfline.sources.tables import read_for_parsing

NUM_SCORE_BINS = 10_000

_FEATURES = ("same_volume", "same_items", "stray_words", "spelling_overlap")


def _count_unmatched_words(words_col: str, other_col: str) -> Column:
    """Count the words in ``words_col`` that are missing from ``other_col``, capped at 3.

    Matching tolerates extra spaces, and an edit distance of 1 for words over three characters.
    """
    return expr(
        f"least(3, size(filter({words_col}, word -> NOT contains(array_join({other_col}, ''), word)"
        " AND NOT (length(word) > 3"
        f" AND exists({other_col}, rival -> levenshtein(word, rival, 1) >= 0)))))"
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add the model's feature columns, which are symmetric in ``name_a`` and ``name_b``."""
    sides = "ab"
    volumes = [item_millilitres(col(f"name_{side}")) for side in sides]
    item_counts = [item_count(col(f"wording_{side}")) for side in sides]
    trigram_sets = [trigrams(array_join(f"words_{side}", " ")) for side in sides]
    unmatched_counts = array(
        _count_unmatched_words("words_a", "words_b"),
        _count_unmatched_words("words_b", "words_a"),
    )
    return (
        pairs.withColumns(
            {
                f"wording_{side}": strip_measurements(col(f"name_{side}"))
                for side in sides
            }
        )
        .withColumns(
            {f"words_{side}": product_words(col(f"wording_{side}")) for side in sides}
        )
        .select(
            *pairs.columns,
            (volumes[0] == volumes[1]).alias("same_volume"),
            (item_counts[0] == item_counts[1]).alias("same_items"),
            sort_array(unmatched_counts).cast("string").alias("stray_words"),
            F.round(jaccard(*trigram_sets), 2).alias("spelling_overlap"),
        )
    )


def _score_features(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    return (
        with_probability(features_df, model, "score")
        .drop(*_FEATURES)
        .selectExpr("*", "score >= 0.5 AS is_match")
    )


def score_pairs(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``score`` and ``is_match`` prediction to each ``name_a``/``name_b`` pair."""
    return _score_features(with_pair_features(pairs), model)


def evaluate_matches(scored_df: DataFrame) -> dict:
    """Compute accuracy and ROC AUC from the counts in each score bin."""
    bin_counts = summarize(
        scored_df.where("same_product IS NOT NULL").selectExpr(
            "*", f"floor(score * {NUM_SCORE_BINS}) AS step"
        ),
        ["step"],
        same="count_if(same_product)",
        different="count_if(NOT same_product)",
        right="count_if(is_match = same_product)",
    )
    positives = negatives = correct = concordant_pairs = 0
    for row in sorted(collect_bounded(bin_counts, NUM_SCORE_BINS + 1, "score steps")):
        concordant_pairs += row.same * (negatives + row.different / 2)
        positives = positives + row.same
        negatives = negatives + row.different
        correct = correct + row.right
    return {
        "held_out": positives + negatives,
        "accuracy": (
            correct / (positives + negatives) if positives + negatives else None
        ),
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def learned_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a product matching classifier on labelled name pairs and score every pair."""
    output_dir = output_dir or default_output_dir(spark, "learned_match")
    pairs = checkpoint(
        with_pair_features(read_for_parsing(spark, data_dir, "match_labels")).drop(
            "name_a", "name_b"
        )
    )
    model = train_classifier(
        pairs.where("NOT holdout AND same_product IS NOT NULL"),
        _FEATURES,
        "same_product",
    )
    model.write().overwrite().save(f"{output_dir}/model")
    scored_df = _score_features(pairs, model)
    report(spark, output_dir, **evaluate_matches(scored_df.where("holdout")))
    return scored_df.select("pair_id", "holdout", "score", "is_match")

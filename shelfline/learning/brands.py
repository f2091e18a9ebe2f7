"""Recognize brands in product names that are misspelt or missing accents.

Each word n-gram in a name is fuzzy-matched against the known brand spellings, allowing one deleted
character on each side. A classifier trained on the labels then scores the candidate matches.
Because it classifies matches rather than brands, it also recognizes brands that have no labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, replace, split

from shelfline.functions.names import product_words
from shelfline.learning.classifier import train_classifier, with_probability
from shelfline.learning.features import fold_name
from shelfline.operators.aggregates import summarize
from shelfline.session import checkpoint, default_output_dir
from shelfline.sinks.reports import report
from shelfline.sinks.tables import replace_table
from shelfline.sources.tables import read_for_parsing, read_table

# To be learned as a spelling, a word must occur often in a brand's names and rarely in any others.
MIN_NAMES_PER_SPELLING = 5
MIN_SPELLING_PURITY = 0.9

_FEATURES = ("kind", "slips_per_letter", "log_letters", "log_place", "overshadowed")


def build_brand_spellings(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each brand's normalized, space-free spellings from the rules and the labels.

    Spellings that come only from the labels are flagged as ``learned``.
    """
    rule_spellings = rules.select(
        "brand", explode(array("phrase", "brand")).alias("text")
    ).select(
        replace(fold_name(col("text")), lit(" ")).alias("spelling"),
        "brand",
        lit(False).alias("learned"),
    )
    words = labels.select(
        "reviewed_brand",
        explode(product_words(fold_name(col("name")))).alias("spelling"),
    )
    learned_spellings = summarize(
        words.groupBy("spelling", "reviewed_brand").count(),
        ["spelling"],
        brand="max_by(reviewed_brand, count)",
        learned=f"max(count) >= {MIN_NAMES_PER_SPELLING}"
        f" AND max(count) >= {MIN_SPELLING_PURITY} * sum(count)",
    ).where("learned")
    spellings = rule_spellings.unionByName(
        learned_spellings.join(rules.select("brand"), "brand", "semi")
    )
    return summarize(
        spellings.where("spelling != ''"),
        ["spelling", "brand"],
        learned="every(learned)",
    )


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per ``variant``: the original text and each single-character deletion of it."""
    return df.selectExpr(
        "*", f"explode(sequence(0, length({text_col}))) AS kept"
    ).selectExpr(
        "* EXCEPT (kept)",
        f"left({text_col}, kept) || substr({text_col}, kept + 2) AS variant",
    )


def find_spelling_matches(names: DataFrame, spellings: DataFrame) -> DataFrame:
    """Fuzzy-match each ``name`` against the spellings and return the features of each match.

    Only word n-grams at most one character longer than the longest spelling are considered.
    """
    (max_span_length,) = spellings.selectExpr(
        "nvl(max(length(spelling)), 0) + 1"
    ).first()
    spans = (
        names.select("name", split(fold_name(col("name")), " ").alias("words"))
        .selectExpr("*", "explode(sequence(1, size(words))) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {max_span_length}, size(words)))) AS last",
        )
        .selectExpr(
            "* EXCEPT (words)",
            "array_join(slice(words, first, last - first + 1), '') AS span",
        )
        .where(length("span") <= max_span_length)
    )
    matches = _with_deletion_variants(spans, "span").join(
        _with_deletion_variants(spellings, "spelling"), "variant"
    )
    match_struct = (
        "struct(brand, learned, first, last,"
        " levenshtein(span, spelling) AS slips, length(spelling) AS letters)"
    )
    is_better_overlapping_match = (
        "rival -> rival.brand != brand AND rival.first <= last AND rival.last >= first"
        " AND rival.letters - 2 * rival.slips > letters - 2 * slips"
    )
    return (
        summarize(matches, ["name"], finds=f"collect_set({match_struct})")
        .selectExpr("*", "inline(finds)")
        .selectExpr(
            "name",
            "brand",
            "concat(if(learned, 'learned', 'listed'), slips) AS kind",
            "slips / letters AS slips_per_letter",
            "ln(letters) AS log_letters",
            "ln(first) AS log_place",
            f"exists(finds, {is_better_overlapping_match}) AS overshadowed",
        )
    )


def _with_predicted_brand(
    matches: DataFrame, classifier: PipelineModel, df: DataFrame
) -> DataFrame:
    accepted_matches = with_probability(matches, classifier, "chance").where(
        "chance >= 0.5"
    )
    predictions = summarize(
        accepted_matches, ["name"], predicted_brand="max(struct(chance, brand)).brand"
    )
    return df.join(checkpoint(predictions), "name", "left").fillna(
        "", "predicted_brand"
    )


@dataclass(frozen=True)
class BrandModel:
    """Known brand spellings and the classifier that scores matches against them."""

    spellings: DataFrame
    classifier: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_brand`` based on ``name``; empty if no match scores at least 0.5."""
        matches = find_spelling_matches(df.select("name").distinct(), self.spellings)
        return _with_predicted_brand(matches, self.classifier, df)

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        replace_table(self.spellings, f"{path}/spellings")
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BrandModel:
        """Load a saved model for scoring later crawls."""
        return cls(
            spark.read.parquet(f"{path}/spellings"),
            PipelineModel.load(f"{path}/classifier"),
        )


def learned_brand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model for brands the dictionary misses and predict each labelled name's brand."""
    output_dir = output_dir or default_output_dir(spark, "learned_brand")
    labels = read_for_parsing(spark, data_dir, "brand_labels")
    rules = read_table(spark, data_dir, "brand_rules")
    train_df = labels.where("NOT holdout").select("name", "reviewed_brand").dropna()
    spellings = checkpoint(build_brand_spellings(rules, train_df.distinct()))
    matches = checkpoint(
        find_spelling_matches(labels.select("name").distinct(), spellings)
    )
    classifier = train_classifier(
        matches.join(train_df, "name"), _FEATURES, "brand = reviewed_brand"
    )
    BrandModel(spellings, classifier).save(f"{output_dir}/model")

    predictions = _with_predicted_brand(matches, classifier, labels)
    metrics = predictions.where("holdout").selectExpr(
        "count(reviewed_brand) AS held_out",
        "avg(int(predicted_brand = reviewed_brand)) AS accuracy",
    )
    report(spark, output_dir, **metrics.first().asDict())
    return predictions.select("label_id", "holdout", "predicted_brand")

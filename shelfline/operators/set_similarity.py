"""An exact self-join of word sets on Jaccard similarity.

Equally sized sets that differ only in words unique to them have the same similarity to every other
set, so they form one equivalence class and are compared once. This handles any number of duplicates
and near-duplicates. Classes are joined with the prefix, length and position filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008): with words globally ordered by
ascending frequency, two similar sets must share a word in their prefixes. Only rare words are used
as join keys, and no pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfline.operators.aggregates import summarize
from shelfline.operators.skew import salted_join

# The cost per word is quadratic in the number of sets containing it, so keep salt buckets small.
SETS_PER_SLICE = 2_000

CLASS_COLUMNS = ("class_id", "block", "size", "words")


def assign_equivalence_classes(items: DataFrame, key: str) -> DataFrame:
    """Assign each item the ``class_id`` of its equivalence class.

    ``items`` should be materialized and have a unique ``key``, a ``block`` and distinct ``words``.
    In the result, ``size`` is the total word count and ``words`` holds only the words shared with
    other items in the block, rarest first. Items without a block or without words are dropped.
    """
    other_columns = [column for column in items.columns if column != "words"]
    exploded_df = items.selectExpr(
        *other_columns, "size(words) AS size", "explode(words) AS word"
    )
    counted_df = salted_join(
        exploded_df,
        exploded_df.groupBy("block", "word").count(),
        ["block", "word"],
        key,
    )
    shared_words = (
        "sort_array(collect_list(if(count > 1, struct(count, word), NULL))).word"
    )
    word_sets = summarize(counted_df, [*other_columns, "size"], words=shared_words)
    return word_sets.selectExpr(
        "*", "md5(to_json(struct(block, size, words))) AS class_id"
    )


def _explode_prefixes(
    classes: DataFrame, side: str, min_overlap: Fraction
) -> DataFrame:
    """Explode each class into one row per prefix word.

    The prefix is long enough to match any class that shares at least the ``min_overlap`` fraction
    of its words.
    """
    prefix_length = f"int(size * {(1 - min_overlap).numerator} div {(1 - min_overlap).denominator}) + 1"
    unique_count = "(size - size(words))"
    return classes.selectExpr(
        "block",
        f"struct(*) AS {side}",
        f"posexplode(slice(words, 1, greatest({prefix_length} - {unique_count}, 0))) AS (skipped_{side}, word)",
    )


def find_similar_classes(
    classes: DataFrame, threshold: Fraction, sets_per_slice: int = SETS_PER_SLICE
) -> DataFrame:
    """Return the class pairs ``a`` and ``b`` whose ``similarity`` is at least ``threshold``.

    ``classes`` should be materialized and have one row per class. A class is also paired with
    itself if two of its members would be similar. Every other pair is emitted once, for its rarest
    common word.
    """

    def meets_threshold(overlap: str) -> str:
        union_size = f"(a.size + b.size - {overlap})"
        return f"{overlap} * {threshold.denominator} >= {union_size} * {threshold.numerator}"

    index_prefixes = _explode_prefixes(classes, "a", 2 * threshold / (1 + threshold))
    probe_prefixes = _explode_prefixes(classes, "b", threshold)
    candidate_pairs = (
        salted_join(
            index_prefixes,
            probe_prefixes,
            ["block", "word"],
            "a.class_id",
            sets_per_slice,
        )
        .where("a.size < b.size OR (a.size = b.size AND a.class_id < b.class_id)")
        .where(
            meets_threshold(
                "least(size(a.words) - skipped_a, size(b.words) - skipped_b)"
            )
        )
        .selectExpr("*", "array_intersect(a.words, b.words) AS common")
        .where("get(common, 0) = word")
        .selectExpr("a", "b", "size(common) AS overlap")
    )
    return (
        candidate_pairs.union(
            classes.selectExpr("struct(*) AS a", "struct(*) AS b", "size(words)")
        )
        .where(meets_threshold("overlap"))
        .selectExpr("a", "b", "overlap / (a.size + b.size - overlap) AS similarity")
    )

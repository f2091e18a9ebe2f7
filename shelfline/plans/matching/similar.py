"""Match listings of the same product across shops and cluster them into a product master.

A group is one shop's listings within one equivalence class of word sets. Only the pair output
expands groups into individual listings; clustering links the groups directly, so it stays linear
even when the number of listing pairs does not.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from shelfline.functions.names import millilitres, product_words
from shelfline.operators.aggregates import summarize
from shelfline.operators.components import connected_components
from shelfline.operators.reductions import read_current_listings
from shelfline.operators.set_similarity import (
    CLASS_COLUMNS,
    SETS_PER_SLICE,
    assign_equivalence_classes,
    find_similar_classes,
)
from shelfline.operators.skew import salted_join
from shelfline.session import checkpoint

MIN_SIMILARITY = Fraction(3, 5)

_LISTING_COLUMNS = ("shop", "normalized_name", "capacity", "packing")


def _get_group_members(listings: DataFrame) -> DataFrame:
    """Assign an equivalence class and ``group`` to listings with a size and words; checkpointed."""
    tokenized = listings.select(
        "code",
        "shop",
        concat(millilitres(col("capacity")), lit("x"), "packing").alias("block"),
        product_words(col("normalized_name")).alias("words"),
    )
    return checkpoint(
        assign_equivalence_classes(tokenized, "code").selectExpr(
            "*", "class_id || shop AS group"
        )
    )


def _find_similar_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-shop pairs of groups that meet the similarity threshold."""
    classes = checkpoint(summarize(members, CLASS_COLUMNS, shops="collect_set(shop)"))
    return (
        find_similar_classes(classes, threshold)
        .selectExpr("*", "explode(a.shops) AS shop_a")
        .selectExpr("*", "explode(b.shops) AS shop_b")
        .where("shop_a < shop_b OR (shop_a > shop_b AND a.class_id != b.class_id)")
        .selectExpr(
            "a.class_id || shop_a AS group_a",
            "b.class_id || shop_b AS group_b",
            "similarity",
        )
    )


def pair_listings(
    listings: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all cross-shop listing pairs with the same size and sufficient word overlap."""
    members = _get_group_members(checkpoint(listings))
    pairs = _find_similar_groups(members, threshold)
    for code, shop, group in (
        ("code_a", "shop_a", "group_a"),
        ("code_b", "shop_b", "group_b"),
    ):
        group_codes = members.select("code", "shop", "group").toDF(code, shop, group)
        pairs = salted_join(group_codes, pairs, [group], code, SETS_PER_SLICE)
    return pairs.selectExpr(
        "least(code_a, code_b) AS code_a",
        "greatest(code_a, code_b) AS code_b",
        "if(code_a < code_b, shop_a, shop_b) AS shop_a",
        "if(code_a < code_b, shop_b, shop_a) AS shop_b",
        "similarity",
    )


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings across shops by name, since product keys can miss or conflate products."""
    return pair_listings(read_current_listings(spark, data_dir, *_LISTING_COLUMNS))


def cluster_listings(
    listings: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Cluster listings into connected components of similar pairs, labelled by minimum code."""
    listings = checkpoint(listings)
    members = _get_group_members(listings)
    edges = _find_similar_groups(members, threshold).drop("similarity")
    connected = members.join(connected_components(edges).toDF("group", "root"), "group")
    # Listings in a group with no edges stay singletons: they share a shop, so they never match.
    assignments = checkpoint(
        listings.join(connected.select("code", "root"), "code", "left").selectExpr(
            "code", "shop", "coalesce(root, code) AS root"
        )
    )
    clusters = summarize(
        assignments,
        ["root"],
        cluster_id="min(code)",
        cluster_size="count(*)",
        shop_count="bigint(size(collect_set(shop)))",
    )
    return salted_join(assignments, clusters, ["root"], spread_by="code").drop(
        "root", "shop"
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cross-shop product master by clustering listings with similar names."""
    return cluster_listings(read_current_listings(spark, data_dir, *_LISTING_COLUMNS))

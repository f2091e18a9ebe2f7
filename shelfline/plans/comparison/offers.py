"""Compare offers for the same product key across shops.

All jobs here read offers, which are unique per product key, shop and day. The arrays and pairs
built for a key and day are therefore bounded by the size of the shop registry, regardless of how
many cards show the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from shelfline.functions.dates import WEEK_START
from shelfline.operators.aggregates import summarize
from shelfline.operators.quantiles import (
    LOWER_MEDIAN_RANK,
    UPPER_MEDIAN_RANK,
    get_values_at_ranks,
)
from shelfline.operators.reductions import (
    get_best_offers,
    get_current_offers,
    read_cards_and_rules,
)
from shelfline.operators.requests import shop_keys
from shelfline.session import checkpoint
from shelfline.sources.tables import read_table


def shop_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalogue to each shop's best price per product key and day.

    Only keys with a brand and a capacity are included, since others would merge unrelated products.
    """
    return get_best_offers(*read_cards_and_rules(spark, data_dir))


def _collect_sorted_offers(offers: DataFrame, sort_columns: str) -> DataFrame:
    """Collect the offers for each product key and day into a sorted array."""
    return summarize(
        offers,
        ["product_key", "crawl_date"],
        offers=f"sort_array(collect_list(struct({sort_columns})))",
    )


def match_keys(offers: DataFrame) -> DataFrame:
    """Return the shops offering each product key per day, and the range of their best prices."""
    return _collect_sorted_offers(offers, "shop, best_price").selectExpr(
        "product_key",
        "crawl_date",
        "bigint(size(offers)) AS shop_count",
        "array_join(offers.shop, ',') AS shop_list",
        "array_min(offers.best_price) AS min_price",
        "array_max(offers.best_price) AS max_price",
    )


def key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products across shops by key, listing each day's shops and price range."""
    return match_keys(shop_offers(spark, data_dir))


def find_two_cheapest_offers(offers: DataFrame) -> DataFrame:
    """Return the two cheapest offers per product key and day, breaking ties by ascending shop key."""
    return _collect_sorted_offers(offers, "best_price, shop").selectExpr(
        "product_key",
        "crawl_date",
        "offers[0].shop AS shop",
        "offers[0].best_price AS best_price",
        "get(offers, 1).shop AS next_shop",
        "get(offers, 1).best_price AS next_price",
    )


def cheapest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest and second-cheapest shop for each product key and day."""
    return find_two_cheapest_offers(shop_offers(spark, data_dir))


def compute_shop_price_gaps(offers: DataFrame) -> DataFrame:
    """Return the price difference (``shop_a`` minus ``shop_b``) per product key, day and shop pair."""
    return (
        _collect_sorted_offers(offers, "shop, best_price")
        .selectExpr("*", "posexplode(offers) AS (place, a)")
        .selectExpr("*", "explode(slice(offers, place + 2, size(offers))) AS b")
        .selectExpr(
            "product_key",
            "crawl_date",
            "a.shop AS shop_a",
            "b.shop AS shop_b",
            "a.best_price AS price_a",
            "b.best_price AS price_b",
            "price_a - price_b AS gap",
            "100D * gap / price_b AS gap_percent",
        )
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap for each pair of shops that offer the same product key on a day."""
    return compute_shop_price_gaps(shop_offers(spark, data_dir))


def score_shop_pairs(gaps: DataFrame) -> DataFrame:
    """Return how often each shop was cheaper and the exact median price ratio, per week and pair."""
    group_keys = ["week_start", "shop_a", "shop_b"]
    outcomes = gaps.selectExpr(
        WEEK_START,
        "shop_a",
        "shop_b",
        "price_a / price_b AS ratio",
        "sign(gap) AS side",
    )
    counts = checkpoint(outcomes.groupBy(*group_keys, "ratio", "side").count())
    scores = summarize(
        counts,
        group_keys,
        compared="sum(count)",
        a_cheaper="sum(if(side < 0, count, 0))",
        b_cheaper="sum(if(side > 0, count, 0))",
        ties="sum(if(side = 0, count, 0))",
    )
    median_bounds = get_values_at_ranks(
        counts, group_keys, "ratio", low=LOWER_MEDIAN_RANK, high=UPPER_MEDIAN_RANK
    )
    return scores.join(median_bounds, group_keys).selectExpr(
        *scores.columns, "(low + high) / 2 AS median_ratio"
    )


def shop_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of shops per week on the products that both sell."""
    return score_shop_pairs(price_gaps(spark, data_dir))


def build_comparison_sheet(offers: DataFrame, shops: list[str]) -> DataFrame:
    """Pivot the latest prices to a row per key and a column per shop, with their date range."""
    price_columns = [
        F.max(when(col("shop") == shop, col("best_price"))).alias(shop)
        for shop in shops
    ]
    return (
        get_current_offers(offers)
        .groupBy("product_key")
        .agg(
            F.min("crawl_date").alias("oldest_date"),
            F.max("crawl_date").alias("newest_date"),
            *price_columns,
        )
    )


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current comparison sheet: one row per product key, one price column per shop."""
    shops = shop_keys(read_table(spark, data_dir, "shops"))
    return build_comparison_sheet(shop_offers(spark, data_dir), shops)


def find_missing_products(offers: DataFrame) -> DataFrame:
    """Return, per week and active shop, the keys it lacks that at least two other shops offer."""
    weekly_products = checkpoint(
        summarize(
            offers.selectExpr("*", WEEK_START),
            ["week_start", "product_key"],
            sellers="collect_set(shop)",
            lowest_price="min(best_price)",
        )
    )
    active_shops = summarize(
        weekly_products.selectExpr("week_start", "explode(sellers) AS shop"),
        ["week_start"],
        active="collect_set(shop)",
    )
    # Safe to broadcast: active_shops has one row per calendar week, regardless of offer volume.
    return (
        weekly_products.where("size(sellers) >= 2")
        .join(broadcast(active_shops), "week_start")
        .selectExpr(
            "week_start",
            "explode(array_except(active, sellers)) AS shop",
            "product_key",
            "bigint(size(sellers)) AS rival_count",
            "lowest_price",
        )
    )


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per week, the products that a shop lacks but at least two competitors sell."""
    return find_missing_products(shop_offers(spark, data_dir))

"""Price leadership: which shops change prices first, and which ones follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfline.operators.aggregates import summarize
from shelfline.plans.comparison.offers import shop_offers
from shelfline.session import checkpoint

MAX_LAG_DAYS = 3


def count_follower_moves(offers: DataFrame) -> DataFrame:
    """Return the follow count and mean lag for each ordered pair of shops with price moves.

    A move follows another shop if that shop moved the price of the same product key in the same
    direction one to three days earlier. The lookback window holds at most three moves per shop and
    avoids a self-join of the moves.
    """
    price_change = "best_price - lag(best_price) OVER (PARTITION BY product_key, shop ORDER BY crawl_date)"
    lookback_window = (
        "OVER (PARTITION BY product_key, direction ORDER BY day"
        f" RANGE BETWEEN {MAX_LAG_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    latest_competitor_moves = (
        "filter(recent, m -> m.shop != shop"
        " AND NOT exists(recent, n -> n.shop = m.shop AND n.day > m.day))"
    )
    # Also pair each move with itself, so that a shop's self-pair gives its total move count.
    move_pairs = (
        offers.repartition("product_key")
        .selectExpr(
            "product_key",
            "shop",
            "unix_date(crawl_date) AS day",
            f"sign({price_change}) AS direction",
        )
        .where("direction != 0")
        .selectExpr(
            "shop",
            "day",
            f"collect_list(struct(shop, day)) {lookback_window} AS recent",
        )
        .selectExpr(
            "*",
            f"explode(array_append({latest_competitor_moves}, struct(shop, day))) AS move",
        )
        .selectExpr(
            "move.shop AS leader", "shop AS follower", "day - move.day AS lag_days"
        )
    )
    pair_stats = checkpoint(
        summarize(
            move_pairs,
            ["leader", "follower"],
            followed="count(*)",
            mean_lag_days="avg(lag_days)",
        )
    )
    move_counts = pair_stats.where("leader = follower").selectExpr(
        "follower", "followed AS moves"
    )
    return (
        move_counts.withColumn(
            "all_movers", move_counts.selectExpr("collect_list(follower)").scalar()
        )
        .withColumn("leader", expr("explode(array_remove(all_movers, follower))"))
        .join(pair_stats, ["leader", "follower"], "left")
        .selectExpr(
            "leader",
            "follower",
            "moves",
            "coalesce(followed, 0) AS followed",
            "mean_lag_days",
        )
    )


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how fast each shop follows another shop's price moves."""
    return count_follower_moves(shop_offers(spark, data_dir))

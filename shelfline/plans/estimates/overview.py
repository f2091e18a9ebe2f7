"""Listing counts, price percentiles and the most frequent product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, lit

from shelfline.functions.dates import WEEK_START
from shelfline.operators.aggregates import TOTAL_LABEL, summarize
from shelfline.operators.catalog import (
    HAS_NAME,
    HAS_PRICE,
    CatalogRules,
    with_name_attributes,
    with_prices,
)
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.quantiles import get_values_at_ranks
from shelfline.operators.reductions import NAME_VARIANT_KEY, read_cards_and_rules
from shelfline.schemas import PRICE_FIELDS
from shelfline.session import checkpoint
from shelfline.sources.tables import read_lookup, read_table

# Sketches of 2 ** 14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14

PRICE_PERCENTILES = (10, 50, 90)

# A name is a heavy hitter if it appears on at least one in this many of a shop's cards.
HEAVY_HITTER_ONE_IN = 100


def count_listings(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Estimate distinct codes and keys per shop and across shops, by day, by week and in total.

    HyperLogLog sketches are built once per shop and day. Every rollup is a union of those
    sketches, which avoids shuffling the codes again for each period.
    """
    name_variants = summarize(
        cards.where("error IS NULL"), NAME_VARIANT_KEY, dates="collect_set(crawl_date)"
    )
    named = filter_without_pushdown(rules.identify(name_variants), HAS_NAME)
    daily_sketches = checkpoint(
        summarize(
            named.withColumn("crawl_date", explode("dates")),
            ["shop", "crawl_date"],
            codes=f"hll_sketch_agg(code, {SKETCH_BITS})",
            keys=f"hll_sketch_agg(product_key, {SKETCH_BITS})",
        )
    )
    periods_expr = "stack(3, 'day', crawl_date, 'week', week_start, 'total', first_day)"
    rollup_rows = (
        daily_sketches.withColumn(
            "first_day", daily_sketches.selectExpr("min(crawl_date)").scalar()
        )
        .withColumn("shop", explode(array("shop", lit(TOTAL_LABEL))))
        .selectExpr("*", WEEK_START)
        .selectExpr("*", f"{periods_expr} AS (period, period_start)")
    )
    return summarize(
        rollup_rows,
        ["shop", "period", "period_start"],
        listings="hll_sketch_estimate(hll_union_agg(codes))",
        product_keys="hll_sketch_estimate(hll_union_agg(keys))",
    )


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listings and product keys of each shop by day, by week and overall."""
    return count_listings(*read_cards_and_rules(spark, data_dir))


def estimate_price_percentiles(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Count priced cards and compute percentiles of their current price per brand and pack size.

    Cards with identical texts are pre-aggregated and parsed once. Percentiles are computed from
    those counts rather than with Spark's sketch, which would lose precision on a 17-digit price and
    return a value that no card has.
    """
    grouped = cards.where("error IS NULL").groupBy(*NAME_VARIANT_KEY, *PRICE_FIELDS)
    priced = filter_without_pushdown(
        with_prices(rules.identify(grouped.count())), HAS_PRICE
    )
    counts = summarize(
        priced, ["brand", "packing", "price_after_promotion"], count="sum(count)"
    )
    rank_exprs = {
        f"p{percent}": f"(n * {percent} + 99) div 100" for percent in PRICE_PERCENTILES
    }
    percentiles = get_values_at_ranks(
        checkpoint(counts), ["brand", "packing"], "price_after_promotion", **rank_exprs
    )
    return percentiles.withColumnRenamed("n", "cards")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical price range of each brand and pack size."""
    return estimate_price_percentiles(*read_cards_and_rules(spark, data_dir))


def find_heavy_hitter_names(cards: DataFrame, shops: DataFrame) -> DataFrame:
    """Return normalized names that account for at least 1% of their shop's named cards."""
    name_variants = (
        cards.where("error IS NULL")
        .join(shops, "shop", "semi")
        .groupBy("shop", "name")
        .count()
    )
    named = filter_without_pushdown(with_name_attributes(name_variants), HAS_NAME)
    name_counts = checkpoint(
        summarize(named, ["shop", "normalized_name"], cards="sum(count)")
    )
    # Small enough to broadcast: one row per registered shop.
    shop_totals = broadcast(summarize(name_counts, ["shop"], total="sum(cards)"))
    return (
        name_counts.join(shop_totals, "shop")
        .where(f"cards * {HEAVY_HITTER_ONE_IN} >= total")
        .selectExpr("shop", "normalized_name", "cards / total AS share")
    )


def approx_shelf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names with the largest share of each shop's cards, such as sponsored products."""
    return find_heavy_hitter_names(
        read_table(spark, data_dir, "raw_cards"), read_lookup(spark, data_dir, "shops")
    )

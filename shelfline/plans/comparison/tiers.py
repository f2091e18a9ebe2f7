"""Cluster products into market tiers, from budget to premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from shelfline.functions.prices import PRICE_OUTLIER_THRESHOLD
from shelfline.operators.aggregates import summarize
from shelfline.operators.breaks import compute_natural_breaks
from shelfline.plans.comparison.offers import shop_offers
from shelfline.plans.comparison.volumes import with_litre_price
from shelfline.session import checkpoint

NUM_TIERS = 4


def assign_tiers(offers: DataFrame, num_tiers: int = NUM_TIERS) -> DataFrame:
    """Return each key's median price per litre, its tier (1 is cheapest) and the tier's price.

    A key has at most one offer per shop and day, which bounds the array collected for its median.
    """
    lower_median = (
        "get(sort_array(collect_list(litre_price)), int((count(*) - 1) div 2))"
    )
    litre_prices = with_litre_price(
        offers.where(f"best_price < {PRICE_OUTLIER_THRESHOLD}")
    )
    median_prices = checkpoint(
        summarize(litre_prices, ["product_key"], litre_price=lower_median)
    )
    clusters = compute_natural_breaks(median_prices, "litre_price", num_tiers)
    tier = sum(
        ((col("litre_price") > cluster.top).cast("int") for cluster in clusters[:-1]),
        lit(1),
    )
    centres = lit([cluster.centre for cluster in clusters]).cast("array<double>")
    return median_prices.withColumns(
        {"tier": tier, "tier_price": try_element_at(centres, tier)}
    )


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product keys into four market tiers by their price per litre."""
    return assign_tiers(shop_offers(spark, data_dir))

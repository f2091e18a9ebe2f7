"""Estimate each shop's price level, controlling for its product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.prices import PRICE_OUTLIER_THRESHOLD
from shelfline.operators.fixed_effects import estimate_cell_effects
from shelfline.plans.comparison.offers import shop_offers


def estimate_price_levels(offers: DataFrame) -> DataFrame:
    """Fit a price factor per shop and day, using a fixed-effects model with one base price per key.

    Within each group of shop-days connected by shared product keys, directly or transitively, the
    factors have a geometric mean of 1.
    """
    observations = offers.where(f"best_price < {PRICE_OUTLIER_THRESHOLD}").selectExpr(
        "product_key AS item",
        "concat(crawl_date, ' ', shop) AS cell",
        "ln(best_price) AS value",
    )
    return estimate_cell_effects(observations).selectExpr(
        "substr(cell, instr(cell, ' ') + 1) AS shop",
        "date(substring_index(cell, ' ', 1)) AS crawl_date",
        "observations AS offers",
        "exp(effect) AS price_level",
    )


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's daily price level; above 1 means more expensive than average."""
    return estimate_price_levels(shop_offers(spark, data_dir))

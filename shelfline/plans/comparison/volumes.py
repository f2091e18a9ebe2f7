"""Unit prices per litre and per item, for comparing different capacities and pack sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.names import volume_ml
from shelfline.plans.comparison.offers import shop_offers

BEST_OFFERS_PER_BRAND = 3


def with_litre_price(offers: DataFrame) -> DataFrame:
    """Add ``volume_ml`` and ``litre_price``, dropping offers without a usable capacity."""
    return (
        offers.withColumn("volume_ml", volume_ml(col("capacity"), col("packing")))
        .where("volume_ml IS NOT NULL")
        .selectExpr("*", "1000D * best_price / volume_ml AS litre_price")
    )


def find_cheapest_per_litre(
    offers: DataFrame, top_n: int = BEST_OFFERS_PER_BRAND
) -> DataFrame:
    """Return the ``top_n`` cheapest offers per brand and day, ranked by price per litre.

    Spark applies the limit in every task before the shuffle, so a skewed brand shuffles few rows.
    """
    window_spec = (
        "PARTITION BY brand, crawl_date ORDER BY litre_price, product_key, shop"
    )
    return (
        with_litre_price(offers)
        .selectExpr(
            "brand",
            "crawl_date",
            f"row_number() OVER ({window_spec}) AS place",
            "product_key",
            "shop",
            "best_price",
            "volume_ml",
            "litre_price",
        )
        .where(col("place") <= top_n)
    )


def best_litre_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brand's three cheapest offers per litre each day, across shops and pack sizes."""
    return find_cheapest_per_litre(shop_offers(spark, data_dir))


def compare_packs(offers: DataFrame) -> DataFrame:
    """Compare each multipack with the single item of the same shop, brand, capacity and day."""
    product_window = "OVER (PARTITION BY shop, crawl_date, brand, capacity)"
    return (
        offers.selectExpr(
            "*",
            f"max(if(packing = '1', best_price, NULL)) {product_window} AS single_price",
        )
        .where("packing != '1' AND single_price IS NOT NULL")
        .selectExpr(
            "product_key",
            "shop",
            "crawl_date",
            "best_price AS pack_price",
            "single_price",
            "best_price / int(packing) AS item_price",
            "100 * (single_price - item_price) / single_price AS saving_percent",
        )
    )


def pack_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multipack's saving or markup relative to single items in the same shop."""
    return compare_packs(shop_offers(spark, data_dir))

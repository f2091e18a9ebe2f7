"""One job per catalogue rule, for tracing a value back to its source card.

Each job returns one row per row of ``raw_cards``, including duplicates and failed cards. Jobs with
shop-specific rules exclude cards from unregistered shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.brands import BrandDictionary
from shelfline.operators.catalog import (
    CatalogRules,
    with_name_attributes,
    with_prices,
    with_shop_rules,
)
from shelfline.sources.tables import read_for_parsing, read_lookup, read_table


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_cards")


def _read_shop_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_shop_rules(
        _cards(spark, data_dir), read_lookup(spark, data_dir, "shops")
    )


def parse_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the capacity in ml or cl from each product name."""
    return with_name_attributes(_cards(spark, data_dir)).select("card_id", "capacity")


def parse_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack size from each name, both raw and restricted to sizes that shops sell."""
    return with_name_attributes(_cards(spark, data_dir)).select(
        "card_id", "packing_raw", "packing"
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each name to an accent-free form so that spellings match across shops."""
    return with_name_attributes(_cards(spark, data_dir)).select(
        "card_id", "normalized_name"
    )


def parse_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each card with its brand and the dictionary rule that matched."""
    brands = BrandDictionary(read_table(spark, data_dir, "brand_rules"))
    tagged = brands.tag(with_name_attributes(_cards(spark, data_dir)), "lowered_name")
    return tagged.select("card_id", "brand", "rule_rank")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price texts into its list price and current price."""
    return with_prices(_cards(spark, data_dir)).select(
        "card_id", "price", "price_after_promotion"
    )


def parse_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's selling unit from its label, name or price, using its shop's rule."""
    return _read_shop_cards(spark, data_dir).select(
        "card_id", "shop", "name_unit", "unit"
    )


def stated_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each card's promotion fields and extract the last percentage in the text."""
    return _read_shop_cards(spark, data_dir).select(
        "card_id", "shop", "promo_text", "stated"
    )


def computed_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's promotion and whether it was stated or computed from the prices."""
    origin_expr = "CASE WHEN stated != '' THEN 'stated' WHEN promotion != '' THEN 'computed' ELSE 'none' END"
    return _read_shop_cards(spark, data_dir).selectExpr(
        "card_id", "shop", "promotion", f"{origin_expr} AS origin"
    )


def card_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's conditions as its note, excluding article numbers some shops put there."""
    return _read_shop_cards(spark, data_dir).select("card_id", "shop", "note")


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's link to a product URL using its shop's rule."""
    return _read_shop_cards(spark, data_dir).select("card_id", "shop", "url")


def product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's product key (shared across shops) and code (stable within its shop)."""
    identified = CatalogRules.read(spark, data_dir).identify(_cards(spark, data_dir))
    return identified.select("card_id", "shop", "product_key", "code")

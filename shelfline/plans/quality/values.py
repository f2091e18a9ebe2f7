"""Data quality checks for values parsed from cards. Duplicate cards are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, rtrim

from shelfline.functions.prices import AMOUNT_TYPE
from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import (
    IS_COMPARABLE,
    DISCOUNT_PERCENT,
    IS_PACKING_OVERRIDDEN,
    HAS_PRICE,
    CatalogRules,
    with_shop_rules,
)
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.quantiles import LOWER_MEDIAN_RANK, get_values_at_ranks
from shelfline.operators.reductions import (
    NAME_VARIANT_KEY,
    parse_distinct_texts,
    get_priced_cards,
    read_cards_and_rules,
)
from shelfline.operators.skew import salted_join
from shelfline.schemas import PRICE_FIELDS
from shelfline.session import checkpoint, materialize
from shelfline.sources.tables import read_for_parsing, read_lookup

# Outliers differ by more than this factor from the median price of at least MIN_PEERS cards.
OUTLIER_FACTOR = 5
MIN_PEERS = 5

_MISSING_VALUE_CONDITIONS = {
    "no_name": "name = ''",
    "no_brand": "brand = ''",
    "no_capacity": "capacity = ''",
    "no_unit": "unit = ''",
    "no_price": "price_after_promotion = 0",
    "packing_forced": IS_PACKING_OVERRIDDEN,
}


def count_missing_values(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Count error-free cards per shop and day, and how many of them are missing each value."""
    text_cols = [*NAME_VARIANT_KEY, *PRICE_FIELDS, "unit_label"]
    daily_counts = summarize(
        cards.where("error IS NULL"),
        [*text_cols, "crawl_date"],
        cards="count(DISTINCT card_id)",
    )
    aggs = {
        name: f"sum(if({cond}, cards, 0))"
        for name, cond in _MISSING_VALUE_CONDITIONS.items()
    }
    parsed = parse_distinct_texts(daily_counts, text_cols, rules.describe)
    return summarize(parsed, ["shop", "crawl_date"], cards="sum(cards)", **aggs)


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how many cards have no name, price, brand, capacity or unit after parsing."""
    return count_missing_values(*read_cards_and_rules(spark, data_dir))


def find_outliers(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Return the cards whose price is far from the exact median for their product key.

    Each distinct raw name, shop and price is classified once. The outliers are materialized before
    joining back to the cards, so Spark can broadcast them when they are small and split skewed
    join keys otherwise.
    """
    price_col = "price_after_promotion"
    key_cols = ["written_name", "shop", price_col]
    priced = get_priced_cards(cards).selectExpr(
        "card_id", "name AS written_name", "shop", price_col
    )
    card_counts = summarize(priced, key_cols, count="count(DISTINCT card_id)")
    keyed = rules.identify(card_counts.withColumn("name", col("written_name")))
    price_counts = checkpoint(
        filter_without_pushdown(keyed, IS_COMPARABLE).select(
            *key_cols, "product_key", "count"
        )
    )
    medians = get_values_at_ranks(
        price_counts, ["product_key"], price_col, median_price=LOWER_MEDIAN_RANK
    )
    direction = f"""
        CASE
            WHEN {price_col} > {OUTLIER_FACTOR} * median_price THEN 'high'
            WHEN {OUTLIER_FACTOR} * {price_col} < median_price THEN 'low'
        END AS direction
    """
    outliers = (
        salted_join(
            price_counts,
            medians.where(f"n >= {MIN_PEERS}"),
            ["product_key"],
            ", ".join(key_cols),
        )
        .selectExpr(
            "written_name",
            "shop",
            "product_key",
            price_col,
            "median_price",
            "n AS peers",
            direction,
        )
        .where("direction IS NOT NULL")
    )
    flagged = priced.join(materialize(outliers), key_cols)
    return flagged.select("card_id", *outliers.columns).drop("written_name").distinct()


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers for each product, usually caused by misparsed prices or pack sizes."""
    return find_outliers(*read_cards_and_rules(spark, data_dir))


def find_badge_mismatches(cards: DataFrame) -> DataFrame:
    """Return cards whose stated and computed discounts differ by more than one percentage point.

    Many badges are off by exactly one point, so both sides are multiplied by the price and compared
    as decimals to avoid rounding errors. A stated value that overflows is a mismatch in any case.
    """
    percent_text = rtrim("stated", lit("%"))
    decimal_pattern = r"\A[0-9]+(\.[0-9]{1,16})?"
    price = col("price").cast(AMOUNT_TYPE)
    stated = (
        regexp_extract(percent_text, decimal_pattern, 0).try_cast("decimal(19, 16)")
        * price
    )
    actual = (price - col("price_after_promotion").cast(AMOUNT_TYPE)).cast(
        AMOUNT_TYPE
    ) * 100
    lower, upper = ((actual + sign * price).cast("decimal(21, 0)") for sign in (-1, 1))
    within_tolerance = (stated >= lower) & (
        (stated < upper)
        | ((stated == upper) & percent_text.rlike(rf"{decimal_pattern}\z"))
    )
    cards_with_badge = filter_without_pushdown(cards, f"stated != '' AND {HAS_PRICE}")
    return (
        filter_without_pushdown(
            cards_with_badge, ~coalesce(within_tolerance, lit(False))
        )
        .withColumns(
            {
                "stated_percent": percent_text.cast("double"),
                "actual_percent": expr(DISCOUNT_PERCENT),
            }
        )
        .select(
            "card_id",
            "shop",
            "price",
            "price_after_promotion",
            "stated_percent",
            "actual_percent",
        )
        .distinct()
    )


def badge_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose stated discount is inconsistent with their regular and promotional price."""
    cards = read_for_parsing(spark, data_dir, "raw_cards").where("error IS NULL")
    return find_badge_mismatches(
        with_shop_rules(cards, read_lookup(spark, data_dir, "shops"))
    )

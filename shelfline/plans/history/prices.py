"""Price time series for individual listings.

All plans read closing prices, so a window over one listing has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.links import is_page_link
from shelfline.functions.names import volume_ml
from shelfline.operators.aggregates import get_latest_per_key
from shelfline.operators.reductions import (
    LISTING_WINDOW,
    read_closing_prices,
    read_closing_prices_with_urls,
)

TRAILING_DAYS = 7


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations to one closing price per listing and day.

    The price comes from the day's latest card with a name and a price, regardless of arrival order.
    """
    product_columns = ("normalized_name", "brand", "capacity", "packing", "product_key")
    columns = ("card_id", "shop", *product_columns, "price", "price_after_promotion")
    return read_closing_prices_with_urls(spark, data_dir, *columns).drop("href")


def find_price_changes(closing_prices: DataFrame) -> DataFrame:
    """Return the days on which a listing's current price differs from its previous observation."""
    return closing_prices.selectExpr(
        "code",
        "crawl_date",
        "shop",
        f"lag(crawl_date) OVER ({LISTING_WINDOW}) AS previous_date",
        f"lag(price_after_promotion) OVER ({LISTING_WINDOW}) AS old_price",
        "price_after_promotion AS new_price",
        "100D * (new_price - old_price) / old_price AS change_percent",
    ).where("new_price != old_price")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change in a listing's current price from one observed day to the next."""
    return find_price_changes(
        read_closing_prices(spark, data_dir, "shop", "price_after_promotion")
    )


def forward_fill_prices(closing_prices: DataFrame) -> DataFrame:
    """Forward-fill each listing's shelf price over its date range and add rolling statistics."""
    rolling_window = f"OVER (PARTITION BY code ORDER BY price_date ROWS {TRAILING_DAYS - 1} PRECEDING)"
    return (
        closing_prices.selectExpr(
            "*",
            f"datediff(lead(crawl_date) OVER ({LISTING_WINDOW}), crawl_date) AS days",
        )
        .selectExpr("*", "explode(sequence(0, coalesce(days, 1) - 1)) AS age_days")
        .selectExpr(
            "code",
            "date_add(crawl_date, age_days) AS price_date",
            "price_after_promotion AS shelf_price",
            "age_days",
        )
        .selectExpr(
            "*",
            f"min(shelf_price) {rolling_window} AS low_7d",
            f"avg(shelf_price) {rolling_window} AS mean_7d",
        )
    )


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each listing's price series and add its rolling seven-day minimum and mean."""
    return forward_fill_prices(
        read_closing_prices(spark, data_dir, "price_after_promotion")
    )


def find_shrunk_packs(closing_prices: DataFrame) -> DataFrame:
    """Return the days on which a product page's volume decreased without a price drop.

    A size change produces a new code, so the series is keyed by shop and URL instead.
    """
    with_volume = closing_prices.withColumn(
        "new_ml", volume_ml(col("capacity"), col("packing"))
    ).where(col("new_ml").isNotNull() & is_page_link(col("href")))
    page_window = "OVER (PARTITION BY shop, url ORDER BY crawl_date)"
    return (
        get_latest_per_key(
            with_volume,
            ["shop", "url", "crawl_date"],
            ["card_id"],
            ["new_ml", "price_after_promotion"],
        )
        .selectExpr(
            "shop",
            "url",
            "crawl_date",
            f"lag(crawl_date) {page_window} AS previous_date",
            f"lag(new_ml) {page_window} AS old_ml",
            "new_ml",
            f"lag(price_after_promotion) {page_window} AS old_price",
            "price_after_promotion AS new_price",
        )
        .where("new_ml < old_ml AND new_price >= old_price")
    )


def shrunk_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pages whose capacity or pack size shrank while the price did not fall."""
    columns = ("card_id", "shop", "capacity", "packing", "price_after_promotion")
    return find_shrunk_packs(read_closing_prices_with_urls(spark, data_dir, *columns))

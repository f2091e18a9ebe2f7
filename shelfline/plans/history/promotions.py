"""Promotions, detected by a strikethrough price above the current price. Badges are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfline.operators.aggregates import TOTAL_LABEL, summarize
from shelfline.operators.catalog import IS_DISCOUNTED, DISCOUNT_PERCENT
from shelfline.operators.reductions import LISTING_WINDOW, read_closing_prices

# A strikethrough price is compared with prices from the previous two weeks, provided the listing
# was observed on at least three of those days.
LOOKBACK_DAYS = 14
MIN_HISTORY_DAYS = 3

_PRICE_COLUMNS = ("price", "price_after_promotion")


def find_promotion_periods(
    closing_prices: DataFrame, at_start: Sequence[str] = ()
) -> DataFrame:
    """Return the maximal periods of consecutive calendar days on which a listing is discounted.

    Columns listed in ``at_start`` take their values from the first day of each period.
    """
    discounted_days = closing_prices.where(IS_DISCOUNTED).selectExpr(
        "*", f"date_sub(crawl_date, row_number() OVER ({LISTING_WINDOW})) AS spell"
    )
    return summarize(
        discounted_days,
        ["code", "spell"],
        start_date="min(crawl_date)",
        end_date="max(crawl_date)",
        length_days="int(count(*))",
        lowest_price="min(price_after_promotion)",
        max_discount=f"max({DISCOUNT_PERCENT})",
        **{name: f"min_by({name}, crawl_date)" for name in at_start},
    ).drop("spell")


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's continuous promotion periods, with their length and maximum discount."""
    return find_promotion_periods(read_closing_prices(spark, data_dir, *_PRICE_COLUMNS))


def find_false_discounts(closing_prices: DataFrame) -> DataFrame:
    """Return promotions whose initial strikethrough price exceeds every recently charged price."""
    lookback_window = (
        "OVER (PARTITION BY code ORDER BY unix_date(crawl_date)"
        f" RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    return (
        closing_prices.selectExpr(
            "code",
            "crawl_date AS start_date",
            "price AS struck_price",
            "price_after_promotion AS sale_price",
            f"count(*) {lookback_window} AS days_before",
            f"max(price_after_promotion) {lookback_window} AS highest_before",
            f"max(if({IS_DISCOUNTED}, crawl_date, NULL)) {lookback_window} AS last_discounted",
        )
        .where(
            "struck_price > sale_price AND NOT last_discounted <=> date_sub(start_date, 1)"
        )
        .where(f"days_before >= {MIN_HISTORY_DAYS} AND struck_price > highest_before")
        .selectExpr(
            "* EXCEPT (last_discounted)",
            "100D * (highest_before - sale_price) / highest_before AS real_discount",
        )
    )


def false_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions whose strikethrough price exceeds anything the shop recently charged."""
    return find_false_discounts(read_closing_prices(spark, data_dir, *_PRICE_COLUMNS))


def summarize_promotions(closing_prices: DataFrame) -> DataFrame:
    """Aggregate listing days, listings and discounts by shop and brand, with all subtotals.

    Days are pre-aggregated per listing, so the cube expands listing rows rather than daily rows.
    """
    listings = summarize(
        closing_prices,
        ["code", "shop", "brand"],
        days="count(*)",
        cut_days=f"count_if({IS_DISCOUNTED})",
        cut_percent=f"sum(if({IS_DISCOUNTED}, {DISCOUNT_PERCENT}, 0))",
    )
    return (
        listings.cube("shop", "brand")
        .agg(
            expr("sum(days) AS listing_days"),
            expr("count(DISTINCT code) AS listings"),
            expr("sum(cut_days) AS discounted_days"),
            expr("try_divide(sum(cut_percent), sum(cut_days)) AS mean_discount"),
        )
        .fillna(TOTAL_LABEL)
    )


def brand_shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assortment size and promotion activity by shop and brand, with all totals."""
    return summarize_promotions(
        read_closing_prices(spark, data_dir, "shop", "brand", *_PRICE_COLUMNS)
    )

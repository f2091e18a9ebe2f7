"""Shop-level assortment and price trends between consecutive crawl days.

Each listing is compared with its previous observation and grouped by that observation's date. The
shop's previous crawl date is resolved afterwards, once there is only one row per shop and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import summarize
from shelfline.operators.reductions import read_closing_prices

# A price that changes by more than this factor between crawl days is treated as a scraping error.
MAX_PRICE_FACTOR = 4

_SHOP_LISTING_WINDOW = "OVER (PARTITION BY code, shop ORDER BY crawl_date)"
_SHOP_WINDOW = "OVER (PARTITION BY shop ORDER BY crawl_date)"


def _aggregate_by_shop_day(
    closing_prices: DataFrame, **retained_aggregates: str
) -> DataFrame:
    """Compute ``listed``, ``added`` and the ``retained_aggregates`` per shop and day.

    The ``retained_aggregates`` cover listings that were also present on the shop's previous crawl
    day. They may reference ``old_price`` and default to 0 if there are no such listings.
    """
    with_previous = closing_prices.selectExpr(
        "*",
        f"lag(crawl_date) {_SHOP_LISTING_WINDOW} AS last_seen",
        f"lag(price_after_promotion) {_SHOP_LISTING_WINDOW} AS old_price",
    )
    by_last_seen = summarize(
        with_previous,
        ["shop", "crawl_date", "last_seen"],
        codes="count(*)",
        **retained_aggregates,
    )
    seen_in_previous_crawl = f"newest.last_seen = lag(crawl_date) {_SHOP_WINDOW}"
    return summarize(
        by_last_seen,
        ["shop", "crawl_date"],
        listed="sum(codes)",
        added="sum(if(last_seen IS NULL, codes, 0))",
        newest=f"max(struct(last_seen, {', '.join(retained_aggregates)}))",
    ).selectExpr(
        "* EXCEPT (newest)",
        *[
            f"if({seen_in_previous_crawl}, coalesce(newest.{name}, 0), 0) AS {name}"
            for name in retained_aggregates
        ],
    )


def count_churn(closing_prices: DataFrame) -> DataFrame:
    """Count added, returned and dropped codes per shop and crawl day."""
    return _aggregate_by_shop_day(closing_prices, kept="count(*)").selectExpr(
        "* EXCEPT (kept)",
        "listed - added - kept AS returned",
        f"lag(listed, 1, 0) {_SHOP_WINDOW} - kept AS dropped",
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each shop adds, relists and drops between its crawl days."""
    return count_churn(
        read_closing_prices(spark, data_dir, "shop", "price_after_promotion")
    )


def compute_chained_index(closing_prices: DataFrame) -> DataFrame:
    """Chain the geometric mean of price ratios per shop and crawl day into a base-100 index."""
    is_plausible = (
        f"price_after_promotion <= {MAX_PRICE_FACTOR} * old_price"
        f" AND old_price <= {MAX_PRICE_FACTOR} * price_after_promotion"
    )
    return _aggregate_by_shop_day(
        closing_prices,
        matched=f"count_if({is_plausible})",
        log_factor=f"avg(ln(price_after_promotion / old_price)) FILTER (WHERE {is_plausible})",
    ).selectExpr(
        "shop",
        "crawl_date",
        "matched",
        "exp(log_factor) AS day_factor",
        f"100 * exp(sum(log_factor) {_SHOP_WINDOW}) AS index_value",
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per shop that is unaffected by assortment changes."""
    return compute_chained_index(
        read_closing_prices(spark, data_dir, "shop", "price_after_promotion")
    )

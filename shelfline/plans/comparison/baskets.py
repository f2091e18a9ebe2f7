"""Compare the cost of the same shopping basket across shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfline.functions.dates import WEEK_START
from shelfline.functions.prices import PRICE_OUTLIER_THRESHOLD
from shelfline.operators.aggregates import summarize
from shelfline.plans.comparison.offers import shop_offers
from shelfline.session import checkpoint


def compute_basket_costs(offers: DataFrame) -> DataFrame:
    """Return the basket cost per week and shop.

    The basket holds one unit of each product key offered by every shop active that week, priced at
    the mean of its daily best prices. ``extra_percent`` is the surcharge over the week's cheapest
    shop. Weeks in which the shops have no key in common produce no rows.
    """
    weekly_prices = checkpoint(
        summarize(
            offers.where(f"best_price < {PRICE_OUTLIER_THRESHOLD}").selectExpr(
                "*", WEEK_START
            ),
            ["week_start", "product_key", "shop"],
            price="avg(best_price)",
        )
    )
    offers_by_key = summarize(
        weekly_prices,
        ["week_start", "product_key"],
        offers="collect_list(struct(shop, price))",
    )
    # Safe to broadcast: one row per calendar week, regardless of the number of offers.
    active_shop_counts = broadcast(
        summarize(weekly_prices, ["week_start"], shops="size(collect_set(shop))")
    )
    basket = offers_by_key.join(active_shop_counts, "week_start").where(
        "size(offers) = shops"
    )
    return summarize(
        basket.selectExpr("week_start", "inline(offers)"),
        ["week_start", "shop"],
        products="count(*)",
        cost="sum(price)",
    ).selectExpr(
        "*",
        "100 * (cost / min(cost) OVER (PARTITION BY week_start) - 1) AS extra_percent",
    )


def basket_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly cost of the basket of products that every shop sells."""
    return compute_basket_costs(shop_offers(spark, data_dir))

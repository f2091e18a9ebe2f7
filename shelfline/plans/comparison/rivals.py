"""Competitor prices for a product while a shop has it on promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import get_latest_per_key, summarize
from shelfline.operators.catalog import IS_COMPARABLE, HAS_NAME, CatalogRules
from shelfline.operators.intervals import Intervals, overlap_join
from shelfline.operators.reductions import (
    OBSERVATION_ORDER,
    NAME_VARIANT_KEY,
    parse_distinct_texts,
    get_priced_cards,
    read_cards_and_rules,
)
from shelfline.plans.history.promotions import find_promotion_periods
from shelfline.session import materialize

BIN_DAYS = 7

_CLOSING_COLUMNS = (*OBSERVATION_ORDER, "price", "price_after_promotion")
_PROMOTION_PERIOD_COLUMNS = (
    "code",
    "start_date",
    "end_date",
    "shop",
    "product_key",
    "lowest_price",
)


def find_price_periods(offers: DataFrame) -> DataFrame:
    """Return the maximal runs of consecutive days with the same best price, per key and shop."""
    group_keys = ["product_key", "shop", "best_price"]
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY crawl_date)"
    )
    islands = offers.selectExpr("*", f"date_sub(crawl_date, {row_number}) AS period")
    date_bounds = {"first_day": "min(crawl_date)", "last_day": "max(crawl_date)"}
    return summarize(islands, [*group_keys, "period"], **date_bounds).drop("period")


def join_competitor_prices(
    promotion_periods: DataFrame, price_periods: DataFrame
) -> DataFrame:
    """Join each promotion period to other shops' overlapping price periods for the same key.

    ``promotion_periods`` should be materialized.
    """
    competitor_periods = price_periods.selectExpr(
        "product_key",
        "shop AS rival_shop",
        "first_day AS rival_start",
        "last_day AS rival_end",
        "best_price AS rival_price",
    )
    overlaps = overlap_join(
        Intervals(
            promotion_periods.select(*_PROMOTION_PERIOD_COLUMNS),
            "start_date",
            "end_date",
        ),
        Intervals(competitor_periods, "rival_start", "rival_end"),
        ["product_key"],
        BIN_DAYS,
    )
    return overlaps.where("shop != rival_shop").selectExpr(
        *_PROMOTION_PERIOD_COLUMNS,
        *competitor_periods.columns[1:],
        "int(overlap) AS overlap_days",
        "rival_price < lowest_price AS undercut",
    )


def _aggregate_daily_name_variants(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Return the last card and lowest price per name variant and day.

    Computing both together lets one scan feed both sides of the promotion-to-competitor join.
    """
    daily_variants = summarize(
        get_priced_cards(cards),
        [*NAME_VARIANT_KEY, "crawl_date"],
        best_price="min(price_after_promotion)",
        last=f"max(struct({', '.join(_CLOSING_COLUMNS)}))",
    )
    return parse_distinct_texts(
        daily_variants, NAME_VARIANT_KEY, rules.identify
    ).selectExpr(
        "code",
        "shop",
        "product_key",
        "crawl_date",
        "best_price",
        "last.*",
        f"{HAS_NAME} AS named",
        f"{IS_COMPARABLE} AS comparable",
    )


def promotion_rival_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List competitor prices for the same product during each promotion, flagging any undercuts.

    A competitor's price period is returned in full, even if it extends beyond the promotion.
    """
    daily_variants = materialize(
        _aggregate_daily_name_variants(*read_cards_and_rules(spark, data_dir))
    )
    listing_columns = ("shop", "product_key", "comparable")
    closing_prices = get_latest_per_key(
        daily_variants.where("named"),
        ["code", "crawl_date"],
        OBSERVATION_ORDER,
        [*_CLOSING_COLUMNS, *listing_columns],
    )
    promotion_periods = materialize(
        find_promotion_periods(closing_prices, at_start=listing_columns).where(
            "comparable"
        )
    )
    offer_keys = ["product_key", "shop", "crawl_date"]
    offers = summarize(
        daily_variants.where("comparable"), offer_keys, best_price="min(best_price)"
    )
    return join_competitor_prices(promotion_periods, find_price_periods(offers))

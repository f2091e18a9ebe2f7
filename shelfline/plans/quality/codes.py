"""Detect product code collisions and ambiguous product keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import IS_COMPARABLE, accepted_cards
from shelfline.operators.reductions import read_closing_prices

# Values that must agree across cards with the same code. A missing URL or price is not a conflict.
_COMPARED_EXPRS = {
    "names": "name",
    "urls": "nullif(url, '')",
    "prices": "nullif(price_after_promotion, 0)",
}


def find_collisions(catalog: DataFrame) -> DataFrame:
    """Return the codes that have multiple names, URLs or prices within a single run.

    Spark shuffles each row once per distinct aggregate, so this first filters to codes whose
    minimum and maximum values differ and computes distinct counts only for those.
    """
    window = "OVER (PARTITION BY run_id, code)"
    conflicts = (
        f"min({expr}) {window} != max({expr}) {window}"
        for expr in _COMPARED_EXPRS.values()
    )
    return summarize(
        catalog.selectExpr("*", f"{' OR '.join(conflicts)} AS collides").where(
            "collides"
        ),
        ["run_id", "code"],
        cards="count(DISTINCT card_id)",
        **{name: f"count(DISTINCT {expr})" for name, expr in _COMPARED_EXPRS.items()},
    )


def code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes shared by conflicting cards in one run, as uniqueness is not enforced."""
    return find_collisions(accepted_cards(spark, data_dir))


def find_mixed_keys(closing_prices: DataFrame) -> DataFrame:
    """Return product keys with multiple codes for the same shop and day, and their price spread."""
    daily_shop_stats = summarize(
        closing_prices.where(IS_COMPARABLE),
        ["product_key", "shop", "crawl_date"],
        variants="count(*)",
        spread="max(price_after_promotion) / min(price_after_promotion)",
    )
    return summarize(
        daily_shop_stats,
        ["product_key"],
        shelves="count(*)",
        mixed_shelves="count_if(variants > 1)",
        max_variants="max(variants)",
        max_spread="max(spread)",
    ).where("mixed_shelves > 0")


def key_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product keys that conflate variants and are therefore unsafe for price comparison."""
    columns = ("shop", "brand", "capacity", "product_key", "price_after_promotion")
    return find_mixed_keys(read_closing_prices(spark, data_dir, *columns))

"""Audit the allowed pack sizes against those the shops actually sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.prices import PRICE_OUTLIER_THRESHOLD
from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import IS_COMPARABLE, IS_PACKING_OVERRIDDEN
from shelfline.operators.reductions import read_current_listings
from shelfline.operators.skew import salted_join
from shelfline.session import checkpoint

_PRODUCT_KEY = ["shop", "brand", "capacity"]


def audit_packing_overrides(listings: DataFrame) -> DataFrame:
    """Count listings per pack size overridden to 1, with price evidence that they are multipacks.

    ``compared`` counts listings whose shop also sells a true single unit of the same brand and
    capacity. ``priced_as_packs`` counts those priced above 1.5 times the cheapest such unit.
    """
    comparable = checkpoint(
        listings.where(
            f"{IS_COMPARABLE} AND price_after_promotion < {PRICE_OUTLIER_THRESHOLD}"
        )
    )
    is_single = f"packing = '1' AND NOT ({IS_PACKING_OVERRIDDEN})"
    single_prices = summarize(
        comparable,
        _PRODUCT_KEY,
        single_price=f"min(if({is_single}, price_after_promotion, NULL))",
    )
    return summarize(
        salted_join(
            comparable.where(IS_PACKING_OVERRIDDEN),
            single_prices,
            _PRODUCT_KEY,
            spread_by="code",
        ),
        ["packing_raw"],
        listings="count(*)",
        shop_count="bigint(size(collect_set(shop)))",
        compared="count(single_price)",
        priced_as_packs="count_if(2 * price_after_promotion > 3 * single_price)",
        example="min(normalized_name)",
    )


def forced_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pack sizes overridden to 1, which make multipacks look like expensive single units."""
    columns = ("normalized_name", "packing_raw", "packing", "price_after_promotion")
    return audit_packing_overrides(
        read_current_listings(spark, data_dir, *_PRODUCT_KEY, *columns)
    )

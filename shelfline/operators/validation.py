"""Validate cards for the catalogue. A card is never rejected because of its content."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_reject_reason(cards: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_shop' if unregistered, else 'read_error' for any error, else null."""
    registered_shops = shops.selectExpr("shop", "true AS registered")
    return cards.join(registered_shops, "shop", "left").selectExpr(
        "* EXCEPT (registered)",
        """
        CASE
            WHEN registered IS NULL THEN 'unknown_shop'
            WHEN error IS NOT NULL THEN 'read_error'
        END AS reason
        """,
    )

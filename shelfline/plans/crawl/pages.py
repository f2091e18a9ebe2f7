"""Extract and count the product cards on landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from shelfline.schemas import CARD_FIELDS
from shelfline.sources.pages import (
    CUT_OFF,
    Layouts,
    card_array,
    extract_cards,
    empty_page_reason,
    read_layouts,
)
from shelfline.sources.tables import read_for_parsing


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product cards and their raw fields from landed HTML using each shop's selectors."""
    pages = read_for_parsing(spark, data_dir, "landed_pages")
    cards = extract_cards(pages, read_layouts(spark, data_dir))
    return cards.select("page_id", "shop", "page_no", "ordinal", *CARD_FIELDS, "error")


def count_cards(pages: DataFrame, layouts: Layouts) -> DataFrame:
    """Count found and rejected cards per page; ``status`` holds the first failure reason, if any."""
    status = coalesce(
        empty_page_reason(layouts), expr(f"if(cards_rejected > 0, '{CUT_OFF}', 'ok')")
    )
    return (
        pages.withColumn(
            "cards", card_array(layouts, fields=(), spark=pages.sparkSession)
        )
        .selectExpr(
            "*",
            "coalesce(array_size(cards), 0L) AS cards_found",
            "coalesce(array_size(array_compact(cards.error)), 0L) AS cards_rejected",
        )
        .withColumn("status", status)
        .select(
            "page_id",
            "run_id",
            "shop",
            "page_no",
            "cards_found",
            "cards_rejected",
            "status",
        )
        .distinct()
    )


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count found and rejected cards on each landed page, and report why a page has no cards."""
    pages = read_for_parsing(spark, data_dir, "landed_pages")
    return count_cards(pages, read_layouts(spark, data_dir))

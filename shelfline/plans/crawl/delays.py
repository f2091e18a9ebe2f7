"""Ingestion latency of crawled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.dates import DELAY_MINUTES, LATE_AFTER_HOURS, MAX_DELAY_HOURS
from shelfline.operators.aggregates import summarize
from shelfline.sources.tables import read_table


def measure_delays(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Count distinct delivered cards and pages, and aggregate their delays, per shop and day.

    ``late`` counts rows flagged as late in the streamed catalogue; ``too_late`` counts rows
    excluded from the live metrics.
    """
    card_delays, page_delays = (
        df.selectExpr(
            id_col, "shop", "crawl_date", f"{DELAY_MINUTES} AS minutes"
        ).distinct()
        for df, id_col in ((cards, "card_id"), (pages, "page_id"))
    )
    return summarize(
        card_delays.union(page_delays),
        ["shop", "crawl_date"],
        deliveries="count(*)",
        late=f"count_if(minutes > {60 * LATE_AFTER_HOURS})",
        too_late=f"count_if(minutes > {60 * MAX_DELAY_HOURS})",
        mean_minutes="avg(minutes)",
        max_minutes="max(minutes)",
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each shop's ingestion latency and how many rows the live metrics miss as a result."""
    cards = read_table(spark, data_dir, "raw_cards")
    return measure_delays(cards, read_table(spark, data_dir, "landed_pages"))

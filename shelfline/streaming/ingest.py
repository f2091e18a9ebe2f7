"""Streaming ingestion of product cards and landed pages into the catalog.

IDs are deduplicated in the state store, so a micro-batch never has to read the output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfline.functions.dates import LATE_AFTER_HOURS, landed_within
from shelfline.operators.catalog import CatalogRules
from shelfline.operators.repeats import parse_with_deduplication
from shelfline.operators.validation import with_reject_reason
from shelfline.schemas import (
    CARD_FIELD_SCHEMA,
    CARD_FIELDS,
    CATALOG_SCHEMA,
    TABLE_SCHEMAS,
)
from shelfline.session import materialize
from shelfline.sinks.tables import AppendOnlyTable
from shelfline.sources.pages import card_array, read_layouts
from shelfline.streaming.job import StreamJob

# The card columns read by the catalog rules. Their values repeat until the shop changes its offer.
_CARD_STRING_COLUMNS = ("shop", *CARD_FIELDS, "error")


class BaseIngestJob(StreamJob):
    """Append cards to ``catalog``, routing failed and unknown-shop cards to ``rejected_cards``."""

    card_key: tuple[str, ...]
    catalog_schema: str
    reject_schema: str
    partitions: tuple[str, ...] = ()

    def prepare(self) -> None:
        self._rules = CatalogRules.read(self.spark, self.data_dir)
        self._catalog = self._table("catalog", self.catalog_schema, *self.partitions)
        self.rejects = self._table(
            "rejected_cards", f"{self.reject_schema}, reason STRING"
        )

    def _table(self, name: str, schema: str, *partition_cols: str) -> AppendOnlyTable:
        path = f"{self.output_dir}/{name}"
        return AppendOnlyTable(
            self.spark, path, schema, ("crawl_date", *partition_cols)
        )

    def update(self, batch_df: DataFrame) -> None:
        cards = materialize(batch_df)
        is_late = ~expr(landed_within(LATE_AFTER_HOURS))
        catalog_input = cards.select(
            *self.card_key, "crawl_date", is_late.alias("late"), *_CARD_STRING_COLUMNS
        )
        self.append(
            self._catalog,
            parse_with_deduplication(
                catalog_input, _CARD_STRING_COLUMNS, self._rules.accept
            ),
        )
        validated = with_reject_reason(cards, self._rules.shops)
        self.append(self.rejects, validated.where("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return self._catalog.read(self.state.batches)


class CardIngest(BaseIngestJob):
    """Ingest cards that the browser has already extracted."""

    card_key = ("card_id",)
    catalog_schema = f"card_id BIGINT, {CATALOG_SCHEMA}, late BOOLEAN"
    reject_schema = TABLE_SCHEMAS["raw_cards"]

    def transform(self, cards: DataFrame) -> DataFrame:
        return cards.dropDuplicates(["card_id"])


class PageIngest(BaseIngestJob):
    """Ingest cards from landed pages, extracting them first to avoid shuffling HTML."""

    tables = ("landed_pages",)
    card_key = ("page_id", "ordinal")
    catalog_schema = f"page_id BIGINT, ordinal INT, {CATALOG_SCHEMA}"
    reject_schema = (
        "page_id BIGINT, ordinal INT, run_id BIGINT, shop STRING, page_no INT, crawl_date DATE, "
        f"{CARD_FIELD_SCHEMA}, error STRING"
    )
    partitions = ("source",)

    def transform(self, pages: DataFrame) -> DataFrame:
        layouts = read_layouts(self.spark, self.data_dir)
        return (
            pages.withColumn("cards", card_array(layouts, spark=pages.sparkSession))
            .drop("html")
            .dropDuplicates(["page_id"])
            .selectExpr("* EXCEPT (cards)", "posexplode(cards) AS (place, card)")
            .selectExpr("* EXCEPT (place, card)", "place + 1 AS ordinal", "card.*")
        )


def stream_card_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream cards into the catalog: deduplicate, quarantine invalid cards and flag late ones."""
    return CardIngest(spark, data_dir, output_dir).replay()


def stream_page_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pages into catalog rows as they land, exactly once across restarts."""
    return PageIngest(spark, data_dir, output_dir).replay()

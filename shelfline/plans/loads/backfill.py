"""Backfill of the daily price history from legacy CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.operators.aggregates import get_latest_per_key
from shelfline.operators.catalog import HAS_NAME, HAS_PRICE, CatalogRules
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.reductions import closing_prices, read_cards_and_rules
from shelfline.session import default_output_dir, materialize
from shelfline.sinks.tables import replace_table
from shelfline.sources.old_exports import split_records
from shelfline.sources.tables import read_for_parsing

_LISTING_DAY_KEY = ["code", "crawl_date"]
_VALUE_COLUMNS = ("shop", "product_key", "price", "price_after_promotion")


def get_exported_prices(records: DataFrame, rules: CatalogRules) -> DataFrame:
    """Derive current codes from legacy record names and keep the last record per code and day."""
    shops = rules.shops.selectExpr("shop_label AS source", "shop")
    identified = filter_without_pushdown(
        rules.identify(records.where(HAS_PRICE).join(shops, "source")), HAS_NAME
    )
    return get_latest_per_key(
        identified, _LISTING_DAY_KEY, ["file_id", "record_no"], _VALUE_COLUMNS
    )


def history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign current product codes to legacy records and merge them into the daily price history.

    The ``price_history`` table is partitioned by ``origin``. Crawled prices are written first and
    legacy records only fill the gaps, so reruns are idempotent. Records that are malformed or have
    an unknown source are written to ``rejected_records``.
    """
    output_dir = output_dir or default_output_dir(spark, "history_backfill")
    cards, rules = read_cards_and_rules(spark, data_dir)

    def write_partition(origin: str, prices: DataFrame) -> DataFrame:
        stored = replace_table(prices, f"{output_dir}/price_history/origin={origin}")
        return stored.withColumn("origin", lit(origin))

    crawled = write_partition("crawl", closing_prices(cards, rules, _VALUE_COLUMNS))

    known_sources = rules.shops.selectExpr("shop_label AS source", "true AS registered")
    records = materialize(
        split_records(read_for_parsing(spark, data_dir, "old_exports"))
        .join(known_sources, "source", "left")
        .selectExpr(
            "file_id",
            "record_no",
            "source",
            "name",
            "price",
            "price_after_promotion",
            "crawl_date",
            "coalesce(reason, if(registered IS NULL, 'unknown_source', NULL)) AS reason",
        )
    )
    replace_table(records.where("reason IS NOT NULL"), f"{output_dir}/rejected_records")
    exported = get_exported_prices(records.where("reason IS NULL"), rules)
    return crawled.unionByName(
        write_partition("export", exported.join(crawled, _LISTING_DAY_KEY, "anti"))
    )

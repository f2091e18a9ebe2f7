"""Build the catalogue from all delivered cards, as a table and as dated CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from shelfline.operators.catalog import CatalogRules, accepted_cards
from shelfline.operators.requests import ALL_SHOPS
from shelfline.plans.history.prices import daily_prices
from shelfline.schemas import CATALOG_COLUMNS
from shelfline.session import default_output_dir, materialize, run_concurrently
from shelfline.sinks.csv_exports import (
    dated_name,
    in_ranges,
    read_export,
    read_exports,
    write_export,
    write_exports,
)
from shelfline.sinks.tables import replace_table
from shelfline.sources.tables import fits_broadcast, read_table

_CRAWL_ORDER = ("run_id", "shop_rank", "page_no", "ordinal", "card_id")
_EXPORT_ORDER = ("crawl_date", *_CRAWL_ORDER)


def read_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 catalogue columns for every valid card of a registered shop, without writing."""
    return accepted_cards(spark, data_dir).select(*CATALOG_COLUMNS)


def unified_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one price catalogue from the raw cards of all shops, applying each shop's rules.

    Writes and returns the ``catalog`` table, partitioned by day and shop. A rerun overwrites it.
    """
    output_dir = output_dir or default_output_dir(spark, "unified_catalog")
    records = read_catalog_records(spark, data_dir)
    return replace_table(records, f"{output_dir}/catalog", ["crawl_date", "source"])


def _read_range_partitioned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows of all valid cards, range-partitioned in export order.

    Raw cards are narrower than catalogue rows and cheap to sample, so they are partitioned first
    and parsed after the shuffle. If the shop registry is too large to broadcast, joining it would
    destroy that partitioning, so the cards are parsed first instead.
    """
    if not fits_broadcast(spark, data_dir, "shops"):
        records = accepted_cards(spark, data_dir).select(
            *CATALOG_COLUMNS, "shop", *_CRAWL_ORDER
        )
        return in_ranges(materialize(records), _EXPORT_ORDER)
    rules = CatalogRules.read(spark, data_dir)
    shop_ranks = rules.shops.select("shop", "shop_rank")
    cards = read_table(spark, data_dir, "raw_cards").join(shop_ranks, "shop")
    return rules.accept(in_ranges(cards, _EXPORT_ORDER).drop("shop_rank"))


def daily_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as dated CSV, both combined and per shop, and read it back.

    Both sets of files are written to ``exports`` in one pass, in crawl order, and a rerun overwrites
    the whole directory. Returns the file contents, with each record's ``export_name``.
    """
    exports_dir = (
        f"{output_dir or default_output_dir(spark, 'daily_csv_export')}/exports"
    )
    export_names = array(dated_name(lit(ALL_SHOPS)), dated_name(col("shop")))
    write_exports(
        _read_range_partitioned_catalog(spark, data_dir),
        exports_dir,
        export_names,
        _EXPORT_ORDER,
        dealt=True,
    )
    return read_exports(spark, exports_dir)


def named_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the closing prices and the raw cards unchanged, as two separately named exports.

    No values are derived: columns missing from a table stay empty. Returns the file contents.
    """
    output_dir = output_dir or default_output_dir(spark, "named_table_export")

    def export_and_read_back(name: str, df: DataFrame) -> DataFrame:
        write_export(df, f"{output_dir}/{name}")
        records = read_export(spark, f"{output_dir}/{name}")
        return records.select(lit(name).alias("export_name"), "*")

    closing_prices, cards = run_concurrently(
        spark,
        lambda: export_and_read_back("closing_prices", daily_prices(spark, data_dir)),
        lambda: export_and_read_back(
            "cards as seen", read_table(spark, data_dir, "raw_cards")
        ),
    )
    return closing_prices.union(cards)

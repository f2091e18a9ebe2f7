"""From landed pages to dated CSV: the main job for all requested shops, and one for a single shop.

Every job here writes one export per crawl date with rows to ``exports``, or for a single shop to
``SHOP_exports``, and a rerun replaces that folder. Beside it lie the tables ``rejected_cards`` and
``empty_pages``, and a report of the counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, xxhash64

from shelfline.operators.bloom import BloomFilterSpec
from shelfline.operators.catalog import CatalogRules
from shelfline.operators.requests import ALL_SHOPS, shop_keys, source_requests
from shelfline.schemas import CATALOG_COLUMNS
from shelfline.session import default_output_dir, materialize, run_concurrently
from shelfline.sinks.csv_exports import dated_name, write_exports
from shelfline.sinks.reports import counts_by, observed, report, warn_about
from shelfline.sinks.tables import replace_table
from shelfline.sources.pages import EMPTY_STATUSES, cut_pages, empty_pages, read_layouts
from shelfline.sources.tables import read_for_parsing, read_table

_DELIVERY_KEY = ["run_id", "shop"]
_CARD_POSITION_COLUMNS = (*_DELIVERY_KEY, "page_id", "page_no", "ordinal")
_IS_VALID = "emptiness IS NULL AND error IS NULL"


def _write_empty_pages(cards: DataFrame, output_dir: str) -> dict[str, int]:
    empty, seen = observed(
        empty_pages(cards), pages=counts_by("status", EMPTY_STATUSES)
    )
    warn_about("empty page", replace_table(empty, f"{output_dir}/empty_pages"))
    return {
        status: count
        for status, count in json.loads(seen.get["pages"]).items()
        if count
    }


def _write_exports(
    cards: DataFrame,
    output_dir: str,
    folder: str,
    name: Column,
    order_by: Sequence[str],
    shops: Sequence[str],
    byte_order_mark: bool = True,
) -> DataFrame:
    """Write all outputs for the described rows of cut pages; return the exported rows.

    The report's counts are taken while the rows are stored.
    """
    spark = cards.sparkSession
    exports = f"{output_dir}/{folder}"
    columns = dict.fromkeys(
        [*_CARD_POSITION_COLUMNS, *order_by, "emptiness", "error", *CATALOG_COLUMNS]
    )
    counted, seen = observed(
        cards.selectExpr(*columns),
        pages_by_shop=counts_by("shop", shops, "nvl(ordinal, 1) = 1"),
        cards_by_shop=counts_by("shop", shops, "emptiness IS NULL"),
        products_by_shop=counts_by("shop", shops, _IS_VALID),
    )
    stored = materialize(counted)
    products = stored.where(_IS_VALID)
    skipped = (
        stored.where("error IS NOT NULL")
        .select(*_CARD_POSITION_COLUMNS, "error")
        .distinct()
    )
    *_, empty_by_status = run_concurrently(
        spark,
        lambda: write_exports(
            products, exports, array(name), order_by, byte_order_mark
        ),
        lambda: warn_about(
            "skipped card", replace_table(skipped, f"{output_dir}/rejected_cards")
        ),
        lambda: _write_empty_pages(stored, output_dir),
    )
    counts = {figure: json.loads(by_shop) for figure, by_shop in seen.get.items()}
    exported = sum(counts["products_by_shop"].values())
    report(
        spark,
        output_dir,
        **counts,
        products=exported,
        skipped_cards=sum(counts["cards_by_shop"].values()) - exported,
        empty_pages=empty_by_status,
    )
    return products


def multi_shop_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Export the products of the shops that each run requested as one price list per crawl date.

    Rows follow the order of the requests, and a shop requested twice appears twice. Unknown keys
    are skipped and listed in the table ``unknown_sources``. ``sources`` replaces every run's own
    list, and with a ``name`` all dates go to the one export of that name.

    A Bloom filter of the requests drops unrequested pages at the scan, so they are not parsed, and
    no HTML is joined. The few that slip through go when the cards meet their requests.
    """
    output_dir = output_dir or default_output_dir(spark, "multi_shop_export")
    rules = CatalogRules.read(spark, data_dir)
    keys = shop_keys(rules.shops)
    runs = read_table(spark, data_dir, "crawl_runs").select("run_id", "sources")
    pages = read_for_parsing(spark, data_dir, "landed_pages")
    if sources:
        wanted = [source.lower() for source in sources]
        runs = runs.withColumn("sources", lit(wanted))
        pages = pages if ALL_SHOPS in wanted else pages.where(col("shop").isin(wanted))
    entries = source_requests(runs, keys)
    counted, seen = observed(entries, requests="count_if(known)")
    unknown = counted.where("NOT known").drop("known")
    warn_about(
        "unknown source", replace_table(unknown, f"{output_dir}/unknown_sources")
    )

    requests = entries.where("known")
    shape = BloomFilterSpec.for_keys(seen.get["requests"])
    pages = pages.where(shape.may_be_among(requests, xxhash64(*_DELIVERY_KEY)))
    cards = cut_pages(pages, read_layouts(spark, data_dir)).join(
        requests, _DELIVERY_KEY
    )
    order = ("run_id", "request_no", "page_no", "ordinal")
    products = _write_exports(
        rules.describe(cards),
        output_dir,
        "exports",
        lit(name) if name else dated_name(lit(ALL_SHOPS)),
        [*([] if name else ["crawl_date"]), *order, "page_id"],
        keys,
    )
    return products.selectExpr(*order, *CATALOG_COLUMNS)


def _read_shop_cards(spark: SparkSession, data_dir: str, shop: str) -> DataFrame:
    pages = read_for_parsing(spark, data_dir, "landed_pages").where(col("shop") == shop)
    cards = cut_pages(pages, read_layouts(spark, data_dir))
    return CatalogRules.read(spark, data_dir).describe(cards)


def read_shop_records(spark: SparkSession, data_dir: str, shop: str) -> DataFrame:
    """The catalogue records on one shop's landed pages, with their places; nothing is written."""
    return (
        _read_shop_cards(spark, data_dir, shop)
        .where(_IS_VALID)
        .select(*_CARD_POSITION_COLUMNS, *CATALOG_COLUMNS)
    )


def shop_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shop: str,
    byte_order_mark: bool = True,
) -> DataFrame:
    """Export all landed pages of any one registered shop, whatever their runs requested.

    Without ``byte_order_mark`` the files are plain UTF-8.
    """
    output_dir = output_dir or default_output_dir(spark, "shop_export")
    order = ("crawl_date", "run_id", "page_no", "page_id", "ordinal")
    cards = _read_shop_cards(spark, data_dir, shop)
    name = dated_name(lit(shop))
    products = _write_exports(
        cards, output_dir, f"{shop}_exports", name, order, [shop], byte_order_mark
    )
    return products.selectExpr("page_id", "page_no", "ordinal", *CATALOG_COLUMNS)


def promo_block_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export tamzi, whose struck price and percentage sit together in a promotion block."""
    return shop_export(spark, data_dir, output_dir, shop="tamzi")


def paged_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orvux, whose listing spans numbered pages and whose discounts are never computed."""
    return shop_export(spark, data_dir, output_dir, shop="orvux")


def fallback_price_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pelko, which has two price layouts and prints conditions beside its promotions."""
    return shop_export(spark, data_dir, output_dir, shop="pelko")


def link_card_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export hunvi, whose cards are the product links themselves."""
    return shop_export(spark, data_dir, output_dir, shop="hunvi")


def unit_label_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export celdo, which prints the selling unit on its cards."""
    return shop_export(spark, data_dir, output_dir, shop="celdo")

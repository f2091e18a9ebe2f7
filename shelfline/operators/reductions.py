"""Aggregate raw cards into the closing prices, offers and listings that all analyses build on.

Name parsing dominates the catalogue's cost, and the same names recur in every crawl. Cards are
therefore aggregated by raw name first, which also reduces hot keys map-side, and each name variant
is then parsed once. The results have at most one row per shop and day for any code or key, which
bounds the size of every downstream window and collected list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import get_latest_per_key, summarize
from shelfline.operators.catalog import (
    IS_COMPARABLE,
    HAS_NAME,
    HAS_PRICE,
    CatalogRules,
    with_prices,
    with_urls,
)
from shelfline.operators.filters import filter_without_pushdown
from shelfline.sources.tables import read_table

NAME_VARIANT_KEY = ("name", "shop")
OBSERVATION_ORDER = ("fetched_at", "card_id")
LISTING_WINDOW = "PARTITION BY code ORDER BY crawl_date"

# Columns that can differ between cards with the same name variant and day.
_CARD_COLUMNS = ("price", "price_after_promotion", "href")


def get_priced_cards(cards: DataFrame) -> DataFrame:
    """Return the error-free cards that have a price, with both price columns added."""
    return filter_without_pushdown(with_prices(cards.where("error IS NULL")), HAS_PRICE)


def parse_distinct_texts(
    daily_df: DataFrame,
    text_cols: Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``parse(daily_df)``, parsing each distinct value of ``text_cols`` only once.

    Rows must be unique by ``text_cols`` and day.
    """
    other_cols = ", ".join(
        column for column in daily_df.columns if column not in text_cols
    )
    grouped = summarize(
        daily_df, text_cols, _days=f"collect_list(struct({other_cols}))"
    )
    return parse(grouped).selectExpr("* EXCEPT (_days)", "inline(_days)")


def closing_prices(
    cards: DataFrame, rules: CatalogRules, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest named and priced card per ``code`` and ``crawl_date``.

    ``columns`` may include the card's shop, timestamp, id, prices, ``href``, or any column derived
    from its name. Rows are partitioned by code, so repeated values compress in shuffles and files.
    """
    selected_cols = [
        *OBSERVATION_ORDER,
        *(column for column in _CARD_COLUMNS if column in columns),
    ]
    daily_df = get_latest_per_key(
        get_priced_cards(cards),
        [*NAME_VARIANT_KEY, "crawl_date"],
        OBSERVATION_ORDER,
        selected_cols,
    )
    parsed_df = parse_distinct_texts(
        daily_df,
        NAME_VARIANT_KEY,
        lambda df: filter_without_pushdown(rules.identify(df), HAS_NAME),
    )
    return get_latest_per_key(
        parsed_df.repartition("code"),
        ["code", "crawl_date"],
        OBSERVATION_ORDER,
        columns,
    )


def get_best_offers(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Return each shop's lowest price per comparable product key and day."""
    daily_df = summarize(
        get_priced_cards(cards),
        [*NAME_VARIANT_KEY, "crawl_date"],
        best_price="min(price_after_promotion)",
    )
    return summarize(
        parse_distinct_texts(
            daily_df,
            NAME_VARIANT_KEY,
            lambda df: filter_without_pushdown(rules.identify(df), IS_COMPARABLE),
        ),
        ["product_key", "shop", "crawl_date"],
        brand="min(brand)",
        capacity="min(capacity)",
        packing="min(packing)",
        best_price="min(best_price)",
        listings="count(DISTINCT code)",
    )


def get_current_offers(offers: DataFrame) -> DataFrame:
    """Return the latest ``crawl_date`` and its lowest ``best_price`` per product key and shop."""
    columns = ["crawl_date", "best_price"]
    return get_latest_per_key(
        offers, ["product_key", "shop"], ["crawl_date", "-best_price"], columns
    )


def get_current_listings(
    cards: DataFrame, rules: CatalogRules, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest :func:`closing_prices` row for each ``code``."""
    order_by = ["crawl_date", *OBSERVATION_ORDER]
    selected_cols = [
        *order_by,
        *(column for column in _CARD_COLUMNS if column in columns),
    ]
    name_variants = get_latest_per_key(
        get_priced_cards(cards), NAME_VARIANT_KEY, order_by, selected_cols
    )
    return get_latest_per_key(
        filter_without_pushdown(rules.identify(name_variants), HAS_NAME),
        ["code"],
        order_by,
        columns,
    )


def read_cards_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CatalogRules]:
    """Read the raw cards and catalogue rules; cards are not repartitioned before aggregation."""
    return read_table(spark, data_dir, "raw_cards"), CatalogRules.read(spark, data_dir)


def read_closing_prices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Apply :func:`closing_prices` to the cards in ``data_dir``."""
    return closing_prices(*read_cards_and_rules(spark, data_dir), columns)


def read_closing_prices_with_urls(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read closing prices with ``href`` and ``url`` added; ``columns`` must include ``shop``."""
    cards, rules = read_cards_and_rules(spark, data_dir)
    return with_urls(closing_prices(cards, rules, [*columns, "href"]), rules.shops)


def read_current_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Apply :func:`get_current_listings` to the cards in ``data_dir``."""
    return get_current_listings(*read_cards_and_rules(spark, data_dir), columns)

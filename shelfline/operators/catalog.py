"""Transform raw product cards into catalogue rows.

Every step except the shop lookup is a projection, so the catalogue is built in one pass without a
shuffle for any number of cards. Catalyst prunes the steps whose columns a job does not read. The
expressions depend only on column names and are built once per process.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    transform,
    when,
)

from shelfline.functions import links, names, prices
from shelfline.functions.text import normalize_text, null_to_empty, trimmed
from shelfline.operators.brands import BrandDictionary
from shelfline.schemas import CARD_FIELDS
from shelfline.sources.tables import read_for_parsing, read_lookup, read_table

# Below this list price in VND, an item with an unknown unit is assumed to be a single can.
SINGLE_CAN_PRICE = 40_000

# Predicates on catalogue rows. Without a name, a code does not identify a listing; without brand
# and capacity, a product key merges unrelated products.
HAS_NAME = "normalized_name != ''"
HAS_PRICE = "price_after_promotion > 0"
IS_COMPARABLE = "brand != '' AND capacity != ''"
IS_DISCOUNTED = "price > price_after_promotion"
IS_PACKING_OVERRIDDEN = "packing_raw NOT IN ('', packing)"

DISCOUNT_PERCENT = "100D * (price - price_after_promotion) / price"

ColumnLayers = list[dict[str, Column]]


def _apply_layers(df: DataFrame, layers: ColumnLayers) -> DataFrame:
    """Add columns layer by layer; each layer may reference columns from earlier layers."""
    return reduce(lambda acc, layer: acc.withColumns(layer), layers, df)


@cache
def _name_layers() -> ColumnLayers:
    lowered_name = col("lowered_name")
    return [
        {"name": trimmed(col("name"))},
        {"lowered_name": lower("name")},
        {
            "normalized_name": normalize_text(lowered_name),
            "capacity": names.capacity(lowered_name),
            "packing_raw": names.pack_count(lowered_name),
            "name_unit": names.unit_in_name(lowered_name),
        },
        {"packing": names.allowed_packing(col("packing_raw"))},
    ]


@cache
def _price_layers() -> ColumnLayers:
    old_price = prices.amount(col("old_price_text"))
    return [
        {
            "price_after_promotion": prices.amount(
                coalesce("price_text_a", "price_text_b")
            )
        },
        {"price": prices.list_price(old_price, col("price_after_promotion"))},
    ]


def _promo_text() -> Column:
    def get_field_text(field: Column) -> Column:
        saving = nullif(trimmed(col("saving_text")), lit(""))
        text = when(field == "saving_text", concat("saving_prefix", saving))
        for name in sorted(set(CARD_FIELDS) - {"saving_text"}):
            text = text.when(field == name, trimmed(col(name)))
        return text

    return concat_ws(" ", array_remove(transform("promo_fields", get_field_text), ""))


def card_unit() -> Column:
    """Derive the unit from the label, name or price, in that order, as the shop's rules allow."""
    empty = lit("")
    is_single_can_price = (col("price") > 0) & (col("price") < SINGLE_CAN_PRICE)
    return coalesce(
        when(
            col("unit_from_label"),
            nullif(names.unit_in_label(col("unit_label")), empty),
        ),
        nullif(col("name_unit"), empty),
        when(col("unit_by_price") & is_single_can_price, "Lon"),
        empty,
    )


def card_note() -> Column:
    """Derive the note by applying the shop's ``note_rule`` to ``note_text``."""
    rule = col("note_rule")
    text = trimmed(col("note_text"))
    return (
        when(rule == "keep", text)
        .when(rule == "unless_sku", regexp_replace(text, r"\A[A-Za-z0-9]++\z", ""))
        .otherwise("")
    )


def card_url(resolved_url: Column) -> Column:
    """Derive the URL from the shop's ``url_rule``; ``resolved_url`` is the absolute ``href``."""
    rule = col("url_rule")
    href = null_to_empty(col("href"))
    always_absolute = rule == "root_always"
    return null_to_empty(
        when(href == "", when(always_absolute, col("site_root")))
        .when((rule == "raw") | (always_absolute & href.startswith("http")), href)
        .otherwise(resolved_url)
    )


def base_url() -> Column:
    """Return the base URL against which a shop's links are resolved."""
    uses_category_url = col("url_rule") == "category"
    return when(uses_category_url, col("category_url")).otherwise(col("site_root"))


@cache
def _url() -> Column:
    return card_url(links.resolve_url(null_to_empty(col("href")), col("link_base")))


@cache
def _link_base() -> Column:
    return links.parse_base_url(base_url())


@cache
def _shop_layers() -> ColumnLayers:
    implied_discount = prices.implied_percent(
        col("price"), col("price_after_promotion")
    )
    promotion = prices.promotion_label(
        col("stated"), implied_discount, col("computes_discount")
    )
    return [
        {
            "source": col("shop_label"),
            "size": lit(""),
            "unit": card_unit(),
            "note": card_note(),
            "url": _url(),
            "promo_text": _promo_text(),
        },
        {"stated": prices.stated_percent(col("promo_text"))},
        {"promotion": promotion},
    ]


@cache
def _code_layers() -> ColumnLayers:
    key = names.product_key(col("brand"), col("capacity"), col("packing"))
    code = names.product_code(
        col("code_prefix"), col("product_key"), col("normalized_name")
    )
    return [{"product_key": key}, {"code": code}]


def with_name_attributes(cards: DataFrame) -> DataFrame:
    """Trim ``name``, and add its lowercased and normalized forms, capacity, packing and unit."""
    return _apply_layers(cards, _name_layers())


def with_prices(cards: DataFrame) -> DataFrame:
    """Add ``price_after_promotion`` and the list ``price``.

    Falls back to ``price_text_b`` only when ``price_text_a`` is null, not when it is empty.
    """
    return _apply_layers(cards, _price_layers())


def with_urls(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add only ``url``, derived from ``href``, keeping the rows whose ``shop`` is registered."""
    link_rules = shops.select(
        "shop", "url_rule", "site_root", _link_base().alias("link_base")
    )
    return (
        df.join(link_rules, "shop")
        .withColumn("url", _url())
        .selectExpr(*df.columns, "url")
    )


def with_shop_rules(cards: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the cards of registered shops with all brand-independent catalogue columns added.

    The shop's registry columns and the intermediate ``promo_text`` and ``stated`` are kept. Card
    fields that are missing from ``cards`` are added as null columns.
    """
    missing_columns = [
        f"string(NULL) AS {name}" for name in CARD_FIELDS if name not in cards.columns
    ]
    if missing_columns:
        cards = cards.selectExpr("*", *missing_columns)
    registry = shops.withColumn("link_base", _link_base())
    return _apply_layers(
        with_prices(with_name_attributes(cards.join(registry, "shop"))), _shop_layers()
    )


def with_codes(df: DataFrame, brands: BrandDictionary) -> DataFrame:
    """Add ``brand``, ``product_key`` and ``code``; requires name attributes and ``code_prefix``."""
    return _apply_layers(brands.tag(df, "lowered_name"), _code_layers())


@dataclass(frozen=True)
class CatalogRules:
    """The reference data needed to transform a card into a catalogue row."""

    shops: DataFrame
    brands: BrandDictionary

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CatalogRules:
        """Load the rules from the ``shops`` and ``brand_rules`` tables in ``data_dir``."""
        brands = BrandDictionary(read_table(spark, data_dir, "brand_rules"))
        return cls(read_lookup(spark, data_dir, "shops"), brands)

    def identify(self, df: DataFrame) -> DataFrame:
        """Return rows of registered shops with the columns derived from ``shop`` and ``name``."""
        prefixes = self.shops.select("shop", "code_prefix")
        return with_codes(with_name_attributes(df.join(prefixes, "shop")), self.brands)

    def describe(self, cards: DataFrame) -> DataFrame:
        """Return all cards of registered shops with the catalogue columns added."""
        return with_codes(with_shop_rules(cards, self.shops), self.brands)

    def accept(self, cards: DataFrame) -> DataFrame:
        """Like :meth:`describe`, but exclude cards with a read error."""
        return self.describe(cards.where("error IS NULL"))


def accepted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the error-free ``raw_cards`` with their catalogue columns, without deduplicating."""
    return CatalogRules.read(spark, data_dir).accept(
        read_for_parsing(spark, data_dir, "raw_cards")
    )

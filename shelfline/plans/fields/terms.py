"""Parse free-text promotion conditions into structured terms and effective prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    posexplode,
    split,
    transform,
)

from shelfline.functions.text import trimmed, strip_accents
from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import with_shop_rules
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.phrasebook import SLOT_FORMATS, PhraseMatcher
from shelfline.sources.tables import read_for_parsing, read_lookup, read_table

_CLAUSE_END = r"[;\r\n]|\.(?=\p{IsWhite_Space}|\z)"

# Smallest quantity that satisfies both a term's required item count and its minimum spend.
_QUANTITY = (
    "greatest(1, buy, (spend + price_after_promotion - 1) div price_after_promotion)"
)

_EFFECTIVE_PRICE = f"""
    if(price_after_promotion = 0, NULL, greatest(0D, coalesce(
        CASE
            WHEN kind = 'multi_buy' THEN 1D * price_after_promotion * buy / (buy + free)
            WHEN kind IN ('percent_off', 'amount_off', 'voucher', 'member_rate') THEN coalesce(
                price_after_promotion * (100 - percentage) / 100,
                price_after_promotion - amount / {_QUANTITY}
            )
        END,
        price_after_promotion
    ))) AS effective_price
"""


def parse_terms(cards: DataFrame, matcher: PhraseMatcher) -> DataFrame:
    """Return one row per clause of each card's ``note``; unmatched clauses get kind 'other'.

    ``effective_price`` is the per-item price at the minimum qualifying quantity, floored at 0.
    Terms are alternatives and do not stack. A term with no discount on the item leaves its price
    unchanged, and a card without a price has a null effective price.
    """
    clauses = array_remove(transform(split("note", _CLAUSE_END), trimmed), "")
    normalized_clause = col("folded")
    return (
        cards.select("origin", "card_id", "shop", "note", "price_after_promotion")
        .distinct()
        .select("*", posexplode(clauses).alias("place", "clause"))
        .withColumn("folded", strip_accents(col("clause")))
        .withColumn("kind", coalesce(matcher.kind(normalized_clause), lit("other")))
        .withColumns(
            {slot: matcher.number(normalized_clause, slot) for slot in SLOT_FORMATS}
        )
        .selectExpr(
            "origin",
            "card_id",
            "place + 1 AS clause_no",
            "shop",
            "clause",
            "kind",
            *(
                f"int({col_name}) AS {col_name}"
                for col_name in ("buy", "free", "quota")
            ),
            "percentage",
            "amount",
            "spend",
            "price_after_promotion",
            _EFFECTIVE_PRICE,
        )
    )


def _load_terms(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    source_dfs = [
        read_for_parsing(spark, data_dir, table).withColumn("origin", lit(table))
        for table in tables
    ]
    cards = reduce(DataFrame.union, source_dfs).where(
        "error IS NULL AND note_text != ''"
    )
    cards_with_notes = with_shop_rules(cards, read_lookup(spark, data_dir, "shops"))
    return parse_terms(
        cards_with_notes, PhraseMatcher(read_table(spark, data_dir, "term_phrases"))
    )


def offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notes on multi-buys, gifts, vouchers and member rates into terms and prices."""
    return _load_terms(spark, data_dir, "raw_cards", "offer_cards")


def best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest term and its requirements for each card of a promotion week.

    ``open_price`` is the lowest price that requires neither a voucher nor a membership. Cards with
    no price-reducing term are omitted, and a discount that brings the price to zero is treated as a
    data error. Ties go to the first clause.
    """
    is_discounted = "effective_price > 0 AND effective_price < price_after_promotion"
    deals = filter_without_pushdown(
        _load_terms(spark, data_dir, "offer_cards"), is_discounted
    ).selectExpr(
        "*", f"{_QUANTITY} AS quantity", "price_after_promotion AS shelf_price"
    )
    best_per_card = summarize(
        deals,
        ["card_id", "shop", "shelf_price"],
        best="min(struct(effective_price, clause_no, kind, clause, quantity))",
        open_price="min(effective_price) FILTER (WHERE kind NOT IN ('voucher', 'member_rate'))",
        deals="count(*)",
    )
    return best_per_card.selectExpr(
        "card_id",
        "shop",
        "shelf_price",
        "deals",
        "best.kind",
        "best.clause AS term_text",
        "best.quantity",
        "best.effective_price AS best_price",
        "nvl(open_price, shelf_price) AS open_price",
    )

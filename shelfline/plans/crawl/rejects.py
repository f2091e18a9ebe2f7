"""Quarantine invalid cards so that a bad record never fails a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.validation import with_reject_reason
from shelfline.schemas import CARD_FIELDS
from shelfline.session import checkpoint, default_output_dir, run_concurrently
from shelfline.sinks.reports import report
from shelfline.sinks.tables import replace_table
from shelfline.sources.pages import extract_cards, read_layouts
from shelfline.sources.tables import read_for_parsing, read_lookup, read_table

_CARD_KEY = ("origin", "origin_id", "ordinal")
_POSITION_COLUMNS = ("ordinal", "run_id", "shop", "page_no")


def rejected_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all incoming cards and quarantine the invalid ones with their reject reason.

    Writes the ``rejected_cards`` table, including raw fields, and reports accepted and rejected
    counts that sum to the number of distinct cards read. Truncated cards have no fields, so field
    extraction is skipped when parsing pages.
    """
    output_dir = output_dir or default_output_dir(spark, "rejected_cards")
    shops = read_lookup(spark, data_dir, "shops")
    raw_cards = with_reject_reason(
        read_table(spark, data_dir, "raw_cards"), shops
    ).selectExpr(
        "'card' AS origin",
        "card_id AS origin_id",
        *_POSITION_COLUMNS,
        "reason",
        "error",
        *CARD_FIELDS,
    )
    pages = read_for_parsing(spark, data_dir, "landed_pages")
    page_cards = extract_cards(
        pages, read_layouts(spark, data_dir), fields=()
    ).selectExpr(
        "'page' AS origin",
        "page_id AS origin_id",
        *_POSITION_COLUMNS,
        "error AS reason",
        "error",
    )
    cards = raw_cards.unionByName(checkpoint(page_cards), allowMissingColumns=True)

    invalid_cards = cards.where("reason IS NOT NULL").distinct()
    counts = cards.select(*_CARD_KEY, "reason").distinct().groupBy("reason").count()
    rejects, counts_by_reason = run_concurrently(
        spark,
        lambda: replace_table(invalid_cards, f"{output_dir}/rejected_cards"),
        lambda: dict(counts.collect()),
    )
    accepted_count = counts_by_reason.pop(None, 0)
    rejected_count = sum(counts_by_reason.values())
    report(
        spark,
        output_dir,
        cards_read=accepted_count + rejected_count,
        accepted=accepted_count,
        rejected=rejected_count,
        rejected_by_reason=counts_by_reason,
    )
    return rejects.drop(*CARD_FIELDS)

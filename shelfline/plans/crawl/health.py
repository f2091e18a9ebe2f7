"""Data quality checks that detect silent crawl failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import summarize
from shelfline.operators.sequences import with_preceding
from shelfline.schemas import CARD_FIELDS
from shelfline.session import checkpoint
from shelfline.sources.pages import Layouts, card_array, read_layouts
from shelfline.sources.tables import read_for_parsing, read_lookup, read_table

# Days with fewer cards are too small a sample to evaluate a selector.
MIN_CARDS_FOR_CHECK = 20

# A delivery's baseline is the median of up to seven preceding ones; at least three are required.
RECENT_DELIVERIES = 7
MIN_RECENT_DELIVERIES = 3


def count_hits_per_page(pages: DataFrame, layouts: Layouts) -> DataFrame:
    """Count the valid ``cards`` on each distinct page, and their non-null values per field."""
    return (
        pages.withColumn("all_cards", card_array(layouts, spark=pages.sparkSession))
        .selectExpr(
            "page_id",
            "shop",
            "crawl_date",
            "filter(all_cards, c -> c.error IS NULL) AS good",
        )
        .selectExpr(
            "* EXCEPT (good)",
            "array_size(good) AS cards",
            *[
                f"array_size(array_compact(good.{name})) AS {name}"
                for name in CARD_FIELDS
            ],
        )
        .distinct()
    )


def compute_field_hit_rates(
    pages: DataFrame, layouts: Layouts, selectors: DataFrame
) -> DataFrame:
    """Compute the daily and overall hit rate of each shop's field selectors."""
    sum_exprs = {name: f"sum({name})" for name in ("cards", *CARD_FIELDS)}
    field_window = "OVER (PARTITION BY shop, field_name)"
    return (
        summarize(
            count_hits_per_page(pages, layouts), ["shop", "crawl_date"], **sum_exprs
        )
        .where("cards > 0")
        .unpivot(["shop", "crawl_date", "cards"], CARD_FIELDS, "field_name", "found")
        .join(selectors, ["shop", "field_name"], "semi")
        .selectExpr(
            "shop",
            "crawl_date",
            "field_name",
            "cards",
            "found",
            "found / cards AS hit_rate",
            f"sum(found) {field_window} / sum(cards) {field_window} AS usual_rate",
        )
        .selectExpr(
            "*",
            f"cards >= {MIN_CARDS_FOR_CHECK} AND hit_rate < usual_rate / 2 AS broken",
        )
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect redesigns by flagging days when a selector's hit rate is under half its usual rate."""
    pages = read_for_parsing(spark, data_dir, "landed_pages")
    selectors = read_lookup(spark, data_dir, "shop_selectors")
    return compute_field_hit_rates(pages, read_layouts(spark, data_dir), selectors)


def audit_pages(cards: DataFrame) -> DataFrame:
    """Count missing pages and pages that duplicate the previous one, per run and shop.

    Each link is emitted under its own page number and the next. A page is a duplicate if every
    link under its number came from both pages. This avoids collecting a page's links into one row.
    """
    stacked_links = cards.where("page_no >= 1").selectExpr(
        "run_id",
        "shop",
        "nullif(href, '') AS href",
        "stack(2, bigint(page_no), true, page_no + 1L, false) AS (page, own)",
    )
    links = summarize(
        stacked_links,
        ["run_id", "shop", "page", "href"],
        here="any(own)",
        earlier="any(NOT own)",
    )
    pages = summarize(
        links,
        ["run_id", "shop", "page"],
        seen="any(here)",
        repeats="every(here AND earlier) FILTER (WHERE href IS NOT NULL)",
    )
    return summarize(
        pages.where("seen"),
        ["run_id", "shop"],
        pages_seen="count(*)",
        last_page="int(max(page))",
        missing_pages="max(page) - count(*)",
        repeated_pages="count_if(repeats)",
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each crawl for missing pages and for pages that duplicate the previous one."""
    return audit_pages(read_table(spark, data_dir, "raw_cards"))


def find_volume_drops(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Find deliveries whose valid card count is under half the shop and category's recent median."""
    deliveries = summarize(
        cards,
        ["run_id", "shop"],
        cards="count(DISTINCT if(error IS NULL, card_id, NULL))",
    ).join(runs.select("run_id", "category_id", "started_at"), "run_id")
    with_history = with_preceding(
        checkpoint(deliveries),
        keys=["category_id", "shop"],
        order_by=["started_at", "run_id"],
        value="cards",
        count=RECENT_DELIVERIES,
    )
    return (
        with_history.selectExpr(
            "*", "sort_array(preceding) AS sizes", "size(preceding) AS n"
        )
        .where(f"n >= {MIN_RECENT_DELIVERIES}")
        .selectExpr(
            "run_id",
            "shop",
            "category_id",
            "cards",
            "(get(sizes, int((n - 1) div 2)) + get(sizes, int(n div 2))) / 2 AS usual_cards",
        )
        .where("cards < usual_cards / 2")
    )


def crawl_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crawls that returned far fewer cards than usual for the same shop and category."""
    cards = read_table(spark, data_dir, "raw_cards")
    return find_volume_drops(cards, read_table(spark, data_dir, "crawl_runs"))

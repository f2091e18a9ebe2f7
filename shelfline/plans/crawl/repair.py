"""Learn new selectors after a site redesign and backfill the missing values.

A redesign moves a field but rarely changes its value: a product's price is usually the same as when
it was last seen. Simple candidate selectors are therefore evaluated on every card with a missing
field, and one that consistently matches the products' previous values becomes the new selector.
Likewise, on a page with no cards, the element whose children contain known products becomes the new
container. Candidates are always validated against a product's own history, so it does not matter
how long a redesign lasts or how sparse the field is.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, posexplode_outer

from shelfline.operators.aggregates import get_latest_per_key, summarize
from shelfline.schemas import CARD_FIELDS
from shelfline.session import collect_bounded, default_output_dir, materialize
from shelfline.sinks.tables import replace_table
from shelfline.sources.pages import (
    MAX_SELECTORS,
    Layouts,
    map_cards,
    map_pages,
    read_layouts,
)
from shelfline.sources.selectors import Selector
from shelfline.sources.tables import read_for_parsing, read_lookup
from shelfline.sources.trials import (
    CANDIDATE_CARD_TYPE,
    CANDIDATE_PART_TYPE,
    try_field_selectors,
    try_page,
)

# A selector is trusted only after it has matched a product's previous value this many times.
MIN_CONFIRMATIONS = 3

# Smoothing term: extra unconfirmed matches per selector, so a rare one can't rank first by chance.
LOW_CONFIDENCE_MATCHES = 20

_FIELD_KEY = ["shop", "field_name"]
_SELECTOR_KEY = [*_FIELD_KEY, "selector"]
_FRAME_KEY = ["shop", "container", "card"]
_PAGE_COLUMNS = ["page_id", "shop", "crawl_date"]
_CARD_KEY = ["page_id", "ordinal"]
_PRODUCT_DAY_KEY = ["shop", "key", "crawl_date"]


@dataclass(frozen=True)
class RepairResult:
    """The learned container and card selectors, all extracted cards, and the recovered values."""

    frames: DataFrame
    cards: DataFrame
    recovered: DataFrame

    def whole_cards(self) -> DataFrame:
        """Return one row per card, with missing fields filled from the recovered values."""
        pivot_exprs = {
            name: f"max(if(field_name = '{name}', recovered_value, NULL))"
            for name in CARD_FIELDS
        }
        pivoted = summarize(
            self.recovered, _CARD_KEY, **pivot_exprs, recovered_fields="count(*)"
        )
        return (
            self.cards.alias("old")
            .join(pivoted.alias("new"), _CARD_KEY, "left")
            .selectExpr(
                *_CARD_KEY,
                "shop",
                "crawl_date",
                *(f"nvl(old.{name}, new.{name}) AS {name}" for name in CARD_FIELDS),
                "error",
                "nvl(recovered_fields, 0) AS recovered_fields",
            )
        )

    def selectors(self) -> DataFrame:
        """Return each learned selector with its match statistics and the date range it was used."""
        field_selectors = summarize(
            self.recovered,
            [*_FIELD_KEY, "learned_selector", "confirmations", "agreement"],
            first_date="min(crawl_date)",
            last_date="max(crawl_date)",
            recovered_values="count(*)",
        )
        unpivot_expr = "stack(2, 'container', container, 'card', card) AS (field_name, learned_selector)"
        frame_selectors = self.frames.selectExpr(
            "* EXCEPT (container, card)", unpivot_expr
        )
        return field_selectors.unionByName(frame_selectors, allowMissingColumns=True)


def _extract_page_candidates(pages: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one row per ``card`` or candidate ``frame`` of each page.

    A page without cards keeps its HTML in its first row.
    """
    candidates = map_pages(layouts, try_page, CANDIDATE_PART_TYPE, pages.sparkSession)
    parts = posexplode_outer(candidates).alias("place", "part")
    parseable = pages.where(col("shop").isin(*layouts) & col("html").isNotNull())
    html_expr = "if(part.card IS NULL AND nvl(place, 0) = 0, html, NULL) AS html"
    return parseable.select(*_PAGE_COLUMNS, "html", parts).selectExpr(
        *_PAGE_COLUMNS, "place", "part.*", html_expr
    )


def _select_cards(candidates: DataFrame) -> DataFrame:
    return candidates.where("card IS NOT NULL").selectExpr(
        *_PAGE_COLUMNS, "place + 1 AS ordinal", "card.*"
    )


def _get_known_products(cards: DataFrame) -> DataFrame:
    """Return the configured selectors' daily field values, with both link and name as ``key``."""
    keyed = cards.selectExpr("*", "explode(array(href, name)) AS key")
    agg_exprs = {name: f"max({name})" for name in CARD_FIELDS}
    return materialize(
        summarize(keyed.where("key != ''"), _PRODUCT_DAY_KEY, **agg_exprs)
    )


def _learn_frames(candidates: DataFrame, known_products: DataFrame) -> DataFrame:
    """Learn frames: (container, card) selector pairs that rank first on some pages without cards."""
    items = candidates.where("frame IS NOT NULL").selectExpr(
        *_PAGE_COLUMNS, "place AS item", "frame.*"
    )
    keys = items.selectExpr("shop", "page_id", "item", "explode(keys) AS key")
    products = summarize(
        keys.join(known_products, ["shop", "key"], "semi"),
        ["page_id", "item"],
        product="min(key)",
    )
    selector_pairs = (
        items.join(products, ["page_id", "item"], "left")
        .selectExpr("*", "explode(containers) AS container")
        .selectExpr("*", "explode(cards) AS card")
    )
    page_stats = summarize(
        selector_pairs,
        [*_FRAME_KEY, "crawl_date", "page_id"],
        products="size(collect_set(product))",
        strangers="count_if(product IS NULL)",
    )
    page_stats = materialize(page_stats.where("products > 0"))
    totals = summarize(
        page_stats, _FRAME_KEY, total="sum(products)", all_strangers="sum(strangers)"
    )
    best_per_page = get_latest_per_key(
        page_stats.join(totals, _FRAME_KEY),
        ["shop", "crawl_date", "page_id"],
        [
            "products",
            "total",
            "-all_strangers",
            "-length(container || card)",
            "container",
            "card",
        ],
        ["container", "card", "products"],
    )
    return summarize(
        best_per_page,
        _FRAME_KEY,
        confirmations="sum(products)",
        first_date="min(crawl_date)",
        last_date="max(crawl_date)",
    ).where(f"confirmations >= {MIN_CONFIRMATIONS}")


def _with_frames(layouts: Layouts, frames: DataFrame) -> Layouts:
    frame_rows = collect_bounded(frames, MAX_SELECTORS, "learned selectors")
    repaired = {shop: replace(layout, fallbacks=[]) for shop, layout in layouts.items()}
    for row in sorted(
        frame_rows, key=lambda row: (-row.confirmations, row.container, row.card)
    ):
        card_selector = Selector.parse(row.card)
        card_selector.outer, card_selector.direct_child = Selector.parse(":scope"), True
        repaired[row.shop].fallbacks.append(
            (Selector.parse(row.container), card_selector)
        )
    return repaired


def _with_previous_values(cards: DataFrame, known_products: DataFrame) -> DataFrame:
    """Add ``earlier``: the product's last non-null value of each field before the crawl date.

    Products are matched by link, falling back to name. If both are missing, every link and text in
    the card is tried as the join key.
    """
    keys_expr = (
        "if(nvl(href, name) IS NULL, trials.link || trials.text, array(href, name))"
    )
    card_keys = cards.selectExpr(
        *_CARD_KEY, "shop", "crawl_date", f"posexplode({keys_expr}) AS (place, key)"
    )
    card_keys = card_keys.where("key != ''")
    history = known_products.unionByName(
        card_keys.select(_PRODUCT_DAY_KEY).distinct(), allowMissingColumns=True
    )
    window_spec = "PARTITION BY shop, key ORDER BY unix_date(crawl_date)"
    window_spec += " RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_values = ", ".join(
        f"last({name}, true) OVER ({window_spec}) AS {name}" for name in CARD_FIELDS
    )
    previous = history.selectExpr(
        *_PRODUCT_DAY_KEY, f"struct({last_values}) AS earlier"
    )
    previous = materialize(
        previous.where("nvl(earlier.href, earlier.name) IS NOT NULL").distinct()
    )
    best_matches = get_latest_per_key(
        card_keys.join(previous, _PRODUCT_DAY_KEY), _CARD_KEY, ["-place"], ["earlier"]
    )
    return cards.join(best_matches, _CARD_KEY, "left")


def _explode_candidates(cards: DataFrame) -> DataFrame:
    """Return one row per card and candidate element; ``working`` holds texts still extracted."""
    text_fields = ", ".join(
        name for name in CARD_FIELDS if name not in ("href", "badge_text")
    )
    missing_fields = ", ".join(
        f"if({name} IS NULL, struct('{name}' AS field_name, earlier.{name} AS earlier_value), NULL)"
        for name in CARD_FIELDS
    )
    return cards.selectExpr(
        *_CARD_KEY,
        "shop",
        "crawl_date",
        f"array_compact(array({text_fields})) AS working",
        f"array_compact(array({missing_fields})) AS lost",
        "trials",
    ).selectExpr("* EXCEPT (trials)", "inline(trials)")


def _recover_fields(cards: DataFrame) -> DataFrame:
    """Return one row per card and missing field that a learned selector recovers.

    ``confirmations`` counts the cards where the selector matched the product's previous value, and
    ``agreement`` is their share of the cards that could be checked. Text already extracted by a
    working field is not a confirmation: on a promotion's first day, the strikethrough price equals
    the previous price.
    """
    masked_value, masked_previous = (
        f"regexp_replace({col_name}, '[0-9][0-9.,]*', '9')"
        for col_name in ("recovered_value", "earlier_value")
    )
    candidate_values = (
        _explode_candidates(cards)
        .selectExpr("* EXCEPT (lost)", "inline(lost)")
        .selectExpr("*", "if(field_name = 'href', link, text) AS recovered_value")
        .where("recovered_value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (working, text, link)",
            "recovered_value = nullif(earlier_value, '')"
            " AND NOT array_contains(working, recovered_value) AS confirms",
        )
        .selectExpr("* EXCEPT (selectors)", "explode(selectors) AS selector")
    )
    confirmed = summarize(
        candidate_values.where("confirms"), _SELECTOR_KEY, n="count(*)"
    )
    confirmed = confirmed.where(f"n >= {MIN_CONFIRMATIONS}")
    # Assign each selector to at most one text field: the one with the most confirmations.
    candidate_selectors = get_latest_per_key(
        confirmed.selectExpr("*", "field_name = 'href' AS links"),
        ["shop", "selector", "links"],
        ["n", "field_name"],
        ["field_name"],
    )
    matches = materialize(
        candidate_values.join(
            materialize(candidate_selectors), _SELECTOR_KEY
        ).selectExpr(
            "* EXCEPT (links)", f"{masked_value} = {masked_previous} AS looks_alike"
        )
    )
    # Prune redundant selectors: one that is only correct where a better one is just adds errors.
    required_selectors = _get_trusted_selectors(
        _select_best_matches(matches, _get_trusted_selectors(matches))
    )
    best_matches = _select_best_matches(matches, required_selectors).drop(
        "confirms", "looks_alike"
    )
    return best_matches.withColumnRenamed("selector", "learned_selector")


def _get_trusted_selectors(matches: DataFrame) -> DataFrame:
    """Return selectors that mostly match the previous value, or differ from it only in numbers."""
    selector_stats = summarize(
        matches,
        _SELECTOR_KEY,
        confirmations="count_if(confirms)",
        margin="count_if(looks_alike) - count_if(NOT looks_alike)",
        agreement="avg(int(recovered_value = earlier_value))",
        found="count(*)",
        mean_length="avg(length(recovered_value))",
    )
    return materialize(
        selector_stats.where(f"confirmations >= {MIN_CONFIRMATIONS} AND margin > 0")
    )


def _select_best_matches(matches: DataFrame, trusted_selectors: DataFrame) -> DataFrame:
    """Keep the match whose selector has the highest confirmation rate, per card and field.

    This penalizes false positives. Ties go to the selector with shorter values, which targets the
    inner element.
    """
    smoothed_rate = f"confirmations / (found + {LOW_CONFIDENCE_MATCHES})"
    return get_latest_per_key(
        matches.join(trusted_selectors, _SELECTOR_KEY),
        [*_FIELD_KEY, "crawl_date", *_CARD_KEY],
        [smoothed_rate, "-mean_length", "-length(selector)", "selector"],
        ["selector", "confirmations", "agreement", "earlier_value", "recovered_value"]
        + ["confirms", "looks_alike"],
    )


def repair_pages(pages: DataFrame, layouts: Layouts) -> RepairResult:
    """Learn selectors for redesigned pages, using pages that still match ``layouts`` as reference.

    Each page is parsed once. Only pages with no cards are parsed again, using the learned frames.
    """
    candidates = materialize(_extract_page_candidates(pages, layouts))
    known_products = _get_known_products(_select_cards(candidates))
    frames = materialize(_learn_frames(candidates, known_products))
    repaired_layouts = _with_frames(layouts, frames)
    cards_col = map_cards(
        repaired_layouts, try_field_selectors, CANDIDATE_CARD_TYPE, pages.sparkSession
    )
    reparsed = candidates.where("html IS NOT NULL").select(
        *_PAGE_COLUMNS, posexplode(cards_col).alias("place", "card")
    )
    cards = materialize(
        _select_cards(candidates)
        .union(_select_cards(reparsed))
        .dropDuplicates(_CARD_KEY)
    )
    return RepairResult(
        frames,
        cards,
        _recover_fields(materialize(_with_previous_values(cards, known_products))),
    )


def _repair_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> RepairResult:
    """Repair ``table`` and write ``recovered_values`` and ``learned_selectors`` (new and old)."""
    result = repair_pages(
        read_for_parsing(spark, data_dir, table), read_layouts(spark, data_dir)
    )
    stored_values = replace_table(result.recovered, f"{output_dir}/recovered_values")
    result = replace(result, recovered=stored_values)
    old_selectors = read_lookup(spark, data_dir, "shop_selectors").selectExpr(
        *_FIELD_KEY, "selector AS old_selector"
    )
    replace_table(
        result.selectors().join(old_selectors, _FIELD_KEY, "left"),
        f"{output_dir}/learned_selectors",
    )
    return result


def selector_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn selectors for redesigned fields and return the values that the old selectors missed.

    The ``learned_selectors`` table lists the updates to apply to ``shop_selectors``.
    """
    output_dir = output_dir or default_output_dir(spark, "selector_repair")
    return _repair_table(spark, data_dir, "landed_pages", output_dir).recovered


def redesigned_page_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract complete cards from weeks of redesigned pages, learning new selectors as needed."""
    output_dir = output_dir or default_output_dir(spark, "redesigned_page_cards")
    cards = _repair_table(spark, data_dir, "redesign_pages", output_dir).whole_cards()
    return replace_table(cards, f"{output_dir}/cards")

"""Extract product cards from raw HTML pages.

Pages are parsed before any shuffle, in a single pass for all fields. Only the cards are passed
downstream. Jobs that need unique pages deduplicate afterwards, so HTML is never joined or grouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, posexplode, when
from pyspark.sql.pandas.types import from_arrow_type

from shelfline.schemas import CARD_FIELDS
from shelfline.session import collect_bounded, set_session_default
from shelfline.sources.markup import Element, Page, TagCache
from shelfline.sources.selectors import Selector
from shelfline.sources.tables import read_table

MAX_SELECTORS = 100_000
CUT_OFF = "cut_off"
EMPTY_STATUSES = ("unknown_shop", "no_html", "no_container", "no_cards")

# Parsed results held as Python objects can use many times the memory of the source HTML, so flush
# them to Spark after this many characters of HTML, regardless of the input batch size.
HTML_SIZE_PER_RESULT = 1 << 20

# A worker buffers several Arrow batches of pages at once, and Spark's default limit is 64 MB each.
BYTES_PER_BATCH = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass
class Layout:
    """The selectors that locate product cards and their fields in one shop's HTML.

    ``fallbacks`` holds (container, card) selector pairs that are tried in order when the primary
    selectors match no cards.
    """

    selectors: dict[str, Selector] = field(default_factory=dict)
    inside: dict[str, str | None] = field(default_factory=dict)
    fallbacks: list[tuple[Selector, Selector]] = field(default_factory=list)

    def cards(self, page: Page) -> list[Element] | None:
        """Return the page's cards, or None if the shop's configured container is missing."""
        matches = _select_cards(
            page, self.selectors.get("container"), self.selectors["card"]
        )
        fallback_matches = (
            _select_cards(page, *selector_pair) for selector_pair in self.fallbacks
        )
        return matches or next(filter(None, fallback_matches), matches)

    def element(self, page: Page, card: Element, field_name: str) -> Element | None:
        """Return the first element in the card that matches the field's selector."""
        if field_name not in self.selectors:
            return None
        scope = (
            self.element(page, card, self.inside[field_name])
            if self.inside[field_name]
            else card
        )
        return scope and next(self.selectors[field_name].select(page, scope), None)

    def value(self, page: Page, card: Element, field_name: str) -> str | None:
        """Return a card's field value, or None if its selector, element or attribute is missing."""
        element = self.element(page, card, field_name)
        return element and extract_field_value(page, element, field_name)


Layouts = dict[str, Layout]


def _select_cards(
    page: Page, container_selector: Selector | None, card_selector: Selector
) -> list[Element] | None:
    scope = (
        next(container_selector.select(page, page.root), None)
        if container_selector
        else page.root
    )
    return scope and list(card_selector.select(page, scope))


def extract_field_value(page: Page, element: Element, field_name: str) -> str | None:
    """Return the element's ``href`` attribute for the ``href`` field, otherwise its text."""
    return (
        element.tag.attributes.get("href")
        if field_name == "href"
        else page.text(element)
    )


def build_layouts(selector_rows: Iterable[Row]) -> Layouts:
    """Build a layout for each shop that has a card selector. Later rows override earlier ones."""
    layouts: Layouts = {}
    for row in selector_rows:
        layout = layouts.setdefault(row.shop, Layout())
        layout.selectors[row.field_name] = Selector.parse(row.selector)
        layout.inside[row.field_name] = row.inside_field
    return {
        shop: layout for shop, layout in layouts.items() if "card" in layout.selectors
    }


def read_layouts(spark: SparkSession, data_dir: str) -> Layouts:
    """Load the layouts from the ``shop_selectors`` table."""
    selectors_df = read_table(spark, data_dir, "shop_selectors")
    return build_layouts(collect_bounded(selectors_df, MAX_SELECTORS, "selectors"))


def map_pages(
    layouts: Layouts,
    parse_page: Callable[[Layout, Page], list[dict] | None],
    item_type: pa.StructType,
    spark: SparkSession | None = None,
) -> Column:
    """Return an array column that applies ``parse_page`` to the ``shop`` and ``html`` columns.

    The result is null if the shop is unknown or the HTML is null. The Arrow batch size can only be
    set per session, so this sets it to ``BYTES_PER_BATCH`` for the rest of the session unless it is
    already configured. ``spark`` is the session that owns the pages and defaults to the active one.
    """
    set_session_default(
        spark or SparkSession.active(), BATCH_SETTING, str(BYTES_PER_BATCH)
    )

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tag_cache = TagCache()
        for shops, documents in batches:
            results, html_chars = [], 0
            for shop, document in zip(shops, documents):
                layout = layouts.get(shop.as_py())
                html = document.as_py()
                is_parsable = layout is not None and html is not None
                results.append(
                    parse_page(layout, Page(html, tag_cache)) if is_parsable else None
                )
                html_chars += len(html or "")
                if html_chars >= HTML_SIZE_PER_RESULT:
                    yield pa.array(results, pa.list_(item_type))
                    results, html_chars = [], 0
            if results:
                yield pa.array(results, pa.list_(item_type))

    return arrow_udf(parse_batches, from_arrow_type(pa.list_(item_type)))(
        "shop", "html"
    )


def map_cards(
    layouts: Layouts,
    parse_card: Callable[[Layout, Page, Element], dict],
    card_type: pa.StructType,
    spark: SparkSession | None = None,
) -> Column:
    """Like :func:`map_pages`, but parse each card. Also null if the container is missing."""

    def parse_page(layout: Layout, page: Page) -> list[dict] | None:
        cards = layout.cards(page)
        return cards and [parse_card(layout, page, card) for card in cards]

    return map_pages(layouts, parse_page, card_type, spark)


def card_array(
    layouts: Layouts,
    fields: Sequence[str] = CARD_FIELDS,
    spark: SparkSession | None = None,
) -> Column:
    """Return a page's cards as structs of ``fields`` and ``error``. Request only needed fields.

    An exception raised while parsing a card is stored in its ``error`` and does not affect others.
    """

    def parse_card(layout: Layout, page: Page, card: Element) -> dict:
        if card.cut_off:
            return {"error": CUT_OFF}
        try:
            return {name: layout.value(page, card, name) for name in fields}
        except MemoryError:
            raise
        except Exception as error:
            return {"error": ascii(error)}

    card_type = pa.struct(dict.fromkeys([*fields, "error"], pa.string()))
    return map_cards(layouts, parse_card, card_type, spark)


def extract_cards(
    pages_df: DataFrame, layouts: Layouts, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Return one row per card, replacing ``html`` with ``ordinal``, ``fields`` and ``error``."""
    cards = card_array(layouts, fields, pages_df.sparkSession)
    return (
        pages_df.where(col("shop").isin(*layouts) & col("html").isNotNull())
        .select("*", posexplode(cards).alias("place", "card"))
        .selectExpr("* EXCEPT (html, place, card)", "place + 1 AS ordinal", "card.*")
    )


def empty_page_reason(layouts: Layouts) -> Column:
    """Return why a page has no cards, or null if it has any. Uses ``shop``, ``html``, ``cards``."""
    return (
        when(~col("shop").isin(*layouts), "unknown_shop")
        .when(expr("html IS NULL OR html = ''"), "no_html")
        .when(expr("cards IS NULL"), "no_container")
        .when(expr("array_size(cards) = 0"), "no_cards")
    )


def cut_pages(pages_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Like :func:`extract_cards`, but keep one row per empty page, with ``emptiness`` set."""
    return (
        pages_df.withColumn("cards", card_array(layouts, spark=pages_df.sparkSession))
        .withColumn("emptiness", empty_page_reason(layouts))
        .selectExpr(
            "* EXCEPT (html, cards)", "posexplode_outer(cards) AS (place, card)"
        )
        .selectExpr("* EXCEPT (place, card)", "place + 1 AS ordinal", "card.*")
    )


def empty_pages(cards_df: DataFrame) -> DataFrame:
    """Return the distinct empty pages in :func:`cut_pages` output, with ``status``."""
    empty_pages_df = cards_df.where("emptiness IS NOT NULL").withColumnRenamed(
        "emptiness", "status"
    )
    return empty_pages_df.select(
        "page_id", "run_id", "shop", "page_no", "status"
    ).distinct()

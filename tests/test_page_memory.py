"""Test that worker memory does not grow with the number of pages read. All HTML is synthetic."""

import sys

import pyarrow as pa
import pytest

from shelfline.schemas import CARD_FIELDS
from shelfline.sources.pages import map_pages, read_layouts
from shelfline.sources.trials import CANDIDATE_PART_TYPE, try_page
from tests.test_pages import make_shelf_html, make_tile_html

PAGE_COUNT = 1_600


def make_tiles_html(page_no, **options):
    return "".join(
        make_tile_html(f"bia-{page_no}-{index}", "9đ", **options) for index in range(30)
    )


@pytest.fixture
def growth(spark, tiny_dir):
    """Return a function that measures a worker's memory growth while it parses pages.

    The result is the peak increase in allocated blocks over all pages, divided by the peak
    increase over the first quarter.
    """

    def measure_growth(make_html, parse_page, item_type):
        def parse_and_count_blocks(layout, page):
            return [
                {"found": parse_page(layout, page), "blocks": sys.getallocatedblocks()}
            ]

        result_type = pa.struct({"found": pa.list_(item_type), "blocks": pa.int64()})
        result = map_pages(
            read_layouts(spark, tiny_dir), parse_and_count_blocks, result_type
        )[0]
        rows = [("tamzi", make_html(page_no)) for page_no in range(PAGE_COUNT)]
        pages_df = spark.createDataFrame(rows, "shop STRING, html STRING").coalesce(1)
        blocks = [count for (count,) in pages_df.select(result.blocks).collect()]
        assert len(blocks) == PAGE_COUNT
        return (max(blocks) - min(blocks)) / (
            max(blocks[: PAGE_COUNT // 4]) - min(blocks)
        )

    return measure_growth


def test_memory_is_bounded_when_cards_are_missing_a_field(growth):
    assert (
        growth(
            lambda n: make_shelf_html(make_tiles_html(n, price_class="moved")),
            try_page,
            CANDIDATE_PART_TYPE,
        )
        < 2
    )


def test_memory_is_bounded_when_pages_are_missing_their_container(growth):
    assert (
        growth(
            lambda n: f"<main class=grid>{make_tiles_html(n)}</main>",
            try_page,
            CANDIDATE_PART_TYPE,
        )
        < 2
    )


def test_memory_is_bounded_when_extracting_card_fields(growth):
    def extract_fields(layout, page):
        cards = layout.cards(page)
        return [
            {name: layout.value(page, card, name) for name in CARD_FIELDS}
            for card in cards
        ]

    card_type = pa.struct(dict.fromkeys(CARD_FIELDS, pa.string()))
    assert (
        growth(lambda n: make_shelf_html(make_tiles_html(n)), extract_fields, card_type)
        < 2
    )


def test_memory_is_bounded_when_only_counting_cards(growth):
    def count_cards(layout, page):
        return [{"cards": len(layout.cards(page))}]

    assert (
        growth(
            lambda n: make_shelf_html(make_tiles_html(n)),
            count_cards,
            pa.struct({"cards": pa.int64()}),
        )
        < 2
    )


def test_memory_is_bounded_when_pages_are_truncated(growth):
    def get_truncation_flags(layout, page):
        return [{"cut_off": card.cut_off} for card in layout.cards(page)]

    assert (
        growth(
            lambda n: make_shelf_html(make_tiles_html(n))[:-9],
            get_truncation_flags,
            pa.struct({"cut_off": pa.bool_()}),
        )
        < 2
    )

"""Test card extraction from HTML and the page reporting jobs. All HTML is synthetic."""

import json
from datetime import timedelta

import pytest

from shelfline.plans.crawl.health import selector_health
from shelfline.plans.crawl.pages import page_cards, page_counts
from shelfline.plans.crawl.rejects import rejected_cards
from shelfline.plans.crawl.repair import redesigned_page_cards, selector_repair
from tests.plain_html import reference_page_cards
from tests.tables import NOON, assert_same_rows, card, make_page, read_rows, rows_of


def make_shelf_html(*tiles):
    return f"<div class='flex shelf -mx-2'>{''.join(tiles)}</div>"


def make_tile_html(name, price="", price_class="tile_price"):
    return (
        f"<div class=tile><a href='/{name}'></a><h3 class=tile_title>{name}</h3>"
        f"<div class=stars>5</div><div class={price_class}>{price}</div></div>"
    )


@pytest.fixture(scope="module")
def plain_cards(sample_dir):
    return reference_page_cards(sample_dir)


def test_page_cards_match_reference_parser(spark, sample_dir, plain_cards):
    result = page_cards(spark, sample_dir)
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in plain_cards]
    )


def test_page_counts_report_parse_status(spark, data_folder):
    pages = [
        make_page(1, "nowhere", make_shelf_html(make_tile_html("a"))),
        make_page(2, "tamzi", None),
        make_page(3, "hunvi", ""),
        make_page(4, "tamzi", make_tile_html("a")),
        make_page(5, "tamzi", make_shelf_html() + make_shelf_html(make_tile_html("a"))),
        make_page(
            6, "tamzi", make_shelf_html(make_tile_html("a"), make_tile_html("b"))[:-9]
        ),
        make_page(
            7, "tamzi", make_shelf_html(make_tile_html("a"), make_tile_html("b"))
        ),
    ]
    result = page_counts(spark, data_folder(landed_pages=pages * 2))
    assert [tuple(row)[4:] for row in result.orderBy("page_id").collect()] == [
        (0, 0, "unknown_shop"),
        (0, 0, "no_html"),
        (0, 0, "no_html"),
        (0, 0, "no_container"),
        (0, 0, "no_cards"),
        (2, 1, "cut_off"),
        (2, 0, "ok"),
    ]


def test_rejected_cards_are_stored_with_their_fields_and_counted(
    spark, data_folder, tmp_path
):
    cards = [
        card(1),
        card(2, error="", name="kept"),
        card(3, "nowhere"),
        card(4, "nowhere", error="stale"),
    ]
    pages = [
        make_page(
            1, "tamzi", make_shelf_html(make_tile_html("a"), make_tile_html("b"))[:-9]
        )
    ]
    result = rejected_cards(
        spark, data_folder(raw_cards=cards * 2, landed_pages=pages * 2), str(tmp_path)
    )
    assert sorted(
        result.select("origin", "origin_id", "ordinal", "reason", "error").collect()
    ) == [
        ("card", 2, 1, "read_error", ""),
        ("card", 3, 1, "unknown_shop", None),
        ("card", 4, 1, "unknown_shop", "stale"),
        ("page", 1, 2, "cut_off", "cut_off"),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/rejected_cards").where("name = 'kept'").count()
        == 1
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["cards_read"], report["accepted"], report["rejected"]) == (6, 2, 4)


@pytest.fixture(scope="module")
def redesigned_dir(data_folder):
    """Create eight days of 25 products, with the price CSS class renamed on days 6 and 7."""
    pages = []
    for day in range(8):
        price_class = {6: "cost", 7: "amount"}.get(day, "tile_price")
        tiles = [
            make_tile_html(
                f"p{item}", f"{item + (day if item < 3 else 0)}.000đ", price_class
            )
            for item in range(25)
        ]
        pages.append(
            make_page(
                day,
                "tamzi",
                make_shelf_html(*tiles),
                crawl_date=NOON.date() + timedelta(days=day),
            )
        )
    return data_folder(landed_pages=pages + pages[-1:])


def test_selector_health_flags_redesign_dates(spark, redesigned_dir):
    rows = rows_of(selector_health(spark, redesigned_dir))
    assert len(rows) == 8 * 5
    assert {row["cards"] for row in rows} == {25}
    broken_selectors = [
        (row["crawl_date"].day, row["field_name"], row["usual_rate"])
        for row in rows
        if row["broken"]
    ]
    assert sorted(broken_selectors) == [
        (9, "price_text_a", 0.75),
        (10, "price_text_a", 0.75),
    ]


def test_selector_repair_recovers_changed_prices_across_two_redesigns(
    spark, redesigned_dir, tmp_path
):
    rows = rows_of(selector_repair(spark, redesigned_dir, str(tmp_path)))
    assert sorted(
        (row["page_id"], row["ordinal"], row["recovered_value"]) for row in rows
    ) == [
        (day, item + 1, f"{item + (day if item < 3 else 0)}.000đ")
        for day in (6, 7)
        for item in range(25)
    ]
    learned_df = spark.read.parquet(f"{tmp_path}/learned_selectors").select(
        "old_selector", "learned_selector"
    )
    assert sorted(learned_df.collect()) == [
        ("div.tile_price", "div.amount"),
        ("div.tile_price", "div.cost"),
    ]


def make_daily_pages(html_by_day):
    return [
        make_page(day, "tamzi", html, crawl_date=NOON.date() + timedelta(days=day))
        for day, html in enumerate(html_by_day)
    ]


def test_selector_repair_recovers_sparse_field_after_permanent_redesign(
    spark, data_folder
):
    def is_on_sale(item, day):
        return item % 4 == 0 if day < 20 else item % 8 in (0, 1)

    def render_tile(item, day):
        price_class, old_price_class = (
            ("tile_price", "struck") if day < 5 else ("cost", "was")
        )
        deal_html = f"<div class='deal-row tight'><span class={old_price_class}>{item}9.000đ</span> -5%</div>"
        fee_html = "<div class=ship>Phí <span class=was>15.000đ</span></div>" * (
            day >= 5 and item < 6
        )
        extra_html = fee_html + deal_html * is_on_sale(item, day)
        return make_tile_html(f"p{item}", f"{item}.000đ", price_class).replace(
            "<div class=stars>5</div>", extra_html
        )

    pages = make_daily_pages(
        make_shelf_html(*(render_tile(item, day) for item in range(24)))
        for day in range(25)
    )
    recovered_df = selector_repair(spark, data_folder(landed_pages=pages))
    day_item_pairs = [(day, item) for day in range(5, 25) for item in range(24)]
    assert sorted(
        recovered_df.select(
            "field_name", "page_id", "ordinal", "recovered_value"
        ).collect()
    ) == [
        *(
            ("old_price_text", day, n + 1, f"{n}9.000đ")
            for day, n in day_item_pairs
            if is_on_sale(n, day)
        ),
        *(("price_text_a", day, n + 1, f"{n}.000đ") for day, n in day_item_pairs),
    ]


def test_cards_are_recovered_when_every_selector_changes(spark, data_folder):
    def render_new_tile(item):
        return f"<li class=box><i href='/p{item}'></i><b class=t>p{item}</b><u>{item}00đ</u></li>"

    def render_new_page(items):
        slider_html = (
            f"<ol class='row slider'>{render_new_tile(0)}{render_new_tile(1)}</ol>"
        )
        ad_html = "<li class=ad><a href='/sale'>Sale</a></li>"
        return f"{slider_html}<ol class='row rack'>{ad_html}{''.join(map(render_new_tile, items))}</ol>"

    old_html = make_shelf_html(
        *(make_tile_html(f"p{item}", f"{item}00đ") for item in range(6))
    )
    data_dir = data_folder(
        redesign_pages=make_daily_pages(
            [old_html, render_new_page(range(7)), render_new_page(range(7))]
        )
    )
    cards_df = redesigned_page_cards(spark, data_dir)
    assert sorted(
        cards_df.select("page_id", "ordinal", "name", "href", "price_text_a").collect()
    ) == [
        (day, item + 1, f"p{item}", f"/p{item}", f"{item}00đ")
        for day, count in enumerate([6, 7, 7])
        for item in range(count)
    ]


def test_new_strikethrough_price_is_not_mistaken_for_missing_price(spark, data_folder):
    def render_sale_tile(item):
        old_price_html = (
            f"<div class='deal-row tight'><span class=struck>{item}00đ</span></div>"
        )
        return make_tile_html(f"p{item}", f"{item}9đ", "cost").replace(
            "<div class=stars>5</div>", old_price_html
        )

    baseline_html = make_shelf_html(
        *[make_tile_html(f"p{item}", f"{item}00đ") for item in range(20)]
    )
    sale_html = make_shelf_html(
        *map(render_sale_tile, range(4, 20)),
        *[make_tile_html(f"p{i}", f"{i}00đ", "cost") for i in range(4)],
    )
    pages = [
        make_page(day, "tamzi", html, crawl_date=NOON.date() + timedelta(days=day))
        for day, html in enumerate([baseline_html] * 5 + [sale_html])
    ]
    recovered_df = selector_repair(spark, data_folder(landed_pages=pages))
    assert recovered_df.groupBy("learned_selector").count().collect() == [
        ("div.cost", 20)
    ]


def test_learned_selector_reproduces_recovered_values_when_configured(
    spark, sample_dir, data_folder
):
    recovered_rows = rows_of(selector_repair(spark, sample_dir))
    learned_selectors = {
        (row["shop"], row["field_name"]): row["learned_selector"]
        for row in recovered_rows
    }
    selectors = [
        {
            **row,
            "selector": learned_selectors.get(
                (row["shop"], row["field_name"]), row["selector"]
            ),
        }
        for row in read_rows(sample_dir, "shop_selectors")
    ]
    repaired_dir = data_folder(
        shop_selectors=selectors, landed_pages=read_rows(sample_dir, "landed_pages")
    )
    cards = {
        (row["page_id"], row["ordinal"]): row
        for row in reference_page_cards(repaired_dir)
    }
    assert learned_selectors == {("hunvi", "price_text_a"): "div.bold"}
    assert all(
        cards[row["page_id"], row["ordinal"]]["price_text_a"] == row["recovered_value"]
        for row in recovered_rows
    )

"""Synthetic crawl data with many ties, boundary values and malformed strings."""

import json
import random
import unicodedata
from datetime import date, timedelta

from tests.tables import NOON, card, make_brand_rule

SHOPS = ["tamzi", "orvux", "pelko", "hunvi", "celdo", "nowhere", "TAMZI"]
BRAND_RULES = [
    make_brand_rule(9, "Cò Bạc"),
    make_brand_rule(2, "kel ", "Kelmar"),
    make_brand_rule(3, "kel", "Kelmar", at_start=True),
    make_brand_rule(4, "cobac", "Cò Bạc", added_on=date(2025, 3, 1)),
    make_brand_rule(5, "Cò Bạc Noir", added_on=date(2025, 3, 9)),
    make_brand_rule(6, "Odd’s"),
    make_brand_rule(7, "505"),
    make_brand_rule(8, "St. Ivo"),
    make_brand_rule(10, "Cò Bạc"),
    make_brand_rule(11, "còbạc", "CòBạc"),
    make_brand_rule(12, "never seen"),
]
NAMES = [
    "Thùng 24 lon bia Cò Bạc Amber Hill 330ml",
    "Bia Cò Bạc Amber Hill, 24 x 33 CL",
    "Thùng 24 lon Cò Bạc Amber Vale 330ml",
    "Cò Bạc Amber Hill lon 330ml",
    "Còbạc Amber Hill lon 330ml",
    "Cò Bạc Amber Hill lon 320ml",
    "Lốc 6 chai cobac Amber 330ml",
    "Cò Bạc Noir hộp 06 0330ml",
    'Kelmar "đậm, đà" \\ Blonde 500ml',
    "Bia Kel Weiß 12 Classic",
    "Bia Kelmar 0ml",
    "Odd’s 100000ml",
    "Odd's 1L",
    "Bia 505 lon 0.5ml",
    "St. Ivo 99999999999999999999999ml",
    "Bia Unlisted Unlisted xy 24 x 330ml",
    "24 x 330ml",
    "ビール",
    "",
    None,
]
NAME_TRANSFORMS = [str] * 8 + [
    str.upper,
    lambda name: f"\xa0 {name}\t\n",
    lambda name: name.replace(" ", "\r\n", 1),
    lambda name: name.replace("ml", "\xa0ml"),
    lambda name: unicodedata.normalize("NFD", name),
]
PRICES = ["100.000đ"] * 6 + [
    "90.000₫",
    "90,001 đ",
    "400.000đ /24 lon",
    "25.000đ",
    "39.999đ",
    "40.000đ",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "Liên hệ",
    "19.999đ",
    "500.000đ",
    "500.001đ",
    "9" * 18,
    "9" * 17 + "1",
    "1" * 19,
]
BADGES = [None] * 6 + [
    "",
    "-11%",
    "-9%",
    "11,01 %",
    "-08,50%",
    "2.345.6%",
    "%",
    "100",
    "-10% -0%",
    "900%",
]
NOTES = [None] * 4 + [
    "",
    " MH4410 ",
    "MH-4410",
    "Mua 2 bớt 5%\nThẻ vàng",
    'a "b", \\c\rd',
]
EDGE_CASE_LINKS = [
    None,
    "",
    "#top",
    "javascript:void(0)",
    "/shared",
    "../a/./b/..",
    "?ma=1",
    "//cdn.example/a/../b",
    "httpx",
]
DELAYS = [timedelta(minutes=2)] * 10 + [
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=9),
    timedelta(days=-6),
]
SOURCES = [
    None,
    [],
    ["ALL", "x"],
    ["Tamzi", "tamzi", None, " orvux", "celdo"],
    ["nowhere"],
    ["pelko", "hunvi"],
]


def _make_random_card(rng, card_id, run, shop):
    name = rng.choice(NAMES[:6] + NAMES)
    fetched_at = run["started_at"] + timedelta(minutes=rng.choice([0, 0, 58, 59]))
    return card(
        card_id,
        shop,
        run_id=run["run_id"],
        page_no=rng.choice([1, 1, 1, 2, 2, 4, 0]),
        ordinal=rng.randint(1, 9),
        crawl_date=run["started_at"].date(),
        fetched_at=fetched_at,
        landed_at=fetched_at + rng.choice(DELAYS),
        name=name and rng.choice(NAME_TRANSFORMS)(name),
        href=(
            rng.choice(EDGE_CASE_LINKS)
            if rng.random() < 0.1
            else f"/p/{NAMES.index(name) // 2}"
        ),
        price_text_a=rng.choice(PRICES * 3 + EDGE_CASE_PRICES),
        price_text_b=rng.choice([None, "80.000đ"]),
        old_price_text=rng.choice([None] * 6 + PRICES + EDGE_CASE_PRICES),
        badge_text=rng.choice(BADGES),
        saving_text=rng.choice([None, None, " ", "10.000₫", "3%"]),
        note_text=rng.choice(NOTES),
        unit_label=rng.choice(
            [None, "", "Bán theo: ", "Bán theo : Chai: 1", "\xa0Hộp"]
        ),
        error=rng.choice([None] * 30 + ["", "stale"]),
    )


def _record(rng, record_id, raw_card):
    fields = {
        "source": rng.choice(
            ["tamzimart", "orvuxmarket", "pelkomart", "Pelkomart", None]
        ),
        "name": raw_card["name"],
        "brand": "stored, and ignored",
        "price": rng.choice([raw_card["old_price_text"], 160_000]),
        "price_after_promotion": raw_card["price_text_a"],
        "promotion": raw_card["badge_text"],
    }
    payload = json.dumps(
        {key: value for key, value in fields.items() if rng.random() < 0.9}
    )
    edge_case_payloads = [
        None,
        "[]",
        "{}",
        payload[:-1],
        '{"name": "first", "name": "Kelmar 33cl"}',
    ]
    return {
        "record_id": record_id,
        "payload": rng.choice([payload] * 40 + edge_case_payloads),
    }


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    runs = [
        {
            "run_id": run_id,
            "category_id": rng.randint(1, 2),
            "started_at": NOON
            + timedelta(days=rng.randrange(20), minutes=rng.choice([0, 0, 310])),
            "sources": rng.choice(SOURCES),
        }
        for run_id in range(1, 41)
    ]
    run_shop_pairs = [
        (run, shop)
        for run in runs
        for shop in SHOPS
        for _ in range(rng.choice([0, 2, 9, 10, 11]))
    ]
    rng.shuffle(run_shop_pairs)
    cards = [
        _make_random_card(rng, card_id, *pair)
        for card_id, pair in enumerate(run_shop_pairs)
    ]
    return {
        "raw_cards": cards + rng.choices(cards, k=60) + [cards[0]] * 40,
        "crawl_runs": runs[2:],
        "brand_rules": BRAND_RULES,
        "loose_records": [
            _record(rng, *indexed_card) for indexed_card in enumerate(cards[:400])
        ]
        * 2,
    }

"""Test promotion term parsing and discount badge validation using synthetic notes."""

import unicodedata

import pytest

from shelfline.plans.fields.terms import best_deals, offer_terms
from shelfline.plans.quality.values import badge_mismatches
from tests.plain_terms import reference_terms
from tests.tables import assert_same_rows, card, read_rows, rows_of, query_statement

BUY_TWO_GET_ONE_FREE = dict(kind="multi_buy", buy=2, free=1, effective_price=80_000)

# Defaults for each expected term unless overridden: unrecognized kind, unchanged price.
NO_DISCOUNT = dict(kind="other", effective_price=120_000)
NOTES = {
    "MUA 3 BỚT THÊM 10%": [
        dict(kind="percent_off", buy=3, percentage=10, effective_price=108_000)
    ],
    "Mua 2 thùng giảm 5%": [
        dict(kind="percent_off", buy=2, percentage=5, effective_price=114_000)
    ],
    "Mua\xa02  tặng 1": [BUY_TWO_GET_ONE_FREE],
    "Mua 2 tặng 1 lon": [BUY_TWO_GET_ONE_FREE],
    "mua 02 tang 01 ap dung den 30.03": [BUY_TWO_GET_ONE_FREE],
    "Mua 2 tặng 1 áp dụng cuối tuần": [BUY_TWO_GET_ONE_FREE],
    unicodedata.normalize("NFD", "Mua 2 tặng 1"): [BUY_TWO_GET_ONE_FREE],
    "Mua 2 tặng 1.\xa0Chỉ bán tại kho.A.": [BUY_TWO_GET_ONE_FREE, NO_DISCOUNT],
    "Mua 2 tặng 12 ly sứ": [dict(kind="gift", buy=2, free=12)],
    "Mua 3 tặng 1 lồng đèn;": [dict(kind="gift", buy=3, free=1)],
    "Đơn từ 300.000đ bớt 7,5 %": [
        dict(kind="percent_off", spend=300_000, percentage=7.5, effective_price=111_000)
    ],
    "Giảm 20.000đ cho đơn từ 300.000đ": [
        dict(
            kind="amount_off", spend=300_000, amount=20_000, effective_price=340_000 / 3
        )
    ],
    "Bớt 500k": [dict(kind="amount_off", amount=500_000, effective_price=0)],
    "Thẻ bạc bớt 5%\r\nThẻ vàng bớt 150%": [
        dict(kind="member_rate", percentage=5, effective_price=114_000),
        dict(kind="member_rate", percentage=150, effective_price=0),
    ],
    "Nhập mã VUI10 giảm 10%": [
        dict(kind="voucher", percentage=10, effective_price=108_000)
    ],
    'Nhập mã "VUI14", nhận quà. Tối đa 2 suất/ngày': [
        dict(kind="voucher"),
        dict(kind="limit", quota=2),
    ],
    "Combo 3\\1 <cuối tuần>": [
        dict(kind="multi_buy", buy=3, free=1, effective_price=90_000)
    ],
    "Giảm 9k phí giao. Không áp dụng cho hàng đã giảm 6%": [
        dict(kind="delivery", amount=9_000),
        dict(kind="exclusion", percentage=6),
    ],
    "x " * 9000 + "Giao lạnh trong 3 giờ": [dict(kind="delivery")],
    "Giảm 1.2.3%; giảm 1234%": [NO_DISCOUNT] * 2,
    "MH-4410": [NO_DISCOUNT],
    " ": [],
}


def test_parses_terms_and_computes_effective_prices(spark, data_folder):
    cards = [
        card(card_id, "pelko", note_text=note, price_text_a="120.000đ")
        for card_id, note in enumerate(NOTES)
    ]
    terms_df = offer_terms(spark, data_folder(raw_cards=cards * 2)).orderBy(
        "card_id", "clause_no"
    )
    actual = rows_of(terms_df.drop("origin", "shop", "clause", "price_after_promotion"))
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in actual
    ] == [
        pytest.approx(
            {"card_id": card_id, "clause_no": clause_no, **NO_DISCOUNT, **term}
        )
        for card_id, expected in enumerate(NOTES.values())
        for clause_no, term in enumerate(expected, 1)
    ]


def test_terms_are_shop_specific_and_allow_null_price(spark, data_folder):
    cards = [
        card(1, "pelko", note_text="Đơn từ 5đ bớt 5%"),
        card(2, note_text="Mua 2 tặng 1"),
    ]
    cards.append(card(3, "pelko", note_text="Mua 2 tặng 1", error=""))
    terms_df = offer_terms(spark, data_folder(raw_cards=cards, offer_cards=cards))
    assert sorted(
        terms_df.select("origin", "card_id", "percentage", "effective_price").collect()
    ) == [("offer_cards", 1, 5, None), ("raw_cards", 1, 5, None)]


def test_sample_terms_match_reference_implementation(spark, tiny_dir, data_folder):
    phrases = read_rows(tiny_dir, "term_phrases")
    expected = [
        {"origin": origin, "card_id": row["card_id"], "shop": row["shop"], **term}
        for origin in ("raw_cards", "offer_cards")
        for row in query_statement(
            data_folder(raw_cards=read_rows(tiny_dir, origin)), "distinct_cards"
        )
        for term in reference_terms(row["note"], row["price_after_promotion"], phrases)
    ]
    assert_same_rows(offer_terms(spark, tiny_dir), expected)


def test_distinguishes_best_deal_from_best_unrestricted_deal(spark, data_folder):
    notes = ["Giảm 10%. Thẻ vàng giảm 50%. Mua 3 tặng 1", "Voucher 20k", "Tặng 1 ly"]
    cards = [
        card(card_id, "pelko", note_text=note, price_text_a="120.000đ")
        for card_id, note in enumerate(notes)
    ]
    assert sorted(best_deals(spark, data_folder(offer_cards=cards * 2)).collect()) == [
        (0, "pelko", 120_000, 3, "member_rate", "Thẻ vàng giảm 50%", 1, 60_000, 90_000),
        (1, "pelko", 120_000, 1, "voucher", "Voucher 20k", 1, 100_000, 120_000),
    ]


def test_badges_are_compared_without_precision_loss(spark, data_folder):
    mismatch_by_badge = {
        "11%": False,
        "9%": False,
        f"11.{'0' * 40}1%": True,
        f"8.{'9' * 40}%": True,
        f"10.{'9' * 40}%": False,
    }
    mismatch_by_badge["9" * 40 + "%"] = True
    cards = [
        card(
            card_id,
            badge_text=badge,
            old_price_text=str(10**17),
            price_text_a=str(9 * 10**16),
        )
        for card_id, badge in enumerate(mismatch_by_badge)
    ]
    flagged_ids = {
        row.card_id
        for row in badge_mismatches(spark, data_folder(raw_cards=cards)).collect()
    }
    assert [
        card_id in flagged_ids for card_id in range(len(mismatch_by_badge))
    ] == list(mismatch_by_badge.values())

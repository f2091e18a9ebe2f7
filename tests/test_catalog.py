"""End-to-end tests of catalog records, using worked examples with real brands."""

from shelfline.plans.catalog.unified import read_catalog_records
from tests.tables import card, make_brand_rule

BRAND_RULES = [
    make_brand_rule(1, "1664", "1664 Blanc"),
    make_brand_rule(2, "hanoi", "Hà Nội"),
    make_brand_rule(3, "Sài Gòn"),
    make_brand_rule(4, "bud", "Budweiser", at_start=True),
    make_brand_rule(5, "Tiger"),
    make_brand_rule(6, "Red Ruby"),
    make_brand_rule(7, "333"),
    make_brand_rule(8, "Corona"),
    make_brand_rule(9, "Beck’s"),
]


def test_derives_units_and_stable_codes_from_names(spark, data_folder):
    expected = [
        ("Thùng 24 lon bia Tiger 330ml", "Thùng", "pelko_TIGER_330ML_24_4e2c727e"),
        ("Bia Corona Extra 24 x 250ml", "", "pelko_CORONA_250ML_24_8817a7f5"),
        ("Bia 333 lon 330ml", "Lon", "pelko_333_330ML_1_97ef5161"),
        ("Bia 1664 Blanc chai 33 CL", "Chai", "pelko_1664BLANC_33CL_1_0c61b60e"),
        ("Lốc 6 lon Sài Gòn Đặc Biệt 330ml", "Lon", "pelko_SÀIGÒN_330ML_6_c6bd9ffe"),
        ("Budweiser 500ml", "", "pelko_BUDWEISER_500ML_1_af292962"),
        ("", "", "pelko_1_da39a3ee"),
        ("Bia Red Ruby hộp 12 330 ml", "", "pelko_REDRUBY_330ML_12_423c9b23"),
        ("Beck's 24 chai 275ml", "Chai", "pelko_275ML_24_87073781"),
        ("London Pride 500ml", "Lon", "pelko_500ML_1_0514bdf5"),
        ("Tiger 20 x 330ml + 4 lon", "Lon", "pelko_TIGER_330ML_4_2ed8aa67"),
        ("Bia Hanoi 1L", "", "pelko_HÀNỘI_1_fe910b83"),
    ]
    cards = [
        card(card_id, "pelko", name=row[0]) for card_id, row in enumerate(expected)
    ]
    catalog = read_catalog_records(
        spark, data_folder(raw_cards=cards, brand_rules=BRAND_RULES)
    )
    assert sorted(catalog.select("name", "unit", "code").collect()) == sorted(expected)


def test_applies_shop_specific_rules_to_identical_cards(spark, data_folder):
    fields = {
        "name": " Bia 330ml\n",
        "href": "../p?x",
        "price_text_b": "15.660đ /1",
        "old_price_text": "16.000₫",
        "saving_text": "3%",
        "note_text": "MH4410",
        "unit_label": "Bán theo: Hộp",
    }
    shops = ["tamzi", "orvux", "pelko", "hunvi", "celdo", "nowhere"]
    cards = [card(card_id, shop, **fields) for card_id, shop in enumerate(shops)]
    catalog = read_catalog_records(spark, data_folder(raw_cards=cards))
    assert sorted(
        catalog.select("source", "unit", "promotion", "note", "url").collect()
    ) == [
        ("celdoonline", "Hộp", "3%", "", "https://celdoonline.example/p?x"),
        ("hunvifoods", "", "3%", "MH4410", "https://hunvifoods.example/p?x"),
        ("orvuxmarket", "Lon", "", "", "../p?x"),
        ("pelkomart", "", "2.12%", "MH4410", "https://www.pelkomart.example/vi/p?x"),
        ("tamzimart", "Lon", "2.12%", "", "../p?x"),
    ]
    common_fields_df = catalog.select(
        "name", "price", "price_after_promotion", "product_key"
    ).distinct()
    assert common_fields_df.collect() == [("Bia 330ml", 16_000, 15_660, "330ML_1")]

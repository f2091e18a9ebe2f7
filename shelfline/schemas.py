"""Schema definitions for the input tables and the catalogue."""

CATALOG_TYPES = {
    "source": "STRING",
    "code": "STRING",
    "name": "STRING",
    "brand": "STRING",
    "normalized_name": "STRING",
    "unit": "STRING",
    "packing": "STRING",
    "size": "STRING",
    "capacity": "STRING",
    "price": "BIGINT",
    "price_after_promotion": "BIGINT",
    "promotion": "STRING",
    "url": "STRING",
    "note": "STRING",
    "crawl_date": "DATE",
    "product_key": "STRING",
}
CATALOG_COLUMNS = tuple(CATALOG_TYPES)
CATALOG_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CATALOG_TYPES.items())

# Raw text fields of a product card: null if the element was missing, empty if it had no text.
CARD_FIELDS = (
    "name",
    "href",
    "price_text_a",
    "price_text_b",
    "old_price_text",
    "badge_text",
    "saving_text",
    "note_text",
    "unit_label",
)
PRICE_FIELDS = ("price_text_a", "price_text_b", "old_price_text")
CARD_FIELD_SCHEMA = ", ".join(f"{field} STRING" for field in CARD_FIELDS)

TABLE_SCHEMAS = {
    "shops": (
        "shop STRING, shop_label STRING, code_prefix STRING, shop_rank INT, category_url STRING, "
        "site_root STRING, computes_discount BOOLEAN, unit_by_price BOOLEAN, "
        "unit_from_label BOOLEAN, promo_fields ARRAY<STRING>, saving_prefix STRING, "
        "note_rule STRING, url_rule STRING"
    ),
    "shop_selectors": "shop STRING, field_name STRING, selector STRING, inside_field STRING",
    "brand_rules": "rule_rank BIGINT, phrase STRING, at_start BOOLEAN, brand STRING, added_on DATE",
    "crawl_runs": "run_id BIGINT, category_id BIGINT, started_at TIMESTAMP, sources ARRAY<STRING>",
    "landed_pages": (
        "page_id BIGINT, run_id BIGINT, shop STRING, page_no INT, page_url STRING, "
        "crawl_date DATE, fetched_at TIMESTAMP, landed_at TIMESTAMP, html STRING"
    ),
    "raw_cards": (
        "card_id BIGINT, run_id BIGINT, shop STRING, page_no INT, ordinal INT, crawl_date DATE, "
        f"fetched_at TIMESTAMP, landed_at TIMESTAMP, {CARD_FIELD_SCHEMA}, error STRING"
    ),
    "old_exports": "file_id BIGINT, file_name STRING, csv_text STRING",
    "loose_records": "record_id BIGINT, payload STRING",
    "brand_labels": "label_id BIGINT, name STRING, reviewed_brand STRING, holdout BOOLEAN",
    "match_labels": (
        "pair_id BIGINT, name_a STRING, name_b STRING, same_product BOOLEAN, holdout BOOLEAN"
    ),
    "term_phrases": "phrase_rank BIGINT, phrase STRING, at_end BOOLEAN, kind STRING",
}
TABLE_SCHEMAS["redesign_pages"] = TABLE_SCHEMAS["landed_pages"]
TABLE_SCHEMAS["offer_cards"] = TABLE_SCHEMAS["raw_cards"]

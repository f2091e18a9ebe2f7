"""Test that the SQL parsing functions produce the same results as the catalog."""

import re
from urllib.parse import urljoin

import pytest

from shelfline.cli import main
from shelfline.plans.fields.parsing import product_codes
from shelfline.schemas import TABLE_SCHEMAS
from shelfline.sql_functions import register_functions, run_sql
from tests.tables import assert_same_rows, rows_of, make_brand_rule, query_statement

CARDS_QUERY = """
    WITH parsed AS (
        SELECT *,
            parse_brand(name) AS brand,
            normalize_name(name) AS normalized_name,
            parse_capacity(name) AS capacity,
            parse_packing(name) AS packing,
            parse_amount(nvl(price_text_a, price_text_b)) AS shown,
            parse_amount(old_price_text) AS struck,
            saving_prefix || nullif(trim_text(saving_text), '') AS saving
        FROM raw_cards
        JOIN shops USING (shop)
    ),
    keyed AS (
        SELECT *,
            product_key(brand, capacity, packing) AS product_key,
            list_price(struck, shown) AS price,
            transform(promo_fields, field -> decode(
                field, 'badge_text', badge_text, 'note_text', note_text, 'saving_text', saving
            )) AS parts
        FROM parsed
    )
    SELECT card_id, shop, trim_text(name) AS name, brand, normalized_name, capacity, packing,
        parse_pack_count(name) AS packing_raw,
        parse_unit(name) AS name_unit,
        card_unit(parse_unit(name), unit_label, price, unit_from_label, unit_by_price) AS unit,
        card_note(note_text, note_rule) AS note,
        card_url(href, url_rule, category_url, site_root) AS url,
        price,
        shown AS price_after_promotion,
        promo_text(parts) AS promo_text,
        stated_percent(promo_text(parts)) AS stated,
        parse_promotion(promo_text(parts), price, shown, computes_discount) AS promotion,
        product_key,
        product_code(code_prefix, product_key, normalized_name) AS code
    FROM keyed
"""


@pytest.mark.parametrize("data", ["awkward_dir", "tiny_dir"])
def test_query_over_raw_cards_matches_catalog(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cards_df = run_sql(spark, data_dir, CARDS_QUERY)
    codes_df = product_codes(spark, data_dir)
    query = f"SELECT {', '.join(cards_df.columns)} FROM result"
    assert_same_rows(cards_df, query_statement(data_dir, "shop_cards", query))
    assert_same_rows(cards_df.select(codes_df.columns), rows_of(codes_df))
    plan = cards_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", plan)


def test_resolve_link_matches_urljoin(spark):
    register_functions(spark.createDataFrame([], TABLE_SCHEMAS["brand_rules"]))
    hrefs = "g ./g g/ /g //g ?y g?y #s . .. ../g ../../../g /./g g.. g/../h g?y/../x x:y".split()
    cases = [
        (href, base) for href in hrefs for base in ("http://a/b/c/d?q", "https://a")
    ]
    expected = {case: urljoin(*reversed(case)) for case in cases}
    expected |= {
        (None, "http://a/b"): "http://a/b",
        ("g", None): None,
        ("x:y", None): "x:y",
    }
    links_df = spark.createDataFrame(list(expected), "kept STRING, base STRING")
    resolved_rows = links_df.selectExpr("*", "resolve_link(kept, base)").collect()
    assert {row[:2]: row[2] for row in resolved_rows} == expected


def test_persistent_functions_work_across_sessions_and_escape_brand_text(spark):
    brand = 'O\'Neil \\ "${env:HOME}" {x} :y'
    spark.sql("CREATE DATABASE rules")
    rules_df = spark.createDataFrame(
        [make_brand_rule(1, brand)], TABLE_SCHEMAS["brand_rules"]
    )
    register_functions(rules_df, "rules")
    result = spark.newSession().sql(
        """
        SELECT rules.parse_brand(:name), rules.parse_brand(NULL), rules.parse_amount(NULL),
            rules.implied_percent(800, 783), rules.unit_in_label('Bán theo: Chai ')
        """,
        {"name": f"Bia {brand}"},
    )
    assert result.collect() == [(brand, "", 0, "2.12%", "Chai")]


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    query = "SELECT parse_brand(name) AS brand, count(*) AS cards FROM raw_cards GROUP BY brand"
    main(["sql", query, "--data", tiny_dir, "--output", f"{tmp_path}/a"])
    expected_query = "SELECT brand, count(*) AS cards FROM result GROUP BY brand"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/a"),
        query_statement(tiny_dir, "card_facts", expected_query),
    )

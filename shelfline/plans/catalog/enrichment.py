"""Enrich caller-supplied records in plain SQL, using the public SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.filters import filter_without_pushdown
from shelfline.session import default_output_dir
from shelfline.sinks.tables import replace_table
from shelfline.sources.loose_records import conform_records
from shelfline.sources.tables import read_for_parsing, read_table
from shelfline.sql_functions import register_functions

ENRICHED_RECORDS_SQL = """
    WITH labels AS (
        SELECT shop_label, min_by(struct(code_prefix, computes_discount), shop) AS shop
        FROM {shops}
        GROUP BY shop_label
    ),
    parsed AS (
        SELECT record_id, source, name, shop, promotion AS promo_text,
            parse_brand(name) AS brand,
            normalize_name(name) AS normalized_name,
            parse_unit(name) AS unit,
            parse_packing(name) AS packing,
            parse_capacity(name) AS capacity,
            parse_amount(price) AS struck,
            parse_amount(price_after_promotion) AS shown
        FROM {records}
        LEFT JOIN labels ON source = shop_label
    ),
    keyed AS (
        SELECT *,
            list_price(struck, shown) AS price,
            product_key(brand, capacity, packing) AS product_key
        FROM parsed
    )
    SELECT record_id, source, name,
        if(shop IS NULL, '', product_code(shop.code_prefix, product_key, normalized_name)) AS code,
        brand, normalized_name, unit, packing, capacity, price,
        shown AS price_after_promotion,
        parse_promotion(promo_text, price, shown, shop.computes_discount) AS promotion,
        product_key
    FROM keyed
"""


def sql_record_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich caller-supplied records with brands, keys, codes and promotions using a SQL query.

    All values are derived from a record's source, name, prices and promotion text; its other fields
    are ignored. A record whose source matches no shop label gets no code and no computed discount.
    Writes and returns the ``enriched_records`` table. The SQL functions stay registered in the
    session.
    """
    output_dir = output_dir or default_output_dir(spark, "sql_record_enrichment")
    register_functions(read_table(spark, data_dir, "brand_rules"))
    records = conform_records(read_for_parsing(spark, data_dir, "loose_records"))
    enriched_df = spark.sql(
        ENRICHED_RECORDS_SQL,
        records=filter_without_pushdown(records, "is_object"),
        shops=read_table(spark, data_dir, "shops"),
    )
    return replace_table(enriched_df, f"{output_dir}/enriched_records")

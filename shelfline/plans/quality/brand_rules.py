"""Audit brand rules, suggest missing brands and re-key the catalogue when rules are added."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit

from shelfline.functions.text import alphabetic_words
from shelfline.operators.aggregates import summarize
from shelfline.operators.brands import BrandDictionary
from shelfline.operators.catalog import CatalogRules, with_codes, with_name_attributes
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.reductions import read_cards_and_rules
from shelfline.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from shelfline.session import default_output_dir, materialize
from shelfline.sinks.tables import DatePartitionedTable, zstd_compression, replace_table
from shelfline.sources.tables import (
    read_lookup,
    read_table,
    table_path,
    estimate_num_partitions,
)
from shelfline.storage import size_in_bytes

MIN_BRAND_WORD_LENGTH = 3

# Rules added on or after this date have not yet been applied to the stored catalogue.
DICTIONARY_UPDATE_DATE = date(2025, 3, 1)


def audit_rules(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the cards each rule matches and wins, and find the rule that most often outranks it.

    Each distinct name is matched once; its match list is bounded by the dictionary size.
    """
    names = with_name_attributes(
        summarize(cards, ["name"], cards="count(DISTINCT card_id)")
    )
    name_counts = summarize(names, ["lowered_name"], cards="sum(cards)")
    matches = summarize(
        BrandDictionary(rules).matches(name_counts, "lowered_name"),
        ["lowered_name", "cards"],
        ranks="collect_list(rule_rank)",
    ).selectExpr("cards", "array_min(ranks) AS winner", "explode(ranks) AS rule_rank")
    rule_stats = summarize(
        summarize(matches, ["rule_rank", "winner"], cards="sum(cards)"),
        ["rule_rank"],
        matches="sum(cards)",
        wins="sum(if(winner = rule_rank, cards, 0))",
        beaten_by="min_by(winner, struct(-cards, winner)) FILTER (WHERE winner != rule_rank)",
    )
    report = rules.select("rule_rank", "phrase", "brand").join(
        rule_stats, "rule_rank", "left"
    )
    return report.fillna(0, ["matches", "wins"])


def brand_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each brand rule matches and wins, to find unused and shadowed rules."""
    cards = read_table(spark, data_dir, "raw_cards")
    return audit_rules(cards, read_table(spark, data_dir, "brand_rules"))


def suggest_brands(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Find words that occur in unbranded names in multiple shops and in fewer branded names."""
    names = rules.identify(
        cards.where("error IS NULL").select("shop", "name").distinct()
    )
    words = names.withColumn("word", explode(alphabetic_words(col("normalized_name"))))
    word_stats = summarize(
        words.where(length("word") >= MIN_BRAND_WORD_LENGTH),
        ["word"],
        unbranded_names="count(DISTINCT if(brand = '', normalized_name, NULL))",
        branded_names="count(DISTINCT if(brand != '', normalized_name, NULL))",
        shop_count="count(DISTINCT if(brand = '', shop, NULL))",
        example="min(if(brand = '', normalized_name, NULL))",
    )
    return word_stats.where("shop_count >= 2 AND unbranded_names > branded_names")


def brand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest brand dictionary additions from words typical of names that match no rule."""
    return suggest_brands(*read_cards_and_rules(spark, data_dir))


def rekey(catalog: DataFrame, brands: BrandDictionary) -> DataFrame:
    """Re-key catalogue rows using ``brands``, keeping ``old_code`` and ``old_key``.

    Only the brand, product key and code are recomputed. No shop lookup is needed because the
    prefix can be recovered from the code, which has the form ``<prefix>_<key>_<name hash>``.
    """
    suffix_length = (
        "length(product_key) + length('__') + length(substring_index(code, '_', -1))"
    )
    unkeyed = catalog.selectExpr(
        "* EXCEPT (brand, code, product_key)",
        "code AS old_code",
        "product_key AS old_key",
        f"left(code, length(code) - ({suffix_length})) AS code_prefix",
        "lower(name) AS lowered_name",
    )
    return with_codes(unkeyed, brands).selectExpr(
        *catalog.columns, "old_code", "old_key"
    )


def build_code_mapping(rekeyed: DataFrame) -> DataFrame:
    """Return one row per code change made by :func:`rekey`, with its card count and date range."""
    changed = rekeyed.where("code != old_code")
    return summarize(
        changed.withColumnsRenamed({"code": "new_code", "product_key": "new_key"}),
        ["old_code", "new_code", "old_key", "new_key"],
        cards="count(*)",
        first_date="min(crawl_date)",
        last_date="max(crawl_date)",
    )


def get_changed_rows(
    catalog: DataFrame, new_brands: BrandDictionary, all_brands: BrandDictionary
) -> DataFrame:
    """Return re-keyed rows that match ``new_brands`` and change brand under ``all_brands``."""
    lowered = catalog.selectExpr(
        "*", "lower(name) AS lowered_name", "brand AS old_brand"
    )
    matched = filter_without_pushdown(
        new_brands.tag(lowered, "lowered_name"), "rule_rank IS NOT NULL"
    )
    rekeyed = rekey(matched.select(*catalog.columns, "old_brand"), all_brands)
    return filter_without_pushdown(rekeyed, "brand != old_brand").drop("old_brand")


def get_unchanged_rows(
    catalog: DataFrame, new_brands: BrandDictionary, all_brands: BrandDictionary
) -> DataFrame:
    """Return the rows :func:`get_changed_rows` excludes, filtering by name to avoid a join."""
    is_unchanged = (
        f"if({new_brands.winning_rule('lower(name)')} IS NULL, true,"
        f" nvl({all_brands.winning_rule('lower(name)')}.brand, '') = brand)"
    )
    return filter_without_pushdown(catalog, is_unchanged)


def _read_deduplicated_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw cards, using one shuffle to deduplicate them and cluster them by date and shop."""
    key_cols = ["crawl_date", "shop", "card_id"]
    size_bytes = size_in_bytes(spark, table_path(data_dir, "raw_cards"))
    num_partitions = max(
        estimate_num_partitions(size_bytes), spark.sparkContext.defaultParallelism
    )
    cards = read_table(spark, data_dir, "raw_cards")
    return cards.repartitionByRange(num_partitions, *key_cols).dropDuplicates(key_cols)


def brand_rule_rekey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grown_on: date = DICTIONARY_UPDATE_DATE,
) -> DataFrame:
    """Re-key the stored catalogue after brand rules are added, and map old codes to new ones.

    Writes ``catalog`` using the rules added before ``grown_on``, then overwrites only the
    partitions that contain changed rows. Returns the ``code_map`` table, which links price
    histories to their re-keyed listings.
    """
    output_dir = output_dir or default_output_dir(spark, "brand_rule_rekey")
    rules = read_table(spark, data_dir, "brand_rules")
    is_old = col("added_on") < lit(grown_on)
    old_brands = BrandDictionary(rules.where(is_old))
    new_brands = BrandDictionary(rules.where(~is_old))
    cards = _read_deduplicated_cards(spark, data_dir)
    old_rows = CatalogRules(read_lookup(spark, data_dir, "shops"), old_brands).accept(
        cards
    )
    schema = f"card_id BIGINT, {CATALOG_SCHEMA}"
    table = DatePartitionedTable(
        spark, f"{output_dir}/catalog", schema, ["source"], rebalance=False
    )
    with zstd_compression(spark):
        records = old_rows.selectExpr("card_id", *CATALOG_COLUMNS)
        catalog = replace_table(
            records, table.path, ["crawl_date", "source"], rebalance=False
        )

        all_brands = BrandDictionary(rules)
        changed = materialize(get_changed_rows(catalog, new_brands, all_brands))
        unchanged = get_unchanged_rows(
            table.read_partitions_of(changed, "source"), new_brands, all_brands
        )
        table.replace_partitions(unchanged.unionByName(changed.select(catalog.columns)))
    return replace_table(build_code_mapping(changed), f"{output_dir}/code_map")

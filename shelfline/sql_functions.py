"""Register the parsing rules as Spark SQL functions that can be used on any table.

Spark inlines SQL functions into the query plan, so no Python runs. The function bodies are
generated from the expressions that build the product catalog, which keeps the two in sync. Null
strings are treated as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from shelfline.functions import links, names, prices
from shelfline.functions.text import WHITE_SPACE, normalize_text, null_to_empty, trimmed
from shelfline.operators.brands import BrandDictionary
from shelfline.operators.catalog import base_url, card_note, card_unit, card_url
from shelfline.schemas import TABLE_SCHEMAS
from shelfline.sources.tables import read_table, table_path
from shelfline.storage import exists


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF whose ``body`` (SQL or a lambda-free Column) refers to ``parameters`` by name."""

    name: str
    parameters: str
    body: Column | str
    purpose: str

    def create(self, spark: SparkSession, database: str | None = None) -> None:
        """Create a temporary function, or a permanent one if ``database`` is given."""
        body = expr(self.body) if isinstance(self.body, str) else self.body
        result_df = spark.createDataFrame([], self.parameters).select(
            body.alias("value")
        )
        body_sql = (
            self.body if isinstance(self.body, str) else _column_to_sql(result_df)
        )
        function_clause = (
            f"FUNCTION {database}.{self.name}"
            if database
            else f"TEMPORARY FUNCTION {self.name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function_clause}({self.parameters}) RETURNS {result_df.dtypes[0][1]}"
            f" COMMENT '{self.purpose}' RETURN {body_sql}"
        )


def _column_to_sql(df: DataFrame) -> str:
    """Return the SQL for the expression selected in a single-column DataFrame."""
    return df._jdf.queryExecution().analyzed().projectList().head().child().sql()


def _name_functions(brands: BrandDictionary) -> list[SqlFunction]:
    lower_name = lower(trimmed(col("name")))
    rule_sql = brands.winning_rule(f"lower(btrim(nvl(name, ''), '{WHITE_SPACE}'))")
    parsers = {
        "parse_brand": (
            f"nvl({rule_sql}.brand, '')",
            "The brand by the ordered rules, or empty.",
        ),
        "parse_capacity": (
            names.capacity(lower_name),
            "The capacity, like 330ml, or empty.",
        ),
        "parse_pack_count": (
            names.pack_count(lower_name),
            "The items per pack as written, or empty.",
        ),
        "parse_packing": (
            names.allowed_packing(names.pack_count(lower_name)),
            "The items per pack if shops sell that size, else 1.",
        ),
        "parse_unit": (
            names.unit_in_name(lower_name),
            "The selling unit in the name, or empty.",
        ),
        "normalize_name": (
            normalize_text(lower_name),
            "The name as accent-free words of a-z and 0-9.",
        ),
    }
    return [
        SqlFunction(name, "name STRING", *parser) for name, parser in parsers.items()
    ]


def _price_functions() -> list[SqlFunction]:
    text, price, shown_price = map(col, ("text", "price", "shown"))
    stated_pct = prices.stated_percent(text)
    implied_pct = prices.implied_percent(price, shown_price)
    parts_sql = (
        f"array_remove(transform(parts, part -> btrim(part, '{WHITE_SPACE}')), '')"
    )
    return [
        SqlFunction(
            "parse_amount",
            "text STRING",
            prices.amount(text),
            "A price text as whole VND, or 0.",
        ),
        SqlFunction(
            "list_price",
            "price BIGINT, shown BIGINT",
            prices.list_price(price, shown_price),
            "The struck price if there is one, else the shown one.",
        ),
        SqlFunction(
            "promo_text",
            "parts ARRAY<STRING>",
            f"concat_ws(' ', {parts_sql})",
            "The parts that are not blank, trimmed and one space apart.",
        ),
        SqlFunction(
            "stated_percent",
            "text STRING",
            stated_pct,
            "The last percentage in the text, or empty.",
        ),
        SqlFunction(
            "implied_percent",
            "price BIGINT, shown BIGINT",
            implied_pct,
            "The discount from the list price to the shown one, or empty.",
        ),
        SqlFunction(
            "parse_promotion",
            "text STRING, price BIGINT, shown BIGINT, computes BOOLEAN",
            prices.promotion_label(stated_pct, implied_pct, col("computes")),
            "The stated percentage, else the implied one if it is to be computed, else empty.",
        ),
    ]


def _link_functions(spark: SparkSession) -> list[SqlFunction]:
    """Build the URL functions. Spark cannot render lambdas as SQL, so those are written by hand."""
    string_columns = (
        "href base_url url_rule category_url site_root kept segment clean_path".split()
    )
    scope_df = spark.createDataFrame(
        [], ", ".join(f"{name} STRING" for name in string_columns)
    )
    scope_df = scope_df.withColumn("base", links.parse_base_url(col("base_url")))
    href = null_to_empty(col("href"))
    base = col("base")

    def to_sql(expression: Column) -> str:
        return _column_to_sql(scope_df.select(expression.alias("value")))

    def build_resolve_sql(base_url_col: Column, result_col: Column) -> str:
        base_sql = f"CAST({to_sql(links.parse_base_url(base_url_col))} AS {dict(scope_df.dtypes)['base']})"
        segments_sql = to_sql(links.path_segments(links.absolute_path(href, base)))
        merge_sql = f"(kept, segment) -> {to_sql(links.after_segment(col('kept'), col('segment')))}"
        aggregate_sql = f"aggregate(nvl({segments_sql}, array()), '', {merge_sql}, clean_path -> {to_sql(result_col)})"
        return f"transform(array({base_sql}), base -> {aggregate_sql})[0]"

    resolved_url = links.build_absolute_url(href, base, col("clean_path"))
    return [
        SqlFunction(
            "resolve_link",
            "href STRING, base_url STRING",
            build_resolve_sql(col("base_url"), resolved_url),
            "The link made absolute by RFC 3986; null if it needs a base and has none.",
        ),
        SqlFunction(
            "card_url",
            "href STRING, url_rule STRING, category_url STRING, site_root STRING",
            build_resolve_sql(base_url(), card_url(resolved_url)),
            "The product URL that the rule of the shop makes of a link, or empty.",
        ),
    ]


def build_sql_functions(
    spark: SparkSession, brands: BrandDictionary
) -> list[SqlFunction]:
    """Build the SQL functions for all parsing rules, using the given brand dictionary."""
    return [
        *_name_functions(brands),
        *_price_functions(),
        *_link_functions(spark),
        SqlFunction(
            "trim_text",
            "text STRING",
            trimmed(col("text")),
            "Without outer white space.",
        ),
        SqlFunction(
            "unit_in_label",
            "label STRING",
            names.unit_in_label(col("label")),
            "What follows the first colon of a unit label, or all of it.",
        ),
        SqlFunction(
            "card_unit",
            "name_unit STRING, unit_label STRING, price BIGINT, "
            "unit_from_label BOOLEAN, unit_by_price BOOLEAN",
            card_unit(),
            "The selling unit from label, name or price, as far as the shop uses them.",
        ),
        SqlFunction(
            "card_note",
            "note_text STRING, note_rule STRING",
            card_note(),
            "What the rule of the shop keeps of a note.",
        ),
        SqlFunction(
            "product_key",
            "brand STRING, capacity STRING, packing STRING",
            names.product_key(*map(col, ("brand", "capacity", "packing"))),
            "The key that is equal across shops.",
        ),
        SqlFunction(
            "product_code",
            "prefix STRING, product_key STRING, normalized_name STRING",
            names.product_code(*map(col, ("prefix", "product_key", "normalized_name"))),
            "The code of a listing within the shop of this prefix.",
        ),
    ]


def register_functions(brand_rules_df: DataFrame, database: str | None = None) -> None:
    """Create or replace all SQL functions in the session of ``brand_rules_df``.

    Functions created in a ``database`` persist in its catalog and work without this library.
    The brand rules are inlined into ``parse_brand``, so register again whenever they change.
    """
    spark = brand_rules_df.sparkSession
    for function in build_sql_functions(spark, BrandDictionary(brand_rules_df)):
        function.create(spark, database)


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a query after registering the SQL functions and a temp view for each input table."""
    register_functions(read_table(spark, data_dir, "brand_rules"))
    for name in TABLE_SCHEMAS:
        if exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(query)

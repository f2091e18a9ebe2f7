"""Listing identity across renames (which change the code) and moves (which change the URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, md5, struct, to_json, when

from shelfline.functions.links import is_page_link
from shelfline.operators.aggregates import summarize
from shelfline.operators.components import connected_components
from shelfline.operators.reductions import read_closing_prices_with_urls
from shelfline.operators.skew import salted_join
from shelfline.session import checkpoint

_DATE_RANGE_AGGREGATES = {
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
}


def trace_lineages(closing_prices: DataFrame) -> DataFrame:
    """Assign each code to a lineage: the connected component of codes that share product pages.

    Pages are also graph nodes, so a page with many codes needs only one edge per code.
    The lineage ID is the component's earliest code.
    """
    page_id = when(is_page_link(col("href")), md5(to_json(struct("shop", "url"))))
    edges = checkpoint(
        summarize(
            closing_prices.withColumn("page", page_id),
            ["code", "page"],
            first_seen="min(crawl_date)",
            last_seen="max(crawl_date)",
        )
    )
    components = connected_components(edges.select("code", "page")).withColumnRenamed(
        "node", "code"
    )
    codes = checkpoint(
        summarize(edges, ["code"], **_DATE_RANGE_AGGREGATES)
        .join(components, "code", "left")
        .withColumn("root", coalesce("root", "code"))
    )
    lineages = summarize(
        codes,
        ["root"],
        lineage_id="min(struct(first_seen, code)).code",
        code_count="count(*)",
        **_DATE_RANGE_AGGREGATES,
    )
    return salted_join(
        codes.select("code", "root"), lineages, ["root"], spread_by="code"
    ).drop("root")


def listing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a stable ID that persists across renames and URL changes."""
    return trace_lineages(read_closing_prices_with_urls(spark, data_dir, "shop"))

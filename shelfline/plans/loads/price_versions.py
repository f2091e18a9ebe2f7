"""The price history of each listing, stored as validity intervals (SCD Type 2).

A code has at most one closing price and one version per day, so all the data a batch needs for it
fits in one row. The batch is joined to both bucketed tables, and each code's versions are then
recomputed within that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import CatalogRules
from shelfline.operators.reductions import OBSERVATION_ORDER, closing_prices
from shelfline.plans.loads.load import DEFAULT_BATCHES, IdempotentBatchLoad
from shelfline.session import default_output_dir, materialize

_CLOSING_COLUMNS = (*OBSERVATION_ORDER, "price", "price_after_promotion")
_PRICE_SCHEMA = "price BIGINT, price_after_promotion BIGINT"

# The version that started before ``since`` becomes one observation weighted by its days seen before
# that date, so older closing prices never need to be read.
_OBSERVATIONS_EXPR = """
    concat(
        transform(filter(reopened, old -> old.valid_from < since), old -> named_struct(
            'day', old.valid_from,
            'prices', array(old.price, old.price_after_promotion),
            'days', old.days_seen
                - size(filter(known, day -> nvl(day.crawl_date < old.valid_to, true)))
        )),
        transform(closes, day -> named_struct(
            'day', day.crawl_date, 'prices', array(day.price, day.price_after_promotion), 'days', 1L
        ))
    ) AS seen
"""
_VERSION_STARTS_EXPR = """
    filter(sequence(0, size(seen) - 1), n -> NOT seen[n].prices <=> get(seen, n - 1).prices)
    AS starts
"""
_VERSIONS_EXPR = """
    transform(starts, (place, n) -> named_struct(
        'valid_from', seen[place].day,
        'valid_to', get(seen, get(starts, n + 1)).day,
        'price', seen[place].prices[0],
        'price_after_promotion', seen[place].prices[1],
        'days_seen', seen[place].days + nvl(get(starts, n + 1), size(seen)) - place - 1
    )) AS versions
"""


def with_closing_prices(codes: DataFrame) -> DataFrame:
    """Add ``closes``: the latest ``known`` or ``arriving`` price per day from ``since`` onward."""
    recent_expr = "filter(known, day -> day.crawl_date >= since) AS known"
    latest_per_day_expr = "filter(days, (day, n) -> NOT day.crawl_date <=> get(days, n + 1).crawl_date) AS closes"
    return (
        codes.selectExpr("* EXCEPT (known)", recent_expr)
        .selectExpr(
            "* EXCEPT (arriving)", "sort_array(concat(known, arriving)) AS days"
        )
        .selectExpr("* EXCEPT (days)", latest_per_day_expr)
    )


def get_changed_versions(codes: DataFrame) -> DataFrame:
    """Return versions inserted or updated by ``closes``, plus obsolete ``stored`` versions.

    Obsolete versions are flagged as ``removed``.
    """
    reopened_expr = (
        "filter(stored, old -> nvl(old.valid_to >= since, true)) AS reopened"
    )
    is_retained = "array_contains(versions.valid_from, old.valid_from)"
    removed_expr = f"filter(reopened, old -> NOT {is_retained}) AS gone"
    changes_expr = (
        "posexplode(concat(gone, array_except(versions, reopened))) AS (place, change)"
    )
    for expr in (
        reopened_expr,
        _OBSERVATIONS_EXPR,
        _VERSION_STARTS_EXPR,
        _VERSIONS_EXPR,
        removed_expr,
    ):
        codes = codes.selectExpr("*", expr)
    return codes.selectExpr("code", "size(gone) AS removals", changes_expr).selectExpr(
        "code", "change.*", "place < removals AS removed"
    )


class PriceVersions(IdempotentBatchLoad):
    """Maintains the ``price_versions`` and ``closing_prices`` tables, both bucketed by code."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogRules,
        buckets: int | None = None,
    ):
        super().__init__(spark, output_dir, buckets)
        self._rules = rules
        self._versions = self.state.table(
            "price_versions",
            f"code STRING, valid_from DATE, valid_to DATE, {_PRICE_SCHEMA}, days_seen BIGINT",
            ["code", "valid_from"],
            bucket_by=["code"],
        )
        self._closes = self.state.table(
            "closing_prices",
            f"code STRING, crawl_date DATE, fetched_at TIMESTAMP, card_id BIGINT, {_PRICE_SCHEMA}",
            ["code", "crawl_date"],
            bucket_by=["code"],
        )

    def update(self, cards: DataFrame) -> None:
        codes = materialize(
            summarize(
                closing_prices(cards, self._rules, _CLOSING_COLUMNS),
                ["code"],
                since="min(crawl_date)",
                arriving=f"collect_list(struct(crawl_date, {', '.join(_CLOSING_COLUMNS)}))",
            )
        )
        is_recent = col("crawl_date") >= lit(codes.selectExpr("min(since)").first()[0])
        codes = with_closing_prices(self._closes.look_up(codes, "known", is_recent))
        self._closes.upsert(
            codes.selectExpr("code", "inline(array_except(closes, known))")
        )
        self._versions.upsert(
            get_changed_versions(self._versions.look_up(codes, "stored"))
        )

    def read(self) -> DataFrame:
        return self._versions.read()


def price_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Merge newly landed cards into the validity intervals of each listing's prices.

    ``valid_to`` is exclusive, and null for the current version. Late cards may split or merge
    earlier versions. Rerunning with the same ``output_dir`` resumes after the last committed
    batch.
    """
    output_dir = output_dir or default_output_dir(spark, "price_history_merge")
    rules = CatalogRules.read(spark, data_dir)
    return PriceVersions(spark, output_dir, rules, buckets).catch_up(data_dir, batches)

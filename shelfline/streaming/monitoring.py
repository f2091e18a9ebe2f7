"""Streaming crawler monitoring: hourly counts and shops that miss their delivery deadline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.functions.dates import (
    HOUR_START,
    MAX_DELAY_HOURS,
    landed_within,
    time_bucket,
)
from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import with_prices
from shelfline.operators.requests import shop_keys, source_requests
from shelfline.sources.tables import read_table
from shelfline.streaming.job import StreamJob

DEADLINE_SECONDS = 3600


class HourlyCounts(StreamJob):
    """Maintain ``hourly_counts``: cards, failures and missing prices per shop and UTC hour."""

    def prepare(self) -> None:
        self._counts = self.state.table(
            "hourly_counts",
            "shop STRING, hour_start TIMESTAMP, cards BIGINT, failed BIGINT, no_price BIGINT",
            ["shop", "hour_start"],
        )

    def transform(self, cards: DataFrame) -> DataFrame:
        on_time_cards = with_prices(
            cards.where(landed_within(MAX_DELAY_HOURS))
        ).selectExpr(
            "card_id",
            "shop",
            HOUR_START,
            "error IS NOT NULL AS failed",
            "error IS NULL AND price_after_promotion = 0 AS no_price",
        )
        return summarize(
            on_time_cards.dropDuplicates(["card_id"]),
            ["shop", "hour_start"],
            cards="count(*)",
            failed="count_if(failed)",
            no_price="count_if(no_price)",
        )

    def update(self, batch_df: DataFrame) -> None:
        self._counts.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._counts.read()


class MissingShops(StreamJob):
    """Maintain ``awaited_shops``: the requested shops with no on-time delivery.

    Any of the three streams may run ahead of the others, so an on-time delivery that is processed
    late retracts the miss. A deadline always falls in the time bucket after the one in which the
    run starts, so the state only needs each bucket's last arrival and the next bucket's first.
    """

    tables = ("crawl_runs", "raw_cards", "landed_pages")

    def prepare(self) -> None:
        self._awaited = self.state.table(
            "awaited_shops",
            "run_id BIGINT, shop STRING, category_id BIGINT, deadline TIMESTAMP",
            ["run_id", "shop"],
        )

    def transform(
        self, runs: DataFrame, cards: DataFrame, pages: DataFrame
    ) -> DataFrame:
        requests = source_requests(
            runs, shop_keys(read_table(self.spark, self.data_dir, "shops"))
        )
        expected = requests.where("known").selectExpr(
            "*", f"{time_bucket('started_at', DEADLINE_SECONDS)} AS period"
        )
        arrival_bucket = time_bucket("landed_at", DEADLINE_SECONDS)
        stack_expr = f"stack(2, {arrival_bucket}, landed_at, NULL, {arrival_bucket} - 1, NULL, landed_at)"
        delivery_exprs = [
            "run_id",
            "shop",
            f"{stack_expr} AS (period, within, following)",
        ]
        deliveries = cards.selectExpr(*delivery_exprs).union(
            pages.selectExpr(*delivery_exprs)
        )
        deadline_expr = (
            f"timestamp_micros(unix_micros(started_at) + {DEADLINE_SECONDS * 10**6})"
        )
        return summarize(
            expected.unionByName(deliveries, allowMissingColumns=True),
            ["run_id", "shop", "period"],
            category_id="max(category_id)",
            deadline=f"max({deadline_expr})",
            on_time=f"max(within) >= max(started_at) OR min(following) <= max({deadline_expr})",
        )

    def update(self, batch_df: DataFrame) -> None:
        expected = batch_df.where("deadline IS NOT NULL")
        self._awaited.upsert(expected.selectExpr("*", "on_time <=> true AS removed"))

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return the shops that were overdue at ``as_of``, or all pending shops by default."""
        pending = self._awaited.read()
        return pending.where(col("deadline") < lit(as_of)) if as_of else pending


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Monitor crawl health by counting cards, failures and missing prices per shop and hour."""
    return HourlyCounts(spark, data_dir, output_dir, buckets).replay()


def stream_missing_shops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Report the requested shops that deliver nothing within an hour of their run's start."""
    return MissingShops(spark, data_dir, output_dir, buckets).replay()

"""Streaming price tables: the cheapest offer per product and price drop alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelfline.functions.dates import (
    MAX_DELAY_HOURS,
    landed_within,
    time_bucket,
    utc_date,
)
from shelfline.functions.prices import AMOUNT_TYPE
from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import (
    IS_COMPARABLE,
    HAS_NAME,
    HAS_PRICE,
    CatalogRules,
    with_prices,
)
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.reductions import OBSERVATION_ORDER, get_priced_cards
from shelfline.operators.requests import shop_keys
from shelfline.operators.sequences import with_preceding
from shelfline.session import collect_bounded, materialize
from shelfline.sinks.tables import MAX_PARTITIONS_PER_BATCH, AppendOnlyTable
from shelfline.streaming.job import StreamJob

ALERT_DROP_PERCENT = 10

# Skew threshold: a code with more observations than this in a batch is split across tasks.
OBSERVATIONS_PER_WINDOW = 200_000

# In a streaming query this is the batch timestamp, which is stable across retries.
_BATCH_TIME_EXPR = "unix_micros(current_timestamp())"


class CheapestOffers(StreamJob):
    """Maintain ``board``: the shops' current ``offers`` and the cheapest one per product key.

    The state store holds the current offer per product key and registered shop. Each card is fanned
    out to all shops, so a batch emits every offer for its keys and ``board`` can be upserted
    without being read. Keys whose offers are unchanged are skipped.
    """

    def prepare(self) -> None:
        self._rules = CatalogRules.read(self.spark, self.data_dir)
        self._board = self.state.table(
            "board",
            "product_key STRING, shop STRING, best_price BIGINT, crawl_date DATE, "
            "shop_count BIGINT, "
            "offers ARRAY<STRUCT<best_price: BIGINT, shop: STRING, crawl_date: DATE>>",
            ["product_key"],
        )

    def transform(self, cards: DataFrame) -> DataFrame:
        comparable = filter_without_pushdown(
            self._rules.identify(get_priced_cards(cards)), IS_COMPARABLE
        )
        shops = lit(shop_keys(self._rules.shops)).cast("array<string>")
        offer_expr = (
            "struct(-unix_date(crawl_date) AS staleness, price_after_promotion AS best_price,"
            f" {_BATCH_TIME_EXPR} AS since, crawl_date)"
        )
        shop_offers = comparable.withColumn("touched", explode(shops)).selectExpr(
            "product_key",
            f"if(touched = shop, {offer_expr}, NULL) AS offer",
            "touched AS shop",
        )
        current_offers = summarize(
            shop_offers, ["product_key", "shop"], offer="min(offer)"
        )
        return current_offers.selectExpr(
            "*", f"offer.since = {_BATCH_TIME_EXPR} AS changed"
        )

    def update(self, batch_df: DataFrame) -> None:
        offers_by_product = summarize(
            batch_df.where("offer IS NOT NULL"),
            ["product_key"],
            changed="any(changed)",
            shop_count="count(*)",
            offers="sort_array(collect_list(struct(offer.best_price, shop, offer.crawl_date)))",
        )
        cheapest_exprs = [
            f"offers[0].{name} AS {name}"
            for name in ("shop", "best_price", "crawl_date")
        ]
        self._board.upsert(
            offers_by_product.where("changed").selectExpr("*", *cheapest_exprs)
        )

    def result(self) -> DataFrame:
        return self._board.read().drop("offers")


def find_price_drops(
    observations: DataFrame, partition_cols: Sequence[str] = ("code",)
) -> DataFrame:
    """Return observations priced at least ``ALERT_DROP_PERCENT`` percent below the previous one."""
    return (
        with_preceding(
            observations,
            partition_cols,
            OBSERVATION_ORDER,
            "new_price",
            1,
            OBSERVATIONS_PER_WINDOW,
        )
        .selectExpr("* EXCEPT (preceding)", "get(preceding, 0) AS old_price")
        .where(
            f"new_price::{AMOUNT_TYPE} * 100"
            f" <= old_price::{AMOUNT_TYPE} * {100 - ALERT_DROP_PERCENT}"
        )
    )


def compute_alert_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the alerts that incoming observations insert, update or mark as ``removed``.

    ``stored`` only needs the observations adjacent to the incoming ones. Any drop found across a
    gap in it is the same with and without the incoming rows, so it cancels out of the diff.
    """
    before_and_after = stored.selectExpr(
        "*", "explode(array(false, true)) AS now"
    ).unionByName(incoming.selectExpr("*", "true AS now"))
    compared = summarize(
        find_price_drops(before_and_after, ["code", "now"]),
        ["card_id", "code", "fetched_at", "new_price"],
        old_price="max(old_price) FILTER (WHERE now)",
        reported="max(old_price) FILTER (WHERE NOT now)",
    )
    return compared.where("NOT old_price <=> reported").selectExpr(
        "*", "old_price IS NULL AS removed"
    )


class PriceDrops(StreamJob):
    """Maintain ``alerts``: the cards priced at least 10% below the previous observation.

    An out-of-order card can raise or retract both its own alert and that of the next observation.
    Observations can be heavily skewed towards one code, so they are appended to the ``sightings``
    table. The state store deduplicates cards and tracks the hours in which each code was observed.
    For each of its codes, a batch reads back only the affected hours and the adjacent tracked ones.
    """

    def prepare(self) -> None:
        self._rules = CatalogRules.read(self.spark, self.data_dir)
        card_schema = "card_id BIGINT, code STRING, fetched_at TIMESTAMP"
        self._sightings = AppendOnlyTable(
            self.spark,
            f"{self.output_dir}/sightings",
            f"{card_schema}, new_price BIGINT, hour BIGINT, day DATE",
            ["day"],
        )
        self._alerts = self.state.table(
            "alerts", f"{card_schema}, old_price BIGINT, new_price BIGINT", ["card_id"]
        )

    def transform(self, cards: DataFrame) -> DataFrame:
        on_time_cards = cards.where(
            f"error IS NULL AND {landed_within(MAX_DELAY_HOURS)}"
        )
        named_cards = filter_without_pushdown(
            self._rules.identify(with_prices(on_time_cards)), HAS_NAME
        )
        # Cards are parsed only once if both branches reuse one exchange, which requires identical
        # child plans. So both filter on price after the shuffle, and the union's columns are
        # aliased to keep them distinct from the source's.
        parsed = named_cards.selectExpr(
            "code", "card_id AS id", "fetched_at AS seen_at", "price_after_promotion"
        )
        observations = filter_without_pushdown(
            parsed.repartition("id"), HAS_PRICE
        ).selectExpr(
            "code",
            "seen_at AS fetched_at",
            "id AS card_id",
            "price_after_promotion AS new_price",
            f"{time_bucket('fetched_at', 3600)} AS hour",
            f"{utc_date('fetched_at')} AS day",
        )
        hours_by_code = summarize(
            observations, ["code"], hours="sort_array(collect_set(hour))"
        )
        return observations.dropDuplicates(["card_id"]).unionByName(
            hours_by_code, allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        incoming = batch_df.where("card_id IS NOT NULL").drop("hours")
        self.append(self._sightings, incoming)
        self._alerts.upsert(
            compute_alert_changes(self._stored_around(batch_df), incoming)
        )

    def _stored_around(self, batch_df: DataFrame) -> DataFrame:
        stored_days = self._sightings.days()
        if not stored_days:
            return batch_df.drop("hours").limit(0)
        # Of a code's hours after the last stored day, only the first can have a stored neighbor.
        in_stored_range = f"hour < (unix_date(DATE '{max(stored_days)}') + 1L) * 24"
        relevant_rows = batch_df.where(f"{in_stored_range} OR hours IS NOT NULL")
        hours_by_code = summarize(
            relevant_rows, ["code"], touched="collect_set(hour)", hours="max(hours)"
        )
        affected_expr = (
            f"touched || slice(filter(hours, hour -> NOT {in_stored_range}), 1, 1)"
        )
        adjacent_expr = (
            "slice(hours, greatest(int(array_position(hours, hour)) - 1, 1), 3)"
        )
        hours_expr = f"array_distinct(flatten(transform({affected_expr}, hour -> {adjacent_expr})))"
        lookup_keys = materialize(
            hours_by_code.selectExpr("code", f"explode({hours_expr}) AS hour").where(
                in_stored_range
            )
        )
        hour_dates = lookup_keys.selectExpr(
            "hour", utc_date("timestamp_seconds(hour * 3600)")
        ).distinct()
        day_by_hour = dict(
            collect_bounded(hour_dates, MAX_PARTITIONS_PER_BATCH, "hours in a batch")
        )
        stored = self._sightings.read(
            self.state.batches, set(day_by_hour.values()).__contains__
        )
        candidates = stored.where(
            f"hour IN ({', '.join(map(str, day_by_hour)) or 'NULL'})"
        )
        return materialize(candidates.join(lookup_keys, ["code", "hour"], "semi"))

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_cheapest_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a table of the cheapest current offer for each product key."""
    return CheapestOffers(spark, data_dir, output_dir, buckets).replay()


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Raise an alert whenever a listing's price falls by ten percent or more."""
    return PriceDrops(spark, data_dir, output_dir, buckets).replay()

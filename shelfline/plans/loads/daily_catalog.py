"""The daily catalog table, where a category's latest crawl of each day replaces earlier ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import get_latest_per_key
from shelfline.operators.catalog import CatalogRules
from shelfline.operators.validation import with_reject_reason
from shelfline.plans.loads.load import DEFAULT_BATCHES, IdempotentBatchLoad, LoadedCards
from shelfline.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from shelfline.session import checkpoint, default_output_dir, materialize
from shelfline.sinks.tables import DatePartitionedTable, zstd_compression, replace_table
from shelfline.sources.tables import read_table
from shelfline.storage import exists, write_json

_COLUMNS = ("card_id", "run_id", "category_id", *CATALOG_COLUMNS)
_SCHEMA = (
    f"card_id BIGINT, run_id BIGINT, category_id BIGINT, {CATALOG_SCHEMA}, "
    "shop STRING, started_at TIMESTAMP"
)
_CATEGORY_DAY_KEY = ("category_id", "shop", "source", "crawl_date")
_DELIVERY_KEY = ["crawl_date", "shop", "run_id"]


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each shop, category and day."""
    order_columns = ["started_at", "run_id"]
    return get_latest_per_key(
        runs.distinct(), _CATEGORY_DAY_KEY, order_columns, order_columns
    )


def _get_delivery_cards(
    deliveries: DataFrame, cards: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the given deliveries' cards, with their run's ``category_id`` and ``started_at``.

    Both inputs are unioned and range-partitioned by day, shop and run. Unlike a join, this leaves
    each task with only a few table partitions, so the cards can be written without another shuffle.
    """
    runs = deliveries.selectExpr(
        *_DELIVERY_KEY, "struct(category_id, started_at) AS run"
    )
    combined = cards.unionByName(runs, allowMissingColumns=True).repartitionByRange(
        num_partitions, *_DELIVERY_KEY
    )
    runs_expr = (
        f"collect_list(run) OVER (PARTITION BY {', '.join(_DELIVERY_KEY)}) AS runs"
    )
    matched = combined.selectExpr("*", runs_expr).where("run IS NULL")
    return matched.selectExpr(*cards.columns, "inline(runs)")


class DailyCatalog(IdempotentBatchLoad):
    """Fault-tolerant load of the ``catalog`` table, partitioned by day and shop.

    Overwriting partitions is not atomic, so each batch first writes the new partition contents to
    ``staged``, then copies them into the table, and finally is recorded in ``finished_batches``.
    A load that was interrupted in between retries the copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogRules,
        runs: DataFrame,
        buckets: int | None = None,
    ):
        super().__init__(spark, output_dir, buckets)
        self._rules = rules
        self._runs = runs.select("run_id", "category_id", "started_at")
        path = f"{output_dir}/catalog"
        self._table = DatePartitionedTable(
            spark, path, _SCHEMA, ["source"], rebalance=False
        )
        self._staged = f"{output_dir}/staged"
        self._loaded = LoadedCards(self.state)

    def catch_up(self, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
        self._publish()
        return super().catch_up(data_dir, batches)

    def load(self, cards: DataFrame) -> None:
        with zstd_compression(self.state.spark):
            self._publish()
            super().load(cards)
            self._publish()

    def update(self, cards: DataFrame) -> None:
        cards = materialize(self._loaded.take_new(cards))
        # Overwrite any rejects left by an uncommitted attempt at the same batch.
        rejects_path = (
            f"{self.state.folder}/rejected_cards/batch={self.state.batches + 1}"
        )
        self.state.stage(partial(replace_table, self._bad_cards(cards), rejects_path))
        merged = self._merged_partitions(cards.where("error IS NULL"))
        self.state.stage(partial(replace_table, merged, self._staged))

    def _bad_cards(self, cards: DataFrame) -> DataFrame:
        reason_expr = (
            "coalesce(reason, if(started_at IS NULL, 'unknown_run', NULL)) AS reason"
        )
        validated = with_reject_reason(cards, self._rules.shops).join(
            self._runs, "run_id", "left"
        )
        return validated.selectExpr(*cards.columns, reason_expr).where(
            "reason IS NOT NULL"
        )

    def _merged_partitions(self, valid_cards: DataFrame) -> DataFrame:
        """Return the new contents of the partitions affected by the cards.

        Runs are compared per delivery, not per card, so cards of superseded runs are never parsed.
        """
        shop_labels = self._rules.shops.selectExpr("shop", "shop_label AS source")
        deliveries = valid_cards.select(_DELIVERY_KEY).distinct()
        incoming = checkpoint(
            deliveries.join(shop_labels, "shop").join(self._runs, "run_id")
        )
        stored = self._table.read_partitions_of(incoming, "source")
        latest_runs = materialize(
            _get_latest_runs(incoming.union(stored.select(incoming.columns)))
        )
        retained = stored.join(latest_runs, _DELIVERY_KEY, "semi")
        new_cards = _get_delivery_cards(latest_runs, valid_cards, self.state.buckets)
        return retained.union(
            self._rules.describe(new_cards).selectExpr(*retained.columns)
        )

    def _publish(self) -> None:
        """Copy the last committed batch into the table, unless it is already published."""
        spark = self.state.spark
        batch_id = self.state.batches
        marker_path = f"{self.state.folder}/finished_batches/{batch_id}.json"
        if batch_id and not exists(spark, marker_path):
            self._table.replace_partitions(
                spark.read.schema(_SCHEMA).parquet(self._staged)
            )
            write_json(spark, marker_path, {"batch": batch_id})

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(*_COLUMNS)


def resumable_catalog_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Load newly landed cards into the daily catalog, where a same-day rerun replaces a crawl.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    output_dir = output_dir or default_output_dir(spark, "resumable_catalog_load")
    runs = read_table(spark, data_dir, "crawl_runs")
    catalog = DailyCatalog(
        spark, output_dir, CatalogRules.read(spark, data_dir), runs, buckets
    )
    return catalog.catch_up(data_dir, batches)

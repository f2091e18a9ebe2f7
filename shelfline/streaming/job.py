"""Base class for streaming jobs: file sources, checkpointing and replay of stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.arrivals import (
    IncrementalSource,
    ArrivalBatch,
    split_by_arrival_time,
)
from shelfline.schemas import TABLE_SCHEMAS
from shelfline.session import default_output_dir, setting, run_concurrently
from shelfline.sinks.state import JobState
from shelfline.sinks.tables import AppendOnlyTable, zstd_compression

REPLAY_BATCHES = 3

# Use RocksDB to keep state on executor disks rather than on the JVM heap.
_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that reads ``LANDING_DIR/TABLE`` and writes tables under ``output_dir``.

    State is kept in Spark's state store, which emits only the keys updated by each micro-batch.
    Rows may arrive out of order or be redelivered at any time, so there is no watermark and late
    rows are never dropped. Writes are idempotent: a batch retried after a restart is stored once.
    """

    tables: tuple[str, ...] = ("raw_cards",)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or default_output_dir(spark, type(self).__name__)
        self.state = JobState(spark, self.output_dir, buckets)
        self.prepare()

    @abstractmethod
    def prepare(self) -> None:
        """Read the job's configuration and declare its tables."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stateful output stream from one input stream per entry in ``tables``."""

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the job's tables. ``batch_df`` must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def append(self, table: AppendOnlyTable, df: DataFrame) -> None:
        """Stage an append to ``table`` as part of the current batch."""
        self.state.stage(partial(table.append, df, self.state.batches))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables idempotently (the ``foreachBatch`` handler)."""
        if batch_id == self.state.batches:
            with self.state.batch():
                self.update(batch_df)
        elif batch_id == self.state.batches - 1:
            # Already committed to the tables, but the state store only advances if it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"the progress in {self.output_dir} is not that of its tables"
            )

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        **source_options: str,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        With a ``trigger_interval`` such as '1 minute', the query keeps running. Otherwise it
        processes all available files and stops.
        """
        streams = [
            self.spark.readStream.schema(TABLE_SCHEMAS[table])
            .options(recursiveFileLookup=True, maxFileAge="36500d", **source_options)
            .parquet(f"{landing_dir}/{table}")
            for table in self.tables
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # Long-running queries checkpoint only a changelog per batch. An availableNow query saves
        # snapshots instead, or the next start would have to replay every key in the changelog.
        store_config = _STATE_STORE_CONFIG | {
            "rocksdb.changelogCheckpointing.enabled": str(
                bool(trigger_interval)
            ).lower()
        }
        defaults = {
            f"streaming.stateStore.{name}": value
            for name, value in store_config.items()
        }
        defaults["shuffle.partitions"] = str(self.state.buckets)
        with zstd_compression(self.spark), ExitStack() as stack:
            for name, value in defaults.items():
                stack.enter_context(setting(self.spark, f"spark.sql.{name}", value))
            return writer.start()

    def replay(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from the unprocessed files in the data directory, in arrival order.

        Rows are copied unchanged, batch by batch, to ``landing`` in the output directory, where a
        live feed can take over afterwards. Returns :meth:`result`.
        """
        landing_dir = f"{self.output_dir}/landing"
        sources = {
            table: IncrementalSource(self.spark, self.data_dir, table, self.output_dir)
            for table in self.tables
        }

        def write_to_landing(batch: ArrivalBatch, table: str) -> None:
            source_df = sources[table].rows
            batch_df = batch.rows_of(_with_arrival_time(source_df)).selectExpr(
                *source_df.columns
            )
            batch_df.write.mode("append").parquet(f"{landing_dir}/{table}")

        arrival_times = [
            _with_arrival_time(source.rows).select("landed_at")
            for source in sources.values()
        ]
        for batch in split_by_arrival_time(
            reduce(DataFrame.union, arrival_times), batches
        ):
            with zstd_compression(self.spark):
                run_concurrently(
                    self.spark,
                    *(partial(write_to_landing, batch, table) for table in sources),
                )
            self.start(landing_dir).awaitTermination()
        run_concurrently(
            self.spark, *(source.mark_taken for source in sources.values())
        )
        return self.result()


def _with_arrival_time(df: DataFrame) -> DataFrame:
    """Add ``landed_at`` if it is missing, using a crawl run's start time as its arrival time."""
    if "landed_at" in df.columns:
        return df
    return df.withColumn("landed_at", col("started_at"))

"""Parquet tables with idempotent writes, so retrying after a failure never duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from shelfline.session import collect_bounded, setting
from shelfline.storage import list_directory

MAX_PARTITIONS_PER_BATCH = 1_000_000


def read_folders(
    spark: SparkSession, base_path: str, schema: str, folders: Iterable[str]
) -> DataFrame:
    """Read the given top-level partition directories without listing the rest of the table."""
    paths = [f"{base_path}/{folder}" for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


def small_file_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Keep small partitioned writes parallel, since opening files dominates their cost."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def zstd_compression(spark: SparkSession) -> AbstractContextManager:
    """Write Parquet with Zstandard, which compresses names and URLs far better than the default."""
    return setting(spark, "spark.sql.parquet.compression.codec", "zstd")


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    rebalance: bool = True,
) -> None:
    """Overwrite all partitions ('static' mode) or only those present in ``rows`` ('dynamic' mode).

    Rebalancing reduces the number of files per partition and splits large partitions across tasks.
    It requires a full shuffle, so disable it if each task already writes to only a few partitions.
    """
    if rebalance:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.partitionBy(*partition_by)
    with small_file_write_settings(rows.sparkSession):
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return a DataFrame that reads it back."""
    if partition_by:
        write_partitioned(rows, path, partition_by, "static", rebalance)
    else:
        rows.write.mode("overwrite").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``crawl_date`` and then by ``inner_partitions``.

    See :func:`write_partitioned` for ``rebalance``.
    """

    spark: SparkSession
    path: str
    schema: str
    inner_partitions: Sequence[str] = ()
    rebalance: bool = True

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        partition_columns = ["crawl_date", *self.inner_partitions]
        output_df = rows.selectExpr(*self._columns)
        write_partitioned(
            output_df, self.path, partition_columns, "dynamic", self.rebalance
        )

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._read(self._date_folders())

    def read_partitions_of(self, rows: DataFrame, *inner_columns: str) -> DataFrame:
        """Read the stored rows whose date and ``inner_columns`` values appear in ``rows``.

        Only the matching date directories are listed, so the cost does not grow with the table.
        """
        folders = self._date_folders()
        if not folders:
            return self._read([])
        partitions_df = rows.select("crawl_date", *inner_columns).distinct()
        partitions = collect_bounded(
            partitions_df, MAX_PARTITIONS_PER_BATCH, "partitions in a batch"
        )
        affected_folders = {
            f"crawl_date={partition.crawl_date}" for partition in partitions
        }
        existing_df = self._read(sorted(affected_folders.intersection(folders)))
        if not inner_columns or not partitions:
            return existing_df
        return existing_df.join(broadcast(partitions_df), partitions_df.columns, "semi")

    def _read(self, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, self.path, self.schema, folders).selectExpr(
            *self._columns
        )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _date_folders(self) -> list[str]:
        names = list_directory(self.spark, self.path)
        return [name for name in names if name.startswith("crawl_date=")]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by ``partitions`` (a date first) and then by ``batch``."""

    spark: SparkSession
    path: str
    schema: str
    partitions: Sequence[str]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting rows written by an earlier attempt at the same batch."""
        batch_df = rows.selectExpr(*self._columns, f"{batch_id} AS batch")
        write_partitioned(batch_df, self.path, [*self.partitions, "batch"], "dynamic")

    def days(self) -> list[date]:
        """List the partition dates, including those written only by an uncommitted batch."""
        prefix = f"{self.partitions[0]}="
        folders = [
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith(prefix)
        ]
        return [date.fromisoformat(name.removeprefix(prefix)) for name in folders]

    def read(
        self, num_batches: int | None = None, date_filter: Callable[[date], bool] = bool
    ) -> DataFrame:
        """Read the first ``num_batches`` batches, or all, pruning partitions by ``date_filter``."""
        folders = [
            f"{self.partitions[0]}={day}" for day in self.days() if date_filter(day)
        ]
        df = read_folders(self.spark, self.path, f"{self.schema}, batch INT", folders)
        filtered_df = df if num_batches is None else df.where(f"batch < {num_batches}")
        return filtered_df.selectExpr(*self._columns)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

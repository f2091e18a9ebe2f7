"""Incremental reads of the rows added to an input table since a job's last run.

New data is detected by tracking processed files. ``landed_at`` is only used to order the new rows:
files from parallel writers can become visible late, so a timestamp watermark alone cannot tell
which rows a job has processed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import summarize
from shelfline.schemas import TABLE_SCHEMAS
from shelfline.sources.tables import ensure_parallelism, table_path
from shelfline.storage import exists, is_directory

# Sentinel watermarks before and after any row's timestamp, in microseconds.
_NOTHING, _EVERYTHING = -(1 << 62), 1 << 62

_FILE_KEY = ["path", "length", "modified"]
_LEDGER_SCHEMA = "path STRING, length BIGINT, modified BIGINT, until BIGINT"


class IncrementalSource:
    """Expose a table's unprocessed rows as ``rows``; a modified file is treated as new.

    The job's ``taken_files`` table stores a ``landed_at`` watermark for each file. Only files that
    are not fully processed are collected to the driver, as Spark's reader needs their paths.
    Delivery is at-least-once: a job that stops before :meth:`mark_taken` receives the same rows
    again, so it must be idempotent.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str, output_dir: str):
        self._spark = spark
        self._ledger = f"{output_dir}/taken_files/{table}"
        self._path = table_path(data_dir, table)
        self._schema = TABLE_SCHEMAS[table]
        listing = spark.read.format("binaryFile").load(
            self._path, recursiveFileLookup=True
        )
        files = listing.selectExpr(
            "path",
            "length",
            "unix_millis(modificationTime) AS modified",
            f"{_NOTHING} AS until",
        )
        if has_ledger := exists(spark, self._ledger):
            all_files = files.union(
                spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)
            )
            files = summarize(
                all_files,
                _FILE_KEY,
                until="max(until)",
                listed=f"any(until = {_NOTHING})",
            )
            files = files.where(f"listed AND until < {_EVERYTHING}").drop("listed")
        self._files = files.toArrow()
        df = (
            self._rest()
            if has_ledger
            else spark.read.schema(self._schema).parquet(self._path)
        )
        self.stored_bytes = pc.sum(self._files["length"], min_count=0).as_py()
        self.rows = ensure_parallelism(df, self.stored_bytes)

    def mark_taken(self, until: int = _EVERYTHING) -> None:
        """Mark rows as processed: all by default, or those landed by ``until`` (microseconds)."""
        if len(self._files):
            files = self._spark.createDataFrame(self._files).coalesce(1)
            files.selectExpr(*_FILE_KEY, f"{until}L AS until").write.parquet(
                self._ledger, "append"
            )

    def _rest(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if is_directory(self._spark, self._path):
            reader = reader.option("basePath", self._path)
        dfs = [self._spark.createDataFrame([], self._schema).limit(0)]
        for group in (
            self._files.group_by("until").aggregate([("path", "list")]).to_pylist()
        ):
            df = reader.parquet(*group["path_list"])
            after_watermark = f"landed_at > timestamp_micros({group['until']})"
            dfs.append(df if group["until"] == _NOTHING else df.where(after_watermark))
        return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class ArrivalBatch:
    """A ``landed_at`` range in microseconds, from ``after`` (exclusive) to ``until`` (inclusive)."""

    after: int
    until: int

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows in this batch; the bounds are pushed down to the scan."""
        return df.where(
            f"landed_at > timestamp_micros({self.after})"
            f" AND landed_at <= timestamp_micros({self.until})"
        )


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[ArrivalBatch]:
    """Return up to ``num_batches`` batches of equal duration that together cover all rows."""
    if num_batches < 1:
        raise ValueError("the number of batches must be at least 1")
    min_ts, max_ts = df.selectExpr(
        "unix_micros(min(landed_at))", "unix_micros(max(landed_at))"
    ).first()
    if min_ts is None:
        return []
    bounds = sorted(
        {
            min_ts - 1 + (max_ts - min_ts + 1) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return list(map(ArrivalBatch, bounds, bounds[1:]))

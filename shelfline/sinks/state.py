"""Keyed state tables and commit metadata for incremental loads and streaming jobs.

Each table is a bucketed, sorted Spark table. A batch writes only its changed rows to the partition
``version=N``, and the latest version of each key wins. All rows for a key are in the same bucket,
so reads, joins and compaction never shuffle the table.

The commit record is written last and defines the active versions, which makes a batch atomic across
all of a job's tables. Partitions older than the record's ``since`` are never read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfline.operators.aggregates import get_latest_per_key, summarize
from shelfline.session import setting, temporary_tables, run_concurrently
from shelfline.sources.tables import estimate_num_partitions
from shelfline.storage import exists, qualify_path, read_json, write_json

COMPACT_EVERY = 50

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

WriteAction = Callable[[], object]


class JobState:
    """A job's state tables, stored under one directory and compacted per ``compact_every`` batches.

    The number of ``buckets`` is fixed by the first batch. It defaults to the session's shuffle
    partition count if set, otherwise to the default parallelism; :meth:`expect` may increase it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.folder = folder
        self.compact_every = compact_every
        self._buckets_chosen = bool(buckets)
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        buckets = int(
            buckets or shuffle_partitions or spark.sparkContext.defaultParallelism
        )
        initial_record = {"batches": 0, "version": 0, "since": 1, "buckets": buckets}
        commits = filter(
            None, (read_json(spark, self._record_path(slot)) for slot in (0, 1))
        )
        self._record = max(
            commits, key=lambda record: record["version"], default=initial_record
        )
        self._tables: list[KeyedTable] = []
        self._writes: list[WriteAction] = []

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self._record["batches"]

    @property
    def buckets(self) -> int:
        """The number of buckets per table."""
        return self._record["buckets"]

    @property
    def versions(self) -> range:
        """The range of active versions. Its ``stop`` is the next version to write."""
        return range(self._record["since"], self._record["version"] + 1)

    def expect(self, input_bytes: int) -> None:
        """Raise the default bucket count to fit the input size if nothing is committed yet."""
        required_buckets = estimate_num_partitions(input_bytes)
        if (
            required_buckets > self.buckets
            and not self._buckets_chosen
            and not self.versions
        ):
            self._record["buckets"] = required_buckets
            for table in self._tables:
                table.forget_definition()

    def table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Register a table unique on ``keys``, bucketed by a subset of them (by default, all)."""
        self._tables.append(
            KeyedTable(self, name, schema, list(keys), list(bucket_by or keys))
        )
        return self._tables[-1]

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Commit all staged changes atomically on exit; until then, reads see the previous state.

        Shuffles in the batch start with at least as many partitions as the tables have buckets.
        """
        self._writes = []
        num_partitions = max(
            self.buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        with setting(
            self.spark, _INITIAL_PARTITIONS_SETTING, str(num_partitions)
        ), temporary_tables(self.spark):
            yield
            self._commit(self._writes, batches=self.batches + 1)
        if len(self.versions) > self.compact_every:
            self.compact()

    def stage(self, write: WriteAction) -> None:
        """Queue a write to run concurrently with the other staged writes when the batch commits."""
        self._writes.append(write)

    def compact(self) -> None:
        """Rewrite each table's current rows as one version that supersedes all earlier ones."""
        self._commit(
            [table.write_all for table in self._tables], since=self.versions.stop
        )

    def _commit(self, writes: Sequence[WriteAction], **record_updates: int) -> None:
        for table in self._tables:
            table.start_version()
        run_concurrently(self.spark, *writes)
        record = self._record | record_updates | {"version": self.versions.stop}
        write_json(self.spark, self._record_path(record["version"]), record)
        self._record = record

    def _record_path(self, version: int) -> str:
        """Alternate between two commit files so an interrupted write leaves the other intact."""
        return f"{self.folder}/_commit_{version % 2}.json"


class KeyedTable:
    """A versioned table managed by a :class:`JobState`. Key columns are never null."""

    def __init__(
        self,
        state: JobState,
        name: str,
        schema: str,
        keys: list[str],
        bucket_by: list[str],
    ):
        self._state = state
        self._name = name
        self._schema = schema
        self._path = qualify_path(state.spark, f"{state.folder}/{name}")
        self._keys, self._bucket_by = keys, bucket_by
        self._columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        """Return the rows as of the last committed batch. Key filters are pushed down."""
        return self._latest(self._all_versions())

    def look_up(
        self, rows: DataFrame, name: str, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Add an array column ``name`` with the stored rows that match on the bucket columns.

        Only ``rows`` is shuffled. It is read twice, so it should be materialized. ``key_filter`` is
        a predicate on the key columns that lets the scan skip files.
        """
        join_keys = self._bucket_by
        if self._state.versions:
            rows = self._in_buckets(rows)
        matched_df = self._latest(
            self._all_versions()
            .where(key_filter)
            .join(rows.select(join_keys), join_keys, "semi")
        )
        struct_fields = ", ".join(
            column for column in self._columns if column not in join_keys
        )
        grouped_df = summarize(
            matched_df, join_keys, **{name: f"collect_list(struct({struct_fields}))"}
        )
        return rows.join(grouped_df, join_keys, "left").withColumn(
            name, expr(f"nvl({name}, array())")
        )

    def unseen(self, rows: DataFrame, key_filter: Column | str = "true") -> DataFrame:
        """Return distinct rows whose keys were never stored. See ``look_up`` for ``key_filter``."""
        existing_df = self._all_versions().where(key_filter)
        return self._in_buckets(rows).join(existing_df, self._keys, "anti").distinct()

    def differences(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes that turn ``before_df`` into ``after_df``."""
        row_struct = f"struct({', '.join(self._columns)})"
        old_df = before_df.selectExpr(*self._keys, f"{row_struct} AS old")
        joined_df = old_df.join(
            after_df.selectExpr(*self._keys, f"{row_struct} AS new"), self._keys, "full"
        )
        changed_df = joined_df.where("NOT old <=> new")
        return changed_df.selectExpr(
            "inline(array(nvl(new, old)))", "new IS NULL AS removed"
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Stage an upsert of one row per key. Rows flagged as ``removed`` are deleted."""
        self._state.stage(partial(self._write, self._in_buckets(changes_df)))

    def start_version(self) -> None:
        """Clear any data that a failed attempt left in the next version's partition."""
        spark = self._state.spark
        version = self._state.versions.stop
        if exists(spark, f"{self._path}/version={version}"):
            empty_df = spark.createDataFrame(
                [], f"{self._schema}, removed BOOLEAN"
            ).limit(0)
            target = f"{self._catalog_name} PARTITION (version = {version})"
            spark.sql(f"INSERT OVERWRITE {target} TABLE {{nothing}}", nothing=empty_df)

    def write_all(self) -> None:
        """Write a full snapshot of the current rows as the next version."""
        self._write(self.read())

    def forget_definition(self) -> None:
        """Invalidate the cached catalog name so the table is re-registered with its new buckets."""
        vars(self).pop("_catalog_name", None)

    def _write(self, rows: DataFrame) -> None:
        removed_expr = "removed" if "removed" in rows.columns else "false"
        versioned_df = rows.selectExpr(
            *self._columns, removed_expr, str(self._state.versions.stop)
        )
        versioned_df.write.insertInto(self._catalog_name)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._state.buckets, *self._bucket_by)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [column for column in self._columns if column not in self._keys]
        latest_df = get_latest_per_key(
            rows, self._keys, ["version"], [*value_columns, "removed"]
        )
        return latest_df.where("NOT removed").selectExpr(*self._columns)

    def _all_versions(self) -> DataFrame:
        versions = self._state.versions
        table_df = self._state.spark.table(self._catalog_name)
        active_df = table_df.where(
            f"version >= {versions.start} AND version < {versions.stop}"
        )
        return active_df if versions else active_df.limit(0)

    @cached_property
    def _catalog_name(self) -> str:
        """Register the table and return its name; Spark only tracks bucketing in its catalog."""
        spark, path = self._state.spark, self._path
        table_ddl = f"""
            ({self._schema}, removed BOOLEAN, version INT) USING parquet PARTITIONED BY (version)
            CLUSTERED BY ({", ".join(self._bucket_by)}) SORTED BY ({", ".join(self._keys)})
            INTO {self._state.buckets} BUCKETS
        """
        digest = hashlib.sha1((path + table_ddl).encode()).hexdigest()
        name = f"shelfline_{self._name}_{digest[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION :path",
            {"path": path},
        )
        if partition_specs := " ".join(
            f"PARTITION (version = {n})" for n in self._state.versions
        ):
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return name

"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from shelfline.storage import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMPORARY_TABLES: ContextVar[list[str]] = ContextVar("temporary_tables")


def build_session(app_name: str = "shelfline") -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Names compress well but are costly to parse, so even small shuffles should use all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless already set. Results must not depend on its value."""
    already_set = spark.conf.get(name, None) is not None
    if not already_set:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(name)


def set_session_default(spark: SparkSession, name: str, value: str) -> None:
    """Like :func:`setting`, but keep the value for lazy results that the caller evaluates later."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def default_output_dir(spark: SparkSession, job: str) -> str:
    """Return a unique output directory for a job in the warehouse, separate from scratch data.

    A local session with no configured warehouse uses a temporary one to keep the working directory
    clean. The path is logged so that a load or stream can be restarted from it.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if _is_local(spark) and warehouse.endswith("/spark-warehouse"):
        warehouse = tempfile.mkdtemp(prefix="shelfline-output-")
    output_dir = (
        f"{warehouse}/{job}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    logging.getLogger("shelfline").info("output of %s: %s", job, output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    The table survives executor loss and gives readers column pruning and accurate size statistics.
    Upstream shuffle files are no longer needed, so Spark can clean them up immediately.
    """
    return _store(rows, _new_table_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = _new_table_path(spark)
    with temporary_tables(spark):
        return _store(compute(), path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete only the tables this thread materialized inside the block."""
    table_paths: list[str] = []
    token = _TEMPORARY_TABLES.set(table_paths)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
    for path in table_paths:
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    _TEMPORARY_TABLES.get([]).append(path)
    return path


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of a DataFrame. Intended for narrow results that are read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising ``ValueError`` rather than truncating above ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected

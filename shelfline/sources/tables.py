"""Read input tables stored as ``NAME.parquet`` files or directories in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfline.schemas import TABLE_SCHEMAS
from shelfline.storage import size_in_bytes

MAX_BROADCAST_BYTES = 1 << 20

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 << 20

# Crawled text expands to 10-20x its on-disk size in memory.
STORED_BYTES_PER_TASK = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def fits_broadcast(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's on-disk size is within the broadcast threshold."""
    return size_in_bytes(spark, table_path(data_dir, name)) <= MAX_BROADCAST_BYTES


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if it is small enough."""
    df = read_table(spark, data_dir, name)
    return broadcast(df) if fits_broadcast(spark, data_dir, name) else df


def estimate_num_partitions(input_bytes: int) -> int:
    """Estimate the shuffle partitions needed to sort input of this on-disk size in memory."""
    return input_bytes // STORED_BYTES_PER_TASK + 1


def ensure_parallelism(df: DataFrame, path_or_size: str | int) -> DataFrame:
    """Repartition a small table to use all cores, given its path or on-disk size in bytes.

    Crawled text compresses so well that a day of data may fit in one split. A table that would
    leave most cores idle is repartitioned by its ID (the first column). Others are left unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = (
        size_in_bytes(spark, path_or_size)
        if isinstance(path_or_size, str)
        else path_or_size
    )
    if size_bytes * 2 > num_cores * SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(num_cores, df.columns[0])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to spread expensive per-row work across the cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )

"""Find hot keys, and deduplicate repeated values before parsing them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from shelfline.operators.aggregates import summarize

ROWS_PER_GROUP = 20_000
ROWS_PER_TASK = 200_000


def find_hot_hashes(
    rows: DataFrame, columns: Sequence[str], threshold: int
) -> DataFrame:
    """Return each ``_hash`` (``xxhash64`` of ``columns``) with a ``_rows`` count over ``threshold``."""
    hashes = rows.select(xxhash64(*columns).alias("_hash"))
    return summarize(hashes, ["_hash"], _rows="count(*)").where(f"_rows > {threshold}")


def parse_with_deduplication(
    rows: DataFrame, texts: Sequence[str], parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``parse_fn(rows)`` without reparsing duplicate texts.

    ``parse_fn`` must read only the ``texts`` columns. Rows with equal texts are grouped into one
    row, parsed and exploded again. Very frequent texts are salted across several groups. ``rows``
    is counted first, so it should be materialized.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows.count() // (ROWS_PER_TASK * parallelism) + 1) * parallelism
    other_columns = ", ".join(column for column in rows.columns if column not in texts)
    salt_expr = f"pmod(xxhash64({other_columns}), nvl(_rows, 0) div {ROWS_PER_GROUP} + 1) AS _group"
    salted_df = (
        rows.withColumn("_hash", xxhash64(*texts))
        .join(broadcast(find_hot_hashes(rows, texts, ROWS_PER_GROUP)), "_hash", "left")
        .selectExpr("* EXCEPT (_rows)", salt_expr)
        .repartition(num_partitions, "_hash", "_group")
    )
    grouped_df = summarize(
        salted_df,
        ["_hash", "_group", *texts],
        _own=f"collect_list(struct({other_columns}))",
    )
    return parse_fn(grouped_df).selectExpr(
        "* EXCEPT (_hash, _group, _own)", "inline(_own)"
    )

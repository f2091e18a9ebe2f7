"""Collect preceding values per key, including hot keys too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.operators.repeats import find_hot_hashes
from shelfline.session import checkpoint, collect_bounded

MAX_HOT_KEYS = 1_000_000


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    count: int,
    max_window_rows: int = 0,
) -> DataFrame:
    """Add ``preceding``: the non-null ``value`` of up to ``count`` previous rows, oldest first.

    Keys with at most ``max_window_rows`` rows use a plain window, which needs one shuffle; larger
    keys are range-partitioned. ``df`` is read several times, so it should be materialized.
    """
    if not max_window_rows:
        return _with_preceding_by_range(df, keys, order_by, value, count)
    hot_keys = collect_bounded(
        find_hot_hashes(df, keys, max_window_rows), MAX_HOT_KEYS, "long keys"
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    is_hot = expr(key_hash).isin([key["_hash"] for key in hot_keys])
    # Sort by hash first, which is much faster when keys share a common prefix.
    non_hot_df = _with_preceding_by_window(
        df.where(~is_hot), [key_hash, *keys], order_by, value, count
    )
    if not hot_keys:
        return non_hot_df
    return non_hot_df.union(
        _with_preceding_by_range(df.where(is_hot), keys, order_by, value, count)
    )


def _with_preceding_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, count: int
) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
        f" ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
    )
    return df.selectExpr(
        "*", f"collect_list({value}) OVER ({window_spec}) AS preceding"
    )


def _with_preceding_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, count: int
) -> DataFrame:
    """Add ``preceding`` using evenly sized range partitions, so a hot key can span several.

    The last rows of each partition are copied to the following ones, so no window has to cross a
    partition boundary. Range bounds come from sampling; the checkpoint ensures that both reads see
    the same partitioning.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    checkpointed_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice", "true AS _own")
    )
    descending_order = ", ".join(f"{column} DESC" for column in (*keys, *order_by))
    boundary_df = (
        checkpointed_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _slice ORDER BY {descending_order}) AS _n",
        )
        .where(f"_n <= {count}")
        .selectExpr(
            *df.columns, f"explode(sequence(_slice + 1, _slice + {count}))", "false"
        )
    )
    windowed_df = _with_preceding_by_window(
        checkpointed_df.union(boundary_df), [*keys, "_slice"], order_by, value, count
    )
    return windowed_df.where("_own").drop("_slice", "_own")

"""Aggregation helpers. Both benefit from map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Placeholder for the rolled-up key columns of a subtotal row.
TOTAL_LABEL = "(all)"


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute aggregates given as ``name="SQL expression"``."""
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_exprs)


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the latest row per key, as ordered by ``order_by``."""
    latest_expr = f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)}))"
    return summarize(rows, keys, _last=latest_expr).selectExpr(*keys, "_last.*")

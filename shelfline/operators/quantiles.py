"""Exact order statistics of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.operators.aggregates import summarize

# 1-based ranks in a group of n values. They are equal when n is odd.
LOWER_MEDIAN_RANK = "(n + 1) div 2"
UPPER_MEDIAN_RANK = "n div 2 + 1"

BINS_PER_LOG_UNIT = 1_000


def get_values_at_ranks(
    value_counts: DataFrame, keys: Sequence[str], value: str, **places: str
) -> DataFrame:
    """Return each group's size ``n`` and one column per ``places`` entry with that rank's value.

    ``value_counts`` holds the frequency of each positive ``value`` in ``count``; each rank is a SQL
    expression over ``n``. Spark's exact percentile keeps a group's distinct values in one task.
    Here values are bucketed into bins 0.1% wide, cumulative counts locate the bin containing each
    rank, and only that bin is sorted.
    """
    partition_cols = ", ".join(keys)
    binned = value_counts.selectExpr(
        "*", f"floor(ln({value}) * {BINS_PER_LOG_UNIT}) AS band"
    )
    contains_rank = " OR ".join(
        f"{rank} BETWEEN below + 1 AND below + in_band" for rank in places.values()
    )
    target_bins = (
        summarize(binned, [*keys, "band"], in_band="sum(count)")
        .selectExpr(
            "*",
            f"sum(in_band) OVER (PARTITION BY {partition_cols}) AS n",
            f"sum(in_band) OVER (PARTITION BY {partition_cols} ORDER BY band) - in_band AS below",
        )
        .where(contains_rank)
    )
    distinct_values = summarize(binned, [*keys, "band", value], count="sum(count)")
    ranked = distinct_values.join(target_bins, [*keys, "band"]).selectExpr(
        "*",
        f"below + sum(count) OVER (PARTITION BY {partition_cols}, band ORDER BY {value}) AS reached",
    )
    agg_exprs = {
        name: f"min(if(reached >= {rank}, {value}, NULL))"
        for name, rank in places.items()
    }
    return summarize(ranked, keys, n="max(n)", **agg_exprs)

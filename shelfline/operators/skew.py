"""A salted join that distributes the rows of hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

ROWS_PER_SLICE = 250_000
MAX_HOT_KEYS = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Inner-join ``left`` and ``right``, salting the hot keys of ``left``.

    Adaptive query execution does not split a join that directly follows an aggregation, or one with
    a small input but a large output. Here, a key with more than ``rows_per_slice`` rows is salted
    with a hash of ``spread_by``, and its rows in ``right`` are replicated for each salt value. Only
    the ``MAX_HOT_KEYS`` largest keys are broadcast as hot; any other key is joined unsalted and
    holds less than ``1 / MAX_HOT_KEYS`` of the rows. ``left`` is read twice, so it should be
    materialized.
    """
    keys = list(keys)
    hot_keys = broadcast(
        left.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {rows_per_slice}) AS _slices"))
        .where("_slices > 1")
        .orderBy(desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salted_df = left.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_slices)",
        f"pmod(xxhash64({spread_by}), coalesce(_slices, 1)) AS _slice",
    )
    replicated_df = right.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_slices)", "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return salted_df.join(replicated_df, [*keys, "_slice"]).drop("_slice")

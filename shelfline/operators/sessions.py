"""Skew-tolerant session windows.

Spark builds all sessions of a key in one task. Rows in a time bucket as wide as the session gap
always belong to the same session, so that task only needs each bucket's first and last timestamp.
Sessions are then joined back on the key and the time bucket (``period``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import session_window

from shelfline.functions.dates import time_bucket
from shelfline.operators.aggregates import summarize


def aggregate_bursts(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap_seconds: int,
    **aggregates: str,
) -> DataFrame:
    """Aggregate rows into one burst per key and ``period``, with ``first_seen`` and ``last_seen``.

    Bursts from different batches can be combined with a plain union.
    """
    return summarize(
        rows.selectExpr("*", f"{time_bucket(time_column, gap_seconds)} AS period"),
        [*keys, "period"],
        first_seen=f"min({time_column})",
        last_seen=f"max({time_column})",
        **aggregates,
    )


def sessionize(bursts: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Return each key's sessions with ``session_start``, ``session_end`` and ``previous_end``.

    A gap longer than ``gap_seconds`` ends a session. ``keys`` may be a subset of the keys that the
    bursts were aggregated by.
    """
    periods = summarize(
        bursts, [*keys, "period"], ends="array(min(first_seen), max(last_seen))"
    )
    sessions = (
        periods.selectExpr(*keys, "explode(ends) AS seen")
        .groupBy(*keys, session_window("seen", f"{gap_seconds} seconds"))
        .agg(F.min("seen").alias("session_start"), F.max("seen").alias("session_end"))
    )
    previous_end = (
        f"lag(session_end) OVER (PARTITION BY {', '.join(keys)} ORDER BY session_start)"
    )
    return sessions.selectExpr(
        "* EXCEPT (session_window)", f"{previous_end} AS previous_end"
    )


def with_sessions(
    bursts: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add the session columns computed by :func:`sessionize` to each burst.

    ``bursts`` is read twice, so it should be materialized. Bursts with a null key or timestamp
    belong to no session and are dropped.
    """
    first_period, last_period = (
        time_bucket(column, gap_seconds) for column in ("session_start", "session_end")
    )
    sessions = sessionize(bursts, keys, gap_seconds)
    session_periods = sessions.selectExpr(
        "*", f"explode(sequence({first_period}, {last_period})) AS period"
    )
    return bursts.join(session_periods, [*keys, "period"])

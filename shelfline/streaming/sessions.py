"""Incremental sessionization of each shop's crawl activity, including stalls between sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.dates import utc_date
from shelfline.operators.aggregates import summarize
from shelfline.operators.sessions import aggregate_bursts, with_sessions
from shelfline.session import materialize
from shelfline.sinks.tables import AppendOnlyTable
from shelfline.streaming.job import StreamJob

SESSION_GAP_SECONDS = 300


class CrawlSessions(StreamJob):
    """Maintain ``sessions``: spans in which a shop's cards were fetched at most five minutes apart.

    Cards are deduplicated in the state store and pre-aggregated into the ``bursts`` table. A
    streaming session window would have to drop late cards or rewrite all sessions. Instead, each
    batch sessionizes the bursts again, starting from each shop's earliest affected session, and
    upserts only the sessions that changed.
    """

    def prepare(self) -> None:
        self._bursts = AppendOnlyTable(
            self.spark,
            f"{self.output_dir}/bursts",
            "shop STRING, run_id BIGINT, period BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, "
            "cards BIGINT, failed BIGINT, day DATE",
            ["day"],
        )
        self._sessions = self.state.table(
            "sessions",
            "shop STRING, session_start TIMESTAMP, session_end TIMESTAMP, cards BIGINT, "
            "failed BIGINT, runs BIGINT, stall_seconds DOUBLE",
            ["shop", "session_start"],
            bucket_by=["shop"],
        )

    def transform(self, cards: DataFrame) -> DataFrame:
        columns = (
            "card_id",
            "shop",
            "run_id",
            "fetched_at",
            "error IS NOT NULL AS failed",
        )
        return cards.selectExpr(*columns).dropDuplicates(["card_id"])

    def update(self, batch_df: DataFrame) -> None:
        count_exprs = {"cards": "count(*)", "failed": "count_if(failed)"}
        bursts = aggregate_bursts(
            batch_df,
            ["shop", "run_id"],
            "fetched_at",
            SESSION_GAP_SECONDS,
            **count_exprs,
        )
        new_bursts = materialize(
            bursts.selectExpr("*", f"{utc_date('first_seen')} AS day")
        )
        self.append(self._bursts, new_bursts)

        recompute_bounds = materialize(self._reach(new_bursts))
        (first_day,) = recompute_bounds.selectExpr(
            f"nvl({utc_date('min(since)')}, DATE '9999-12-31')"
        ).first()
        stored_bursts = self._bursts.read(
            self.state.batches, lambda day: day >= first_day
        )
        affected_bursts = (
            stored_bursts.unionByName(new_bursts)
            .join(recompute_bounds, "shop")
            .where("first_seen >= since")
        )
        stall_expr = (
            "unix_micros(session_start) - unix_micros(nvl(previous_end, closed_until))"
        )
        sessions = summarize(
            with_sessions(affected_bursts, ["shop"], SESSION_GAP_SECONDS),
            ["shop", "session_start", "session_end"],
            cards="sum(cards)",
            failed="sum(failed)",
            runs="count(DISTINCT run_id)",
            stall_seconds=f"max({stall_expr}) / 1e6",
        )
        stored_sessions = (
            self._sessions.read()
            .join(recompute_bounds, "shop")
            .where("session_start >= since")
        )
        self._sessions.upsert(self._sessions.differences(stored_sessions, sessions))

    def _reach(self, new_bursts: DataFrame) -> DataFrame:
        """Return each shop's recompute start (``since``) and the end of its last closed session."""
        earliest_by_shop = summarize(new_bursts, ["shop"], earliest="min(first_seen)")
        is_closed = f"unix_micros(earliest) - unix_micros(session_end) > {SESSION_GAP_SECONDS * 10**6}"
        return summarize(
            earliest_by_shop.join(self._sessions.read(), "shop", "left"),
            ["shop"],
            since=f"least(min(earliest), min(session_start) FILTER (WHERE NOT ({is_closed})))",
            closed_until=f"max(session_end) FILTER (WHERE {is_closed})",
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Track each shop's crawl sessions and stalls, merging sessions that a late card connects."""
    return CrawlSessions(spark, data_dir, output_dir, buckets).replay()

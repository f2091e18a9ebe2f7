"""Root cause analysis of crawl stalls: a hung run, a shop outage or a crawler outage.

Each stall is compared with concurrent activity. If the shop responded to other runs, the run is the
likely cause. If only other shops responded, the shop is. If nothing responded, the crawler is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.aggregates import summarize
from shelfline.operators.intervals import Intervals, overlap_join
from shelfline.operators.requests import shop_keys, source_requests
from shelfline.operators.sessions import aggregate_bursts, sessionize
from shelfline.session import materialize
from shelfline.sources.tables import read_table

PAUSE_SECONDS = 300
RESPONSE_TIMEOUT_SECONDS = 3600

_CRAWL_KEY = ["run_id", "shop"]
_STALL_KEY = [*_CRAWL_KEY, "kind", "stall_start", "stall_end"]
_SCOPE_KEY = ["of_shop", "scope"]
# Emit each row twice: once for its shop and once for the crawler as a whole.
_STACK_SCOPES_EXPR = "stack(2, true, shop, false, '') AS (of_shop, scope)"


def _find_stalls(bursts: DataFrame, requests: DataFrame) -> DataFrame:
    pauses = sessionize(bursts, _CRAWL_KEY, PAUSE_SECONDS).where(
        "previous_end IS NOT NULL"
    )
    unanswered = requests.where("known").join(bursts, _CRAWL_KEY, "anti")
    timeout_at = f"timestamp_micros(unix_micros(started_at) + {RESPONSE_TIMEOUT_SECONDS * 10**6})"
    return (
        pauses.selectExpr(*_CRAWL_KEY, "'pause'", "previous_end", "session_start")
        .union(
            unanswered.selectExpr(
                *_CRAWL_KEY, "'no_answer'", "started_at", timeout_at
            ).distinct()
        )
        .toDF(*_STALL_KEY)
    )


def _measure_activity_during_stalls(stalls: DataFrame, bursts: DataFrame) -> DataFrame:
    """Sum each stall's overlap with shop-level and crawler-level sessions; null if there is none."""
    stall_ranges = stalls.selectExpr(
        "*",
        _STACK_SCOPES_EXPR,
        "unix_micros(stall_start) + 1 AS since",
        "unix_micros(stall_end) - 1 AS until",
    )
    sessions = sessionize(
        bursts.selectExpr("*", _STACK_SCOPES_EXPR), _SCOPE_KEY, PAUSE_SECONDS
    ).selectExpr(
        *_SCOPE_KEY,
        "unix_micros(session_start) AS first",
        "unix_micros(session_end) AS last",
    )
    join_sides = Intervals(stall_ranges, "since", "until"), Intervals(
        sessions, "first", "last"
    )
    overlap_micros = "sum(least(last, until + 1) - greatest(first, since - 1))"
    return summarize(
        overlap_join(*join_sides, _SCOPE_KEY, RESPONSE_TIMEOUT_SECONDS * 10**6),
        _STALL_KEY,
        shop_micros=f"{overlap_micros} FILTER (WHERE of_shop)",
        crawler_micros=f"{overlap_micros} FILTER (WHERE NOT of_shop)",
    )


def classify_stalls(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stalls of each run and shop with their ``cause``: 'run', 'shop' or 'crawler'.

    A stall is either a 'pause' of over five minutes between two ``fetches``, or 'no_answer': the
    run's first hour if a shop in its ``requests`` never responded. ``shop_busy`` and
    ``crawler_busy`` are the fractions of the stall that overlap sessions of that shop and of all
    shops combined. Duplicate rows do not affect the result, and fetches are pre-aggregated into
    bursts before the first shuffle.
    """
    bursts = materialize(
        aggregate_bursts(fetches, _CRAWL_KEY, "fetched_at", PAUSE_SECONDS)
    )
    stalls = materialize(_find_stalls(bursts, requests))
    stall_micros = "(unix_micros(stall_end) - unix_micros(stall_start))"
    return stalls.join(
        _measure_activity_during_stalls(stalls, bursts), _STALL_KEY, "left"
    ).selectExpr(
        *_STALL_KEY,
        f"{stall_micros} / 1e6 AS stall_seconds",
        f"nvl(shop_micros, 0) / {stall_micros} AS shop_busy",
        f"nvl(crawler_micros, 0) / {stall_micros} AS crawler_busy",
        "nvl2(shop_micros, 'run', nvl2(crawler_micros, 'shop', 'crawler')) AS cause",
    )


def stall_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each crawl stall to its run, its shop or the whole crawler.

    Every card and page counts as activity, even a failed or empty one.
    """
    cards, pages = (
        read_table(spark, data_dir, table).select(*_CRAWL_KEY, "fetched_at")
        for table in ("raw_cards", "landed_pages")
    )
    keys = shop_keys(read_table(spark, data_dir, "shops"))
    requests = source_requests(read_table(spark, data_dir, "crawl_runs"), keys)
    return classify_stalls(cards.union(pages), requests)

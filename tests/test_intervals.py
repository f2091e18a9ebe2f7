"""Test interval joins and sessions against Python loops, and rival prices against fixed cases."""

import random
import re
from datetime import date
from itertools import product

import pytest

from shelfline.operators.intervals import Intervals, overlap_join
from shelfline.operators.sessions import aggregate_bursts, with_sessions
from shelfline.plans.comparison.rivals import promotion_rival_prices
from tests.tables import card, make_brand_rule


def generate_intervals(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(-30, 30) for _ in range(120)]
    rows = [
        (
            rng.choice("aaab"),
            interval_id,
            start,
            start + rng.choice([-1, 0, 0, 1, 6, 7, 45]),
        )
        for interval_id, start in enumerate(starts)
    ]
    return [*rows, rows[0], ("a", -1, None, 3), ("a", -2, 3, None), (None, -3, 0, 9)]


@pytest.mark.parametrize(
    ("as_time", "bin_width"),
    [
        ("bigint", 1),
        ("bigint", 1000),
        ("date_from_unix_date", 7),
        ("timestamp_micros", 4),
    ],
)
def test_overlap_join_returns_each_pair_once(spark, no_broadcast, as_time, bin_width):
    def make_intervals(name, rows):
        df = spark.createDataFrame(rows, f"key STRING, {name} INT, first INT, last INT")
        bound_exprs = [
            f"{as_time}({bound}) AS {name}_{bound}" for bound in ("first", "last")
        ]
        return Intervals(
            df.selectExpr("key", name, *bound_exprs), f"{name}_first", f"{name}_last"
        )

    expected = [
        (a[1], b[1], overlap)
        for a, b in product(generate_intervals(1), generate_intervals(2))
        if None not in a + b and a[0] == b[0]
        if (overlap := min(a[3], b[3]) - max(a[2], b[2]) + 1) > 0
    ]
    pairs_df = overlap_join(
        make_intervals("a", generate_intervals(1)),
        make_intervals("b", generate_intervals(2)),
        ["key"],
        bin_width,
        5,
    )
    assert sorted(pairs_df.select("a", "b", "overlap").collect()) == sorted(expected)
    assert not re.search(
        "NestedLoop|Cartesian", pairs_df._jdf.queryExecution().toString()
    )


def test_sessions_split_only_when_gap_exceeds_timeout_regardless_of_batching(spark):
    rng = random.Random(3)
    rows = [(key, rng.randrange(-400, 400), n % 3) for n, key in enumerate("ab" * 90)]
    expected = []
    for key, second, _ in sorted(rows):
        previous_end = expected[-1][2] if expected and expected[-1][0] == key else None
        if previous_end is None or second - previous_end > 10:
            expected.append([key, second, second, previous_end, 0])
        expected[-1][2] = second
        expected[-1][4] += 1

    events_df = spark.createDataFrame(rows, "key STRING, second INT, batch INT")
    timestamped_df = events_df.selectExpr("*", "timestamp_seconds(second) AS seen")
    bursts_df = aggregate_bursts(
        timestamped_df, ["key", "batch"], "seen", 10, events="count(*)"
    )
    time_columns = ("session_start", "session_end", "previous_end")
    epoch_exprs = [f"unix_seconds({column}) AS {column}" for column in time_columns]
    sessions_df = with_sessions(bursts_df, ["key"], 10).selectExpr(
        "key", *epoch_exprs, "events"
    )
    assert (
        sorted(
            map(
                list,
                sessions_df.groupBy(sessions_df.columns[:-1]).sum("events").collect(),
            )
        )
        == expected
    )


def test_rival_periods_are_unclipped_and_end_at_gap_or_price_change(spark, data_folder):
    prices = {
        "tamzi": {1: 90, 3: 70, 4: 60, 5: 70, 6: 70},
        "pelko": {1: 60, 2: 60, 3: 60, 5: 60, 6: 59, 7: 59, 9: 10},
        "celdo": {1: 10, 2: 10, 7: 10},
    }
    daily_prices = [
        (shop, *day_price)
        for shop, by_day in prices.items()
        for day_price in by_day.items()
    ]
    cards = [
        card(
            n,
            shop,
            name="Bia 330ml",
            price_text_a=str(price),
            crawl_date=date(2025, 3, day),
        )
        | {"old_price_text": "90" if shop == "tamzi" else None}
        for n, (shop, day, price) in enumerate(daily_prices)
    ]
    data_dir = data_folder(raw_cards=cards * 2, brand_rules=[make_brand_rule(1, "bia")])
    rivals_df = promotion_rival_prices(spark, data_dir).selectExpr(
        "rival_shop", "day(rival_start)", "day(rival_end)", "overlap_days", "undercut"
    )
    assert sorted(rivals_df.collect()) == [
        ("pelko", 1, 3, 1, False),
        ("pelko", 5, 5, 1, False),
        ("pelko", 6, 7, 1, True),
    ]
    assert not re.search(
        "NestedLoop|Cartesian", rivals_df._jdf.queryExecution().toString()
    )

"""Test that streaming results are unaffected by arrival order, redeliveries and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfline.jobs import STREAMS
from shelfline.plans.catalog.exports import read_shop_records
from shelfline.sinks import state
from shelfline.streaming.ingest import CardIngest, PageIngest, stream_page_catalog
from shelfline.streaming.monitoring import HourlyCounts, MissingShops
from shelfline.streaming.prices import CheapestOffers, PriceDrops
from shelfline.streaming.sessions import CrawlSessions
from tests.tables import (
    NOON,
    assert_same_rows,
    card,
    make_page,
    read_rows,
    rows_of,
    make_brand_rule,
    query_statement,
    write_rows,
)


class StreamHarness:
    """Writes input files to the landing directory and runs a new job instance after each one."""

    def __init__(self, spark, job_type, data_dir, work_dir):
        self.new_job = lambda: job_type(spark, data_dir, str(work_dir / "output"))
        self.data_dir = data_dir
        self.landing = work_dir / "landing"
        self.files = 0
        for table in job_type.tables:
            (self.landing / table).mkdir(parents=True)

    def deliver(self, rows, table="raw_cards", stop_before_commit=False):
        self.files += 1
        write_rows(
            self.landing / table / f"{self.files}.parquet",
            rows,
            f"{self.data_dir}/{table}.parquet",
        )
        if stop_before_commit:
            self._run_and_stop()
        job = self.new_job()
        job.start(str(self.landing)).awaitTermination()
        return job

    def _run_and_stop(self):
        job = self.new_job()
        original_store = job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.start(str(self.landing)).awaitTermination()


@pytest.mark.parametrize(
    "name",
    [
        "stream_card_ingest",
        "stream_cheapest_offers",
        "stream_crawl_sessions",
        "stream_hourly_counts",
        "stream_price_drops",
    ],
)
def test_handles_out_of_order_data_duplicates_and_restart(
    spark, awkward_dir, tmp_path, name
):
    cards = read_rows(awkward_dir, "raw_cards")
    random.Random(1).shuffle(cards)
    harness = StreamHarness(spark, STREAMS[name], awkward_dir, tmp_path)
    harness.deliver(cards[:600])
    harness.deliver(cards[500:1200], stop_before_commit=True)
    job = harness.deliver(cards[1200:] + cards[:100])
    assert_same_rows(job.result(), query_statement(awkward_dir, name))


def test_invalid_cards_are_quarantined_once(spark, data_folder, tmp_path):
    cards = [card(1), card(2, error=""), card(3, "nowhere")]
    harness = StreamHarness(spark, CardIngest, data_folder(), tmp_path)
    harness.deliver(cards * 2)
    rejects_df = harness.deliver(cards).rejects.read()
    assert sorted(rejects_df.select("card_id", "reason").collect()) == [
        (2, "read_error"),
        (3, "unknown_shop"),
    ]


def test_hourly_counts_handle_restart_and_redeliveries(spark, awkward_dir, tmp_path):
    cards = sorted(
        read_rows(awkward_dir, "raw_cards"), key=lambda row: row["landed_at"]
    )
    harness = StreamHarness(spark, HourlyCounts, awkward_dir, tmp_path)
    harness.deliver(cards[:601])
    harness.deliver(cards[550:1203], stop_before_commit=True)
    job = harness.deliver(cards[1203:] + cards[:100])
    assert_same_rows(job.result(), query_statement(awkward_dir, "stream_hourly_counts"))


def test_out_of_order_cards_retract_and_emit_alerts(spark, data_folder, tmp_path):
    def make_batch(hour, price):
        time = NOON + timedelta(hours=hour)
        return [
            card(
                hour,
                name="Bia",
                price_text_a=str(price),
                fetched_at=time,
                landed_at=time,
            )
        ]

    def collect_alerts(job):
        return sorted(job.result().select("card_id", "old_price").collect())

    harness = StreamHarness(spark, PriceDrops, data_folder(), tmp_path)
    harness.deliver(make_batch(0, 100))
    harness.deliver([card(99)])
    assert collect_alerts(harness.deliver(make_batch(4, 90))) == [(4, 100)]
    assert collect_alerts(harness.deliver(make_batch(3, 95))) == []
    assert collect_alerts(
        harness.deliver(make_batch(1, 200) + make_batch(900, 85))
    ) == [(3, 200)]
    assert collect_alerts(harness.deliver(make_batch(400, 300))) == [
        (3, 200),
        (900, 300),
    ]


@pytest.mark.parametrize("job_type", [CheapestOffers, PriceDrops, CrawlSessions])
def test_uncommitted_batch_is_stored_exactly_once_after_restart(
    spark, data_folder, tmp_path, monkeypatch, job_type
):
    def fail_commit(*_):
        raise RuntimeError("stopped for the test")

    cards = [card(n, name="Bia 330ml", price_text_a=str(90 - 20 * n)) for n in range(3)]
    data_dir = data_folder(raw_cards=cards, brand_rules=[make_brand_rule(1, "bia")])
    harness = StreamHarness(spark, job_type, data_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(state, "write_json", fail_commit)
        harness.deliver(cards[:2])
    assert harness.new_job().result().isEmpty()
    (name,) = (name for name, stream_type in STREAMS.items() if stream_type is job_type)
    assert_same_rows(
        harness.deliver(cards[2:]).result(), query_statement(data_dir, name)
    )


@pytest.mark.parametrize("name", ["stream_cheapest_offers", "stream_crawl_sessions"])
def test_running_stream_compacts_state_table(spark, awkward_dir, tmp_path, name):
    cards = read_rows(awkward_dir, "raw_cards")
    schema_path = f"{awkward_dir}/raw_cards.parquet"
    for part in range(4):
        write_rows(
            tmp_path / f"landing/raw_cards/{part}.parquet", cards[part::4], schema_path
        )
    job = STREAMS[name](spark, awkward_dir, str(tmp_path / "output"), buckets=2)
    job.state.compact_every = 2
    job.start(str(tmp_path / "landing"), maxFilesPerTrigger="1").awaitTermination()
    assert list(job.state.versions) == [4, 5]
    assert_same_rows(job.result(), query_statement(awkward_dir, name))


def test_late_card_merges_adjacent_sessions(spark, data_folder, tmp_path):
    def make_card_at(card_id, seconds, **fields):
        return card(card_id, fetched_at=NOON + timedelta(seconds=seconds), **fields)

    def collect_sessions(job):
        rows = rows_of(
            job.result().drop("shop", "session_end").orderBy("session_start")
        )
        return [
            ((row.pop("session_start") - NOON).total_seconds(), *row.values())
            for row in rows
        ]

    harness = StreamHarness(spark, CrawlSessions, data_folder(), tmp_path)
    first_batch = [
        make_card_at(1, 0),
        make_card_at(2, 600, error=""),
        make_card_at(3, 900.5),
        make_card_at(4, 200_000),
    ]
    assert collect_sessions(harness.deliver(first_batch)) == [
        (0, 1, 0, 1, None),
        (600, 1, 1, 1, 600),
        (900.5, 1, 0, 1, 300.5),
        (2e5, 1, 0, 1, 199_099.5),
    ]
    assert collect_sessions(
        harness.deliver([make_card_at(5, 300, run_id=2), first_batch[1]])
    ) == [(0, 3, 1, 2, None), (900.5, 1, 0, 1, 300.5), (2e5, 1, 0, 1, 199_099.5)]
    assert collect_sessions(harness.deliver([make_card_at(6, 199_900)]))[2:] == [
        (199_900, 2, 0, 1, 198_999.5)
    ]


@pytest.mark.parametrize(
    "order", [("crawl_runs", "raw_cards"), ("raw_cards", "crawl_runs")]
)
def test_missing_shops_are_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, order
):
    harness = StreamHarness(spark, MissingShops, awkward_dir, tmp_path)
    harness.deliver(read_rows(awkward_dir, order[0]), order[0])
    job = harness.deliver(
        read_rows(awkward_dir, order[1]), order[1], stop_before_commit=True
    )
    assert_same_rows(job.result(), query_statement(awkward_dir, "stream_missing_shops"))


def test_shop_is_reported_missing_only_after_deadline(spark, data_folder, tmp_path):
    harness = StreamHarness(spark, MissingShops, data_folder(), tmp_path)
    harness.deliver(
        [dict(run_id=1, category_id=1, started_at=NOON, sources=["tamzi", "pelko"])],
        "crawl_runs",
    )
    job = harness.deliver(
        [make_page(1, "pelko", None, landed_at=NOON + timedelta(hours=1))],
        "landed_pages",
    )
    assert job.result(as_of=NOON + timedelta(minutes=59)).count() == 0
    assert [
        row.shop for row in job.result(as_of=NOON + timedelta(minutes=61)).collect()
    ] == ["tamzi"]


def test_pages_are_ingested_into_catalog_exactly_once(spark, tiny_dir, tmp_path):
    pages = read_rows(tiny_dir, "landed_pages")
    truncated_page = make_page(-1, "hunvi", "<a href='/do-uong/made-up'>")
    harness = StreamHarness(spark, PageIngest, tiny_dir, tmp_path)
    harness.deliver(pages[15:] * 2 + [truncated_page], "landed_pages")
    job = harness.deliver(
        pages[:20] + [truncated_page], "landed_pages", stop_before_commit=True
    )

    columns = job.result().columns
    shops = [row["shop"] for row in read_rows(tiny_dir, "shops")]
    expected = [
        row
        for shop in shops
        for row in rows_of(
            read_shop_records(spark, tiny_dir, shop).select(columns).distinct()
        )
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(stream_page_catalog(spark, tiny_dir), expected)
    assert job.rejects.read().where("page_id = -1").select("error").collect() == [
        ("cut_off",)
    ]

"""Test that incremental batches write only changed rows and never shuffle stored state."""

import re
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shelfline.jobs import STREAMS
from shelfline.operators.catalog import CatalogRules
from shelfline.plans.loads.listing_master import ListingMaster
from shelfline.plans.loads.price_versions import PriceVersions
from shelfline.sinks import state
from shelfline.sinks.state import JobState, KeyedTable
from shelfline.sources.tables import read_table
from tests.tables import NOON, IncrementalCardsDir, card, make_brand_rule

LOAD_JOBS = {"listing_upsert": ListingMaster, "price_history_merge": PriceVersions}
STORED_CODES, BATCH_CODES = 20_000, 200


def make_counters_job(spark, folder, **options):
    job = JobState(spark, str(folder), **options)
    return job, job.table("counters", "name STRING, value BIGINT", ["name"])


def upsert_batch(job, table, *rows):
    with job.batch():
        table.upsert(
            job.spark.createDataFrame(
                rows, "name STRING, value BIGINT, removed BOOLEAN"
            )
        )


def test_reads_latest_version_and_older_versions_can_expire_after_compaction(
    spark, tmp_path
):
    folder = tmp_path / "it's 100% {odd}"
    job, table = make_counters_job(spark, folder, buckets=3, compact_every=2)
    upsert_batch(job, table, ("a", 1, False), ("b", 1, False), ("c", 1, False))
    upsert_batch(
        job, table, ("a", None, False), ("b", None, True), ("never", None, True)
    )
    assert sorted(table.read().collect()) == [("a", None), ("c", 1)]
    upsert_batch(job, table, ("b", 3, False), ("c", None, True))

    for path in folder.glob("counters/version=[123]/*.parquet"):
        path.unlink()
    job, table = make_counters_job(spark, folder, buckets=7)
    assert (job.batches, job.buckets, list(job.versions)) == (3, 3, [4])
    assert sorted(table.read().collect()) == [("a", None), ("b", 3)]


def test_uncommitted_writes_from_failed_batch_are_ignored(spark, tmp_path, monkeypatch):
    job, table = make_counters_job(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(state, "write_json", None)
        upsert_batch(job, table, ("lost", 1, False))
    with job.batch():
        pass
    assert job.batches == 1 and table.read().isEmpty()


def test_table_is_readable_when_not_registered_in_session(spark, tmp_path):
    upsert_batch(*make_counters_job(spark, tmp_path), ("a", 1, False))
    for registered_table in spark.sql(
        "SHOW TABLES LIKE 'shelfline_counters_*'"
    ).collect():
        spark.sql(f"DROP TABLE {registered_table.tableName}")
    assert make_counters_job(spark, tmp_path)[1].read().collect() == [("a", 1)]


def get_operators_above_scans(df):
    """Return the ancestor operators of each keyed table scan in the physical plan."""
    ancestors, scan_paths = {}, []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        if match := re.match(r"([ :+-]*)(\w+)", line):
            ancestors = {
                depth: name
                for depth, name in ancestors.items()
                if depth < len(match[1])
            }
            if "FileScan parquet spark_catalog" in line:
                scan_paths.append(list(ancestors.values()))
            ancestors[len(match[1])] = match[2]
    return scan_paths


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_only_incoming_batch_is_shuffled(
    spark, no_broadcast, awkward_dir, tmp_path, monkeypatch, name
):
    cards_df = read_table(spark, awkward_dir, "raw_cards")
    loader = LOAD_JOBS[name](
        spark, str(tmp_path), CatalogRules.read(spark, awkward_dir), buckets=3
    )
    loader.load(cards_df.where("card_id % 2 = 0"))
    scan_paths = []
    monkeypatch.setattr(
        KeyedTable,
        "_write",
        lambda _, df: scan_paths.extend(get_operators_above_scans(df)),
    )
    loader.load(cards_df)
    assert len(scan_paths) >= 2 and all(
        "SortMergeJoin" in operators for operators in scan_paths
    )
    loader.state.compact()
    assert not [
        operators for operators in scan_paths if "Exchange" in " ".join(operators)
    ]


def read_stored_rows(folder):
    row_counts = Counter()
    for path in folder.rglob("*.parquet"):
        row_counts[path.relative_to(folder).parts[0]] += pq.read_metadata(path).num_rows
    del row_counts["landing"], row_counts["taken_files"]
    return row_counts


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("listing_upsert", {"listings": 200, "loaded_cards": 200}),
        ("price_history_merge", {"closing_prices": 200, "price_versions": 400}),
        ("stream_card_ingest", {"catalog": 200}),
        ("stream_cheapest_offers", {"board": 200}),
        ("stream_crawl_sessions", {"bursts": 1, "sessions": 1}),
        ("stream_hourly_counts", {"hourly_counts": 1}),
        ("stream_missing_shops", {}),
        ("stream_price_drops", {"sightings": 200, "alerts": 200}),
    ],
)
def test_batch_appends_only_changed_rows(spark, data_folder, tmp_path, name, written):
    def make_cards(day, price, num_codes):
        timestamp = NOON + timedelta(days=day)
        fields = dict(
            crawl_date=timestamp.date(),
            fetched_at=timestamp,
            landed_at=timestamp,
            price_text_a=price,
        )
        return [
            card(day * STORED_CODES + n, name=f"Bia {n}ml", **fields)
            for n in range(num_codes)
        ]

    def process_batch(cards):
        source.add(cards)
        if name in STREAMS:
            STREAMS[name](spark, source.data_dir, str(output_dir)).replay(batches=1)
        else:
            rules = CatalogRules.read(spark, source.data_dir)
            LOAD_JOBS[name](spark, str(output_dir), rules).catch_up(
                source.data_dir, batches=1
            )
        return read_stored_rows(output_dir), set(output_dir.rglob("*.parquet"))

    source = IncrementalCardsDir(
        data_folder(brand_rules=[make_brand_rule(1, "bia")]), tmp_path / "data"
    )
    output_dir = tmp_path / "out"
    counts_before, files_before = process_batch(make_cards(0, "90đ", STORED_CODES))
    counts_after, files_after = process_batch(
        make_cards(1, "50đ", BATCH_CODES) + make_cards(0, "90đ", 5 * BATCH_CODES)
    )
    assert files_before <= files_after and counts_after - counts_before == written

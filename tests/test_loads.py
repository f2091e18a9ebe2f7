"""Tests that incremental loads are idempotent, resumable and independent of batching."""

from datetime import timedelta

import pytest

from shelfline.jobs import JOBS
from shelfline.operators.arrivals import IncrementalSource, split_by_arrival_time
from shelfline.operators.catalog import CatalogRules
from shelfline.plans.loads.daily_catalog import DailyCatalog, resumable_catalog_load
from shelfline.plans.loads.listing_master import ListingMaster
from shelfline.plans.loads.price_versions import PriceVersions
from shelfline.plans.quality.brand_rules import brand_rule_rekey
from shelfline.schemas import CATALOG_COLUMNS
from shelfline.sinks import state
from shelfline.sinks.tables import DatePartitionedTable
from shelfline.sources.tables import read_table
from tests.tables import (
    NOON,
    IncrementalCardsDir,
    assert_same_rows,
    card,
    rows_of,
    query_statement,
)


class SimulatedFailure(Exception):
    pass


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize(
    ("name", "table_type"),
    [
        ("resumable_catalog_load", DailyCatalog),
        ("listing_upsert", ListingMaster),
        ("price_history_merge", PriceVersions),
    ],
)
def test_overlapping_out_of_order_batches_produce_same_table(
    spark, awkward_dir, tmp_path, name, table_type
):
    cards_df = read_table(spark, awkward_dir, "raw_cards")
    rules = CatalogRules.read(spark, awkward_dir)
    extra_args = (
        [read_table(spark, awkward_dir, "crawl_runs")]
        if table_type is DailyCatalog
        else []
    )
    table = table_type(spark, str(tmp_path), rules, *extra_args)
    batch_filters = [
        "card_id % 3 = 0",
        "false",
        "crawl_date >= '2025-03-12' AND card_id % 3 < 2",
        "card_id % 3 > 0",
    ]
    for condition in [*batch_filters, batch_filters[3], "crawl_date > '2025-03-15'"]:
        table.load(cards_df.where(condition))
    assert_same_rows(table.read(), query_statement(awkward_dir, name))


@pytest.mark.parametrize(
    ("name", "table_type"),
    [("listing_upsert", ListingMaster), ("price_history_merge", PriceVersions)],
)
def test_failed_batch_preserves_committed_state_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch, name, table_type
):
    def open_table():
        return table_type(spark, str(tmp_path), CatalogRules.read(spark, awkward_dir))

    original_write_json = state.write_json
    committed_rows = []

    def fail_before_second_manifest(spark, path, manifest):
        if manifest["batches"] == 2:
            raise SimulatedFailure
        original_write_json(spark, path, manifest)
        committed_rows.extend(rows_of(open_table().read()))

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(state, "write_json", fail_before_second_manifest)
        JOBS[name](spark, awkward_dir, str(tmp_path), batches=3)
    assert committed_rows
    assert_same_rows(open_table().read(), committed_rows)

    assert_same_rows(
        JOBS[name](spark, awkward_dir, str(tmp_path), batches=1),
        query_statement(awkward_dir, name),
    )
    assert open_table().state.batches == 2


@pytest.mark.parametrize(
    "name",
    [
        "resumable_catalog_load",
        "listing_upsert",
        "price_history_merge",
        "stream_card_ingest",
    ],
)
def test_rerun_ingests_late_rows_at_or_before_watermark(
    spark, data_folder, tmp_path, name
):
    def make_named_card(card_id, minutes):
        landed_at = NOON + timedelta(minutes=minutes)
        return card(
            card_id, name=f"Bia {card_id}", price_text_a="9đ", landed_at=landed_at
        )

    runs = [dict(run_id=1, category_id=1, started_at=NOON)]
    cards = [
        make_named_card(1, 5),
        make_named_card(2, 5),
        make_named_card(3, 5),
        make_named_card(4, 4),
    ]
    table = IncrementalCardsDir(data_folder(crawl_runs=runs), tmp_path / "data")
    processed_file = table.add(cards[:2])
    JOBS[name](spark, table.data_dir, str(tmp_path / "out"))

    table.make_unreadable(processed_file)
    table.add(cards[1:])
    result = JOBS[name](spark, table.data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result, query_statement(data_folder(crawl_runs=runs, raw_cards=cards), name)
    )
    assert JOBS[name](spark, table.data_dir, str(tmp_path / "out")).count() == 4


def test_resumed_load_reads_only_unprocessed_rows(spark, data_folder, tmp_path):
    def make_cards_landed_at(*minutes):
        return [
            card(minute, landed_at=NOON + timedelta(minutes=minute))
            for minute in minutes
        ]

    def open_source():
        return IncrementalSource(
            spark, table.data_dir, "raw_cards", str(tmp_path / "out")
        )

    table = IncrementalCardsDir(data_folder(), tmp_path / "data")
    table.add(make_cards_landed_at(1, 2, 8, 9))
    initial_source = open_source()
    initial_source.mark_taken(split_by_arrival_time(initial_source.rows, 2)[0].until)
    table.add(make_cards_landed_at(0))
    resumed_source = open_source()
    assert sorted(row.card_id for row in resumed_source.rows.collect()) == [0, 8, 9]
    resumed_source.mark_taken()
    assert open_source().rows.isEmpty()


def test_failure_during_partition_overwrite_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace = DatePartitionedTable.replace_partitions

    def fail_during_second_batch(table, df):
        is_second_batch = (tmp_path / "catalog").exists()
        original_replace(table, df.where("card_id % 2 = 0") if is_second_batch else df)
        if is_second_batch:
            raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            DatePartitionedTable, "replace_partitions", fail_during_second_batch
        )
        resumable_catalog_load(spark, awkward_dir, str(tmp_path), batches=3)
    result = resumable_catalog_load(spark, awkward_dir, str(tmp_path), batches=1)

    assert_same_rows(result, query_statement(awkward_dir, "resumable_catalog_load"))
    assert len(list(tmp_path.glob("finished_batches/*.json"))) == 3
    rejected_rows = rows_of(spark.read.parquet(f"{tmp_path}/rejected_cards"))
    assert {row["reason"] for row in rejected_rows} == {
        "unknown_shop",
        "read_error",
        "unknown_run",
    }
    assert len({row["card_id"] for row in rejected_rows}) == len(rejected_rows)


def test_incremental_load_rewrites_only_affected_partitions(
    spark, data_folder, tmp_path
):
    second_run_at = NOON + timedelta(hours=2)
    runs = [
        dict(run_id=1, category_id=1, started_at=NOON),
        dict(run_id=2, category_id=1, started_at=second_run_at),
    ]
    cards = [card(1), card(2, "pelko")]
    resumable_catalog_load(
        spark, data_folder(raw_cards=cards, crawl_runs=runs), str(tmp_path)
    )
    unaffected_partition = tmp_path / "catalog/crawl_date=2025-03-03/source=pelkomart"
    mtimes_before = get_parquet_mtimes(unaffected_partition)

    updated_dir = data_folder(
        raw_cards=[*cards, card(3, run_id=2, landed_at=second_run_at)], crawl_runs=runs
    )
    assert sorted(
        row.card_id
        for row in resumable_catalog_load(spark, updated_dir, str(tmp_path)).collect()
    ) == [2, 3]
    assert mtimes_before and get_parquet_mtimes(unaffected_partition) == mtimes_before


def test_rekeyed_catalog_matches_full_rebuild_with_all_rules(
    spark, awkward_dir, tmp_path
):
    brand_rule_rekey(spark, awkward_dir, str(tmp_path))
    columns = ["card_id", *CATALOG_COLUMNS]
    expected = query_statement(
        awkward_dir, "distinct_cards", f"SELECT {', '.join(columns)} FROM result"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/catalog").select(columns), expected
    )

"""Tests that wide rows incur minimal shuffle and storage, and data per task stays bounded."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfline.operators.catalog import CatalogRules
from shelfline.plans.loads.daily_catalog import resumable_catalog_load
from shelfline.plans.loads.listing_master import ListingMaster
from shelfline.plans.loads.restatement import late_card_restatement
from shelfline.plans.quality.brand_rules import brand_rule_rekey
from shelfline.sinks.state import JobState
from shelfline.sources import tables as input_tables
from shelfline.storage import size_in_bytes
from tests.tables import NOON, assert_same_rows, card, make_brand_rule, query_statement


@pytest.fixture(scope="module")
def two_days(data_folder):
    def make_card(card_id):
        timestamp = NOON + timedelta(days=card_id % 2)
        time_fields = dict(
            crawl_date=timestamp.date(), fetched_at=timestamp, landed_at=timestamp
        )
        name = f"Bia {'abc'[card_id % 3]} {card_id % 10}ml"
        return card(card_id, name=name, price_text_a=f"{90 - card_id}đ", **time_fields)

    return data_folder(
        raw_cards=[*map(make_card, range(60)), make_card(7)],
        crawl_runs=[dict(run_id=1, category_id=1, started_at=NOON)],
        brand_rules=[
            make_brand_rule(1, "bia a"),
            make_brand_rule(2, "5ml", added_on=NOON.date()),
        ],
    )


def force_ten_tasks(spark, monkeypatch, data_dir):
    size = size_in_bytes(spark, input_tables.table_path(data_dir, "raw_cards"))
    monkeypatch.setattr(input_tables, "STORED_BYTES_PER_TASK", size // 9)


def test_closing_cards_use_zstd_and_scale_bucket_count(
    spark, two_days, tmp_path, monkeypatch
):
    force_ten_tasks(spark, monkeypatch, two_days)
    restatement_log = late_card_restatement(spark, two_days, str(tmp_path))
    assert_same_rows(
        restatement_log, query_statement(two_days, "late_card_restatement")
    )
    assert JobState(spark, str(tmp_path)).buckets == 10
    file_metadata = map(pq.read_metadata, tmp_path.glob("closing_cards/*/*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


@pytest.fixture
def catalog_shuffles(monkeypatch):
    """Record the number of card row shuffles in each write to the ``catalog`` table."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def count_shuffles(node):
        if not re.search(r"\bcard_id#", node.output().toString()):
            return 0
        children = map(node.children().apply, range(node.children().size()))
        return (node.nodeName() == "Exchange") + sum(map(count_shuffles, children))

    def spy_write(writer, path, *options):
        if path.endswith("/catalog"):
            plan = writer._df._jdf.queryExecution().executedPlan()
            is_adaptive = plan.nodeName() == "AdaptiveSparkPlan"
            shuffle_counts.append(
                count_shuffles(plan.executedPlan() if is_adaptive else plan)
            )
        original_write(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return shuffle_counts


def test_rekeying_shuffles_each_card_once(
    spark, no_broadcast, two_days, catalog_shuffles
):
    expected = query_statement(two_days, "brand_rule_rekey")
    assert_same_rows(brand_rule_rekey(spark, two_days), expected)
    assert expected and catalog_shuffles == [1, 0]


def test_initial_load_derives_bucket_count_from_input_size(
    spark, two_days, tmp_path, monkeypatch
):
    force_ten_tasks(spark, monkeypatch, two_days)
    master = ListingMaster(spark, str(tmp_path), CatalogRules.read(spark, two_days))
    assert master.read().isEmpty()
    assert_same_rows(
        master.catch_up(two_days), query_statement(two_days, "listing_upsert")
    )

    resumed_state = JobState(spark, str(tmp_path))
    configured_state = JobState(spark, f"{tmp_path}/new", buckets=3)
    for state in (resumed_state, configured_state):
        state.expect(1 << 30)
    assert (resumed_state.buckets, configured_state.buckets) == (10, 3)


def test_staged_batch_loads_into_catalog_without_shuffle(
    spark, two_days, catalog_shuffles
):
    loaded_df = resumable_catalog_load(spark, two_days, batches=1)
    assert_same_rows(loaded_df, query_statement(two_days, "resumable_catalog_load"))
    assert catalog_shuffles == [0] and len(loaded_df.inputFiles()) == 2

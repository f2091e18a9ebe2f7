"""Test that Arrow batches of pages are limited to a few megabytes. All HTML is synthetic."""

import functools

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from shelfline.plans.crawl.pages import page_counts
from shelfline.plans.crawl.rejects import rejected_cards
from shelfline.plans.crawl.repair import redesigned_page_cards
from shelfline.sources import tables as input_tables
from tests.tables import NOON, make_page
from tests.test_pages import make_shelf_html, make_tile_html

PAGE_COUNT = 120
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def heavy_pages(data_folder):
    html = f"<script>{'x' * 100_000}</script>{make_shelf_html(make_tile_html('bia', '9đ'))}"
    pages = [make_page(page_id, "tamzi", html) for page_id in range(PAGE_COUNT)]
    run = dict(run_id=1, category_id=1, started_at=NOON, sources=["tamzi"])
    return data_folder(landed_pages=pages, redesign_pages=pages, crawl_runs=[run])


@pytest.fixture
def batch_megabytes(spark, monkeypatch):
    """Record the size in MB of each batch sent to a worker when one task reads all pages."""

    class ListAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return []

        def addInPlace(self, first, second):
            return first + second

    sizes = spark.sparkContext.accumulator([], ListAccumulatorParam())
    original_arrow_udf = arrow_udf

    def record_batch_size(batch):
        sizes.add([sum(column.nbytes for column in batch) / 1e6])
        return batch

    def make_instrumented_udf(func, result_type):
        wrapper = functools.wraps(func)(
            lambda batches: func(map(record_batch_size, batches))
        )
        return original_arrow_udf(wrapper, result_type)

    monkeypatch.setattr(F, "arrow_udf", make_instrumented_udf)
    monkeypatch.setattr(input_tables, "SMALLEST_SPLIT_BYTES", 0)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield sizes
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def assert_batch_sizes_bounded(batch_megabytes):
    assert sum(batch_megabytes.value) > 12 and max(batch_megabytes.value) < 5


def test_redesigned_page_cards_limits_batch_size(spark, heavy_pages, batch_megabytes):
    assert redesigned_page_cards(spark, heavy_pages).count() == PAGE_COUNT
    assert_batch_sizes_bounded(batch_megabytes)


def test_page_counts_limits_batch_size(spark, heavy_pages, batch_megabytes):
    assert [row.cards_found for row in page_counts(spark, heavy_pages).collect()] == [
        1
    ] * PAGE_COUNT
    assert_batch_sizes_bounded(batch_megabytes)


def test_configured_batch_limit_is_not_overridden(spark, heavy_pages, batch_megabytes):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    assert len(page_counts(spark, heavy_pages).collect()) == PAGE_COUNT
    assert (
        spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m" and max(batch_megabytes.value) < 2
    )


def test_rejected_cards_limits_batch_size(spark, heavy_pages, batch_megabytes):
    assert rejected_cards(spark, heavy_pages).isEmpty()
    assert_batch_sizes_bounded(batch_megabytes)


@pytest.mark.parametrize("job", [page_counts, rejected_cards, redesigned_page_cards])
def test_batch_limit_applies_to_non_active_session(
    spark, heavy_pages, batch_megabytes, monkeypatch, job
):
    other_session = spark.newSession()
    monkeypatch.setattr(SparkSession, "active", lambda: spark)
    job(other_session, heavy_pages).collect()
    assert_batch_sizes_bounded(batch_megabytes)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None

"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from shelfline.operators.arrivals import ArrivalBatch
from shelfline.operators.catalog import CatalogRules
from shelfline.plans.catalog.exports import read_shop_records
from shelfline.plans.comparison.offers import key_match
from shelfline.plans.comparison.volumes import best_litre_prices
from shelfline.plans.crawl.health import selector_health
from shelfline.plans.crawl.pages import page_cards, page_counts
from shelfline.plans.history.prices import price_changes
from shelfline.plans.quality.codes import code_collisions
from shelfline.schemas import CATALOG_COLUMNS
from shelfline.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_catalog_plan_has_no_shuffle_or_python_udf(spark, sample_dir, plan):
    catalog_df = CatalogRules.read(spark, sample_dir).accept(
        read_table(spark, sample_dir, "raw_cards")
    )
    plan_text = plan(catalog_df.select(*CATALOG_COLUMNS))
    assert "Exchange" not in parse_plan_operators(plan_text)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join(parse_plan_operators(plan_text))
    )
    assert "PushedFilters: [IsNull(error)" in plan_text


def test_aggregations_prune_unused_columns_and_expressions(spark, sample_dir, plan):
    offers_plan = plan(key_match(spark, sample_dir))
    prices_plan = plan(price_changes(spark, sample_dir))
    for plan_text in (offers_plan, prices_plan):
        assert not re.search("ReadSchema: .*(href|note_text|old_price_text)", plan_text)
        assert plan_text.count("array_min(transform(") == 1
        assert (
            "Aggregate"
            in " ".join(parse_plan_operators(plan_text)).partition("Exchange")[0]
        )
    assert (offers_plan.count("sha1("), prices_plan.count("sha1(")) == (0, 1)


@pytest.mark.parametrize("job", [page_cards, page_counts, selector_health])
def test_each_page_is_parsed_once(spark, sample_dir, plan, job):
    assert plan(job(spark, sample_dir)).count("read_pages(") == 1


def test_shop_and_batch_filters_are_pushed_down(spark, sample_dir, plan):
    assert "EqualTo(shop,pelko)" in plan(read_shop_records(spark, sample_dir, "pelko"))
    assert "GreaterThan(landed_at" in plan(
        ArrivalBatch(0, 1).rows_of(read_table(spark, sample_dir, "raw_cards"))
    )


def test_top_offers_are_limited_before_shuffle(spark, sample_dir, plan):
    assert (
        parse_plan_operators(plan(best_litre_prices(spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_only_colliding_cards_are_expanded_for_distinct_counts(spark, sample_dir, plan):
    operator_order = " ".join(
        parse_plan_operators(plan(code_collisions(spark, sample_dir)))
    )
    assert re.search("Window .*Filter .*Expand", operator_order)

"""Tests comparing approximate and model-fitting jobs against exact brute-force results."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from shelfline.plans.comparison.levels import shop_price_levels
from shelfline.plans.comparison.tiers import price_tiers
from shelfline.plans.estimates.overview import approx_listing_counts
from shelfline.plans.matching.nearest import (
    approx_nearest_listing,
    find_nearest_listings,
)
from shelfline.session import setting
from tests.tables import rows_of, query_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_listing_counts_are_within_tolerance(spark, data_dir):
    cards = query_statement(
        data_dir,
        "accepted_cards",
        "SELECT shop, code, product_key, crawl_date AS day,"
        " date_trunc('week', crawl_date)::DATE AS week,"
        " min(crawl_date) OVER () AS total FROM result WHERE normalized_name != ''",
    )
    groups = defaultdict(list)
    for row, period in itertools.product(cards, ("day", "week", "total")):
        for shop in (row["shop"], "(all)"):
            groups[shop, period, row[period]].append(row)
    estimates = {
        tuple(row[:3]): row[3:]
        for row in approx_listing_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        exact_counts = tuple(
            len({row[name] for row in rows}) for name in ("code", "product_key")
        )
        assert estimates[key] == pytest.approx(exact_counts, rel=0.05)


def test_approx_nearest_listing_has_high_recall(spark, data_dir):
    listings = query_statement(
        data_dir,
        "daily_prices",
        "SELECT DISTINCT code, shop, normalized_name FROM result",
    )
    shops = {row["code"]: row["shop"] for row in listings}
    trigrams = {
        row["code"]: set(zip(*(row["normalized_name"][offset:] for offset in range(3))))
        for row in listings
    }

    def similarity(a, b):
        return (
            len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
            if shops[a] != shops[b] and trigrams[a]
            else 0
        )

    rows = approx_nearest_listing(spark, data_dir).collect()
    match_scores = {row.code: row.similarity for row in rows}
    assert len(match_scores) == len(rows)
    assert all(
        0.6 <= row.similarity == similarity(row.code, row.match_code) for row in rows
    )
    best_scores = {
        code: max(similarity(code, other) for other in trigrams) for code in trigrams
    }
    assert (
        np.mean(
            [
                match_scores.get(code, 0) >= score - 0.05
                for code, score in best_scores.items()
                if score >= 0.7
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    ("copies", "batch_rows"), [(12_000, "100"), (200_000, "10000")]
)
def test_finds_cross_shop_match_despite_many_near_duplicates_in_one_shop(
    spark, uncoalesced, copies, batch_rows
):
    rows = [
        (f"a{i}", "a", f"thung 24 lon bia co bac amber hill 330ml {i}")
        for i in range(copies)
    ]
    rows += [
        ("b", "b", "thung 24 lon bia co bac amber hill 330ml"),
        ("c", "c", "ab"),
        ("d", "d", "ab"),
    ]
    listings = spark.createDataFrame(
        rows, "code STRING, shop STRING, normalized_name STRING"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        matches = {
            row.code: row.match_code
            for row in find_nearest_listings(listings).collect()
        }
    assert matches.keys().isdisjoint("cd")
    assert list(matches.values()).count("b") == copies


def test_price_levels_have_zero_mean_residual_per_shop_day(spark, data_dir):
    offers = query_statement(
        data_dir, "shop_offers", "SELECT * FROM result WHERE best_price < 10000000"
    )
    levels = {
        (row.shop, row.crawl_date): row
        for row in shop_price_levels(spark, data_dir).collect()
    }
    log_prices_by_product = defaultdict(dict)
    residuals = defaultdict(list)
    for offer in offers:
        shop_day = offer["shop"], offer["crawl_date"]
        log_prices_by_product[offer["product_key"]][shop_day] = np.log(
            offer["best_price"] / levels[shop_day].price_level
        )
    for adjusted_log_prices in log_prices_by_product.values():
        for shop_day, value in adjusted_log_prices.items():
            residuals[shop_day].append(
                value - np.mean(list(adjusted_log_prices.values()))
            )
    assert {shop_day: len(values) for shop_day, values in residuals.items()} == {
        shop_day: row.offers for shop_day, row in levels.items()
    }
    assert max(abs(np.mean(values)) for values in residuals.values()) < 1e-8
    assert abs(np.log([row.price_level for row in levels.values()]).mean()) < 1e-8


def test_tiers_are_ordered_ranges_of_median_litre_prices(spark, data_dir):
    medians = query_statement(
        data_dir,
        "shop_offers",
        "SELECT product_key, quantile_disc(1000 * best_price"
        " / (number * if(capacity LIKE '%cl', 10, 1) * packing::INT), 0.5) AS median"
        " FROM (SELECT *, try_cast(capacity[:-3] AS BIGINT) AS number FROM result)"
        " WHERE best_price < 10000000 AND number BETWEEN 1 AND 99999 GROUP BY product_key",
    )
    rows = sorted(
        rows_of(price_tiers(spark, data_dir)), key=lambda row: row["litre_price"]
    )
    assert {row["product_key"]: row["litre_price"] for row in rows} == pytest.approx(
        {row["product_key"]: row["median"] for row in medians}
    )
    tiers = [
        (tier, list(members))
        for tier, members in itertools.groupby(rows, key=lambda row: row["tier"])
    ]
    assert [tier for tier, _ in tiers] == [1, 2, 3, 4]
    for _, members in tiers:
        geometric_mean = np.exp(np.log([row["litre_price"] for row in members]).mean())
        assert all(
            row["tier_price"] == pytest.approx(geometric_mean) for row in members
        )

"""Tests for the ML models: holdout metrics, data leakage and scoring with a saved model."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfline.learning.brands import BrandModel, learned_brand
from shelfline.learning.features import item_count, item_millilitres, strip_measurements
from shelfline.learning.matches import learned_match, score_pairs
from shelfline.learning.prices import (
    learned_price_model,
    train_price_model,
    with_expected_price,
)
from shelfline.learning.promotions import forecast_discounts, promotion_forecast
from shelfline.operators.reductions import read_closing_prices
from tests.tables import read_rows, make_brand_rule, query_statement


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def test_lenient_size_parsing(spark):
    expected_sizes = {
        "Bia Pils 6% lon 0.355L": (355, 1),
        "Bia 7172 4,8 % thùng 18x35.5 CL": (355, 18),
        "Lốc 06 chai 1 lít": (1000, 6),
        "Bia 12 Classic 330 ml x24": (330, 24),
        "Bia IPA, 24": (None, 24),
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected_sizes], "name STRING"
    )
    parsed_df = names_df.select(
        "name",
        item_millilitres(names_df.name),
        item_count(strip_measurements(names_df.name)),
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected_sizes


def test_brand_model(spark, sample_dir, data_folder, tmp_path):
    labels = read_rows(sample_dir, "brand_labels")
    predictions = dict(
        learned_brand(spark, sample_dir, str(tmp_path)).drop("holdout").collect()
    )
    holdout_rows = [
        row for row in labels if row["holdout"] and row["reviewed_brand"] is not None
    ]
    accuracy = np.mean(
        [predictions[row["label_id"]] == row["reviewed_brand"] for row in holdout_rows]
    )
    assert len(predictions) == len(labels)
    assert set(predictions.values()) <= {
        "",
        *(row["brand"] for row in read_rows(sample_dir, "brand_rules")),
    }
    assert accuracy >= 0.9
    assert read_report(tmp_path)["accuracy"] == pytest.approx(accuracy)

    corrupted_labels = [
        {**row, "reviewed_brand": "Velmork"} if row["holdout"] else row
        for row in labels
    ]
    assert (
        dict(
            learned_brand(spark, data_folder(brand_labels=corrupted_labels))
            .drop("holdout")
            .collect()
        )
        == predictions
    )

    # Synthetic misspellings.
    unseen_examples = {
        "BIA SOC DOM lon": "Sóc Đỏm",
        "Bia Vel mork 330ml": "Velmork",
        "Velmrk Noir": "Velmork Noir",
        "": "",
        "ビ": "",
    }
    names_df = spark.createDataFrame(
        [(name,) for name in unseen_examples], "name STRING"
    )
    assert (
        dict(BrandModel.load(spark, f"{tmp_path}/model").predict(names_df).collect())
        == unseen_examples
    )


def test_brand_model_learns_alias_from_labels_alone(spark, data_folder):
    examples = [(f"bia squirrel {i}", "Sóc Đỏm") for i in range(9)]
    examples += [(f"bia house {i}", "") for i in range(9)]
    labels = [
        dict(label_id=i, name=name, reviewed_brand=brand, holdout=name.endswith("0"))
        for i, (name, brand) in enumerate(examples)
    ]
    predictions = (
        learned_brand(spark, data_folder(brand_labels=labels))
        .orderBy("label_id")
        .collect()
    )
    assert [row.predicted_brand for row in predictions] == [
        brand for _, brand in examples
    ]


def test_match_model(spark, sample_dir, data_folder, tmp_path):
    pairs = read_rows(sample_dir, "match_labels")
    rows = learned_match(spark, sample_dir, str(tmp_path)).collect()
    scores = {row.pair_id: row.score for row in rows}
    positive_scores, negative_scores = (
        [
            scores[pair["pair_id"]]
            for pair in pairs
            if pair["holdout"] and pair["same_product"] is label
        ]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert len(rows) == len(pairs)
    assert all(
        0 <= row.score <= 1 and row.is_match == (row.score >= 0.5) for row in rows
    )
    assert roc_auc >= 0.9
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(roc_auc, abs=0.005)

    swapped_pairs = [
        {**pair, "name_a": pair["name_b"], "name_b": pair["name_a"]}
        | ({"same_product": True} if pair["holdout"] else {})
        for pair in pairs
    ]
    rerun_df = learned_match(spark, data_folder(match_labels=swapped_pairs)).select(
        "pair_id", "score"
    )
    assert dict(rerun_df.collect()) == pytest.approx(scores, abs=1e-9)

    unseen_pairs = [
        ("Thùng 24 lon Cò Bạc Amber 330ml", name_b)
        for name_b in ("Bia Co Bac Ambr, 24 x 0.33L", "", "Kelmar 1L")
    ]
    model = PipelineModel.load(f"{tmp_path}/model")
    scored_df = score_pairs(
        spark.createDataFrame(unseen_pairs, "name_a STRING, name_b STRING"), model
    )
    assert [row.is_match for row in scored_df.collect()] == [True, False, False]


def test_price_model(spark, sample_dir, data_folder, tmp_path):
    rows = learned_price_model(spark, sample_dir, str(tmp_path)).collect()
    latest_prices = query_statement(
        sample_dir,
        "daily_prices",
        "SELECT code, arg_max(price_after_promotion, crawl_date) AS price FROM result"
        " WHERE brand != '' AND capacity != '' GROUP BY code",
    )
    assert sorted((row.code, row.actual_price) for row in rows) == sorted(
        tuple(row.values()) for row in latest_prices
    )
    assert all(row.holdout == (row.code[-1] in "0123") for row in rows)
    assert (
        np.median(
            [
                abs(np.log(row.expected_price / row.actual_price))
                for row in rows
                if row.holdout
            ]
        )
        <= 0.2
    )

    holdout_rows = query_statement(
        sample_dir,
        "accepted_cards",
        "SELECT card_id FROM result WHERE code[-1] < '4' AND price_after_promotion > 0",
    )
    holdout_ids = {row["card_id"] for row in holdout_rows}
    cards = [
        {**row, "price_text_a": "7đ"} if row["card_id"] in holdout_ids else row
        for row in read_rows(sample_dir, "raw_cards")
    ]
    rerun_df = learned_price_model(spark, data_folder(raw_cards=cards)).select(
        "code", "expected_price"
    )
    assert dict(rerun_df.collect()) == pytest.approx(
        {row.code: row.expected_price for row in rows}
    )

    unseen_df = spark.createDataFrame(
        [("new", "Lốc 6 lon Kelmar 330ml", "Kelmar")],
        "shop STRING, name STRING, brand STRING",
    )
    assert (
        50_000
        < with_expected_price(unseen_df, PipelineModel.load(f"{tmp_path}/model"))
        .first()
        .expected_price
        < 400_000
    )


def test_price_model_learns_premium_brand_but_ignores_outlier(spark):
    rows = [("a", "Bia Thuong 330ml", "Thuong", 15_000)] * 60
    rows += [("a", "Bia Quy 330ml", "Quy", 300_000)] * 10
    rows += [("a", "Bia Thuong 330ml", "Thuong", 10**15)]
    listings_df = spark.createDataFrame(rows, ["shop", "name", "brand", "actual_price"])
    predictions_df = with_expected_price(listings_df, train_price_model(listings_df))
    predicted_prices = dict(predictions_df.select("brand", "expected_price").collect())
    assert predicted_prices == pytest.approx(
        {"Thuong": 15_000, "Quy": 300_000}, rel=0.15
    )


def test_brand_model_recognizes_long_multiword_brand(spark, data_folder):
    # The brand is fictional.
    brand = "Nha May Bia Song Lam Xua"
    labels = [
        dict(label_id=i, name=f"{brand} {i}", reviewed_brand=brand, holdout=i > 2)
        for i in range(4)
    ]
    predictions_df = learned_brand(
        spark, data_folder(brand_rules=[make_brand_rule(1, brand)], brand_labels=labels)
    )
    assert [row.predicted_brand for row in predictions_df.collect()] == [brand] * 4


def test_price_model_predicts_finite_prices_for_extreme_sizes(spark, awkward_dir):
    prices = [
        row.expected_price for row in learned_price_model(spark, awkward_dir).collect()
    ]
    assert prices and all(0 < price < float("inf") for price in prices)


def test_promotion_forecast(spark, sample_dir, data_folder, tmp_path):
    rows = promotion_forecast(spark, sample_dir, str(tmp_path)).collect()
    probabilities = {(row.code, row.crawl_date): row.chance for row in rows}
    listing_days = query_statement(
        sample_dir,
        "daily_prices",
        "SELECT code, crawl_date, price > price_after_promotion AS discounted,"
        " lag(discounted) OVER (PARTITION BY code ORDER BY crawl_date) AS was"
        " FROM result QUALIFY was IS NOT NULL",
    )
    holdout_start = max(day["crawl_date"] for day in listing_days) - timedelta(days=6)
    assert sorted(tuple(row[:4]) for row in rows) == sorted(
        (
            day["code"],
            day["crawl_date"],
            day["crawl_date"] >= holdout_start,
            day["discounted"],
        )
        for day in listing_days
    )
    baseline_brier_score = np.mean(
        [
            day["discounted"] != day["was"]
            for day in listing_days
            if day["crawl_date"] >= holdout_start
        ]
    )
    assert (
        np.mean([(row.chance - row.discounted) ** 2 for row in rows if row.holdout])
        <= 0.9 * baseline_brier_score
    )

    closing_prices_df = read_closing_prices(
        spark, sample_dir, "shop", "price", "price_after_promotion"
    )
    saved_model_rows = forecast_discounts(
        closing_prices_df, PipelineModel.load(f"{tmp_path}/model")
    ).collect()
    assert {
        (row.code, row.crawl_date): row.chance for row in saved_model_rows
    } == pytest.approx(probabilities)

    cards = [
        {**row, "old_price_text": None} if row["crawl_date"] >= holdout_start else row
        for row in read_rows(sample_dir, "raw_cards")
    ]
    rerun_rows = promotion_forecast(spark, data_folder(raw_cards=cards)).collect()
    assert all(
        row.chance == pytest.approx(probabilities[row.code, row.crawl_date])
        for row in rerun_rows
        if row.crawl_date <= holdout_start
    )

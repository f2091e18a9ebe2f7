"""Forecast whether a listing will be discounted on its next crawl date.

Promotions tend to start on certain weekdays and have typical durations. Each feature is therefore
crossed with the previous discount state, so the model learns starts and ends separately.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from shelfline.learning.classifier import train_classifier, with_probability
from shelfline.operators.catalog import IS_DISCOUNTED
from shelfline.operators.reductions import LISTING_WINDOW, read_closing_prices
from shelfline.session import checkpoint, default_output_dir
from shelfline.sinks.reports import report

HOLDOUT_DAYS = 7

_PRIOR_DAYS_WINDOW = (
    f"OVER ({LISTING_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_LAST_CHANGE_DATE = (
    f"max(if(discounted != was_discounted, crawl_date, NULL)) {_PRIOR_DAYS_WINDOW}"
)
_FEATURES = {
    "by_shop": "shop",
    "by_pause": "pause",
    "by_weekday": "weekday(crawl_date), least(pause, 3)",
    "by_age": f"least(coalesce(datediff(crawl_date, {_LAST_CHANGE_DATE}), 0), 15), least(pause, 3)",
    "by_habit": f"round(4 * avg(int(discounted)) {_PRIOR_DAYS_WINDOW}),"
    f" least(count(*) {_PRIOR_DAYS_WINDOW} div 4, 3)",
}


def with_history_features(closing_prices: DataFrame) -> DataFrame:
    """Build date and history features for closing prices, dropping each listing's first row."""
    return (
        closing_prices.selectExpr(
            "code",
            "crawl_date",
            "shop",
            f"{IS_DISCOUNTED} AS discounted",
            f"lag({IS_DISCOUNTED}) OVER ({LISTING_WINDOW}) AS was_discounted",
            f"least(datediff(crawl_date, lag(crawl_date) OVER ({LISTING_WINDOW})), 7) AS pause",
        )
        .selectExpr(
            "*",
            *[
                f"concat_ws(' ', was_discounted, {exprs}) AS {name}"
                for name, exprs in _FEATURES.items()
            ],
        )
        .where("was_discounted IS NOT NULL")
    )


def forecast_discounts(closing_prices: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict each row's discount probability as ``chance``.

    To forecast a future date, append rows with null prices for that date.
    """
    return with_probability(
        with_history_features(closing_prices), model, "chance"
    ).select("code", "crawl_date", "chance")


def promotion_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's discounts from its history, holding out the last seven days."""
    output_dir = output_dir or default_output_dir(spark, "promotion_forecast")
    closing_prices = checkpoint(
        read_closing_prices(spark, data_dir, "shop", "price", "price_after_promotion")
    )
    cutoff_date = closing_prices.select(
        date_sub(F.max("crawl_date"), HOLDOUT_DAYS)
    ).scalar()
    examples = checkpoint(
        with_history_features(closing_prices).withColumn(
            "holdout", col("crawl_date") > cutoff_date
        )
    )
    model = train_classifier(
        examples.where("NOT holdout"), list(_FEATURES), "discounted", shrinkage=3
    )
    model.write().overwrite().save(f"{output_dir}/model")
    predictions = with_probability(examples, model, "chance")
    metrics = predictions.where("holdout").selectExpr(
        "count(*) AS held_out",
        "avg(pow(chance - int(discounted), 2)) AS squared_error",
        "avg(int(discounted != was_discounted)) AS squared_error_of_repeating",
    )
    report(spark, output_dir, **metrics.first().asDict())
    return predictions.select("code", "crawl_date", "holdout", "discounted", "chance")

"""Predict a listing's expected price from its shop and name.

The model is a robust ridge regression on log price per litre. Unseen brands and words contribute
nothing, so such listings fall back to the typical price for their size and shop.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, substring

from shelfline.functions.names import product_words
from shelfline.learning.classifier import fit_without_summary
from shelfline.learning.features import item_count, item_millilitres, strip_measurements
from shelfline.operators.catalog import IS_COMPARABLE
from shelfline.operators.reductions import read_current_listings
from shelfline.session import checkpoint, default_output_dir
from shelfline.sinks.reports import report

NUM_HASH_FEATURES = 1 << 16
DEFAULT_ITEM_ML = 330

# Cauchy weight scales for iteratively reweighted least squares: a row whose log residual from the
# previous fit equals the scale gets half weight. This downweights misparsed prices while still
# fitting expensive listings that share a brand or word.
RESIDUAL_SCALES = (2.0, 0.5)

# Fallback price in VND per litre when there is no training data.
PRIOR_LITRE_PRICE = 60_000

# Codes end in a hash digit, so these suffixes give a deterministic 25% holdout set.
HOLDOUT_CODE_SUFFIXES = ("0", "1", "2", "3")


def _with_price_features(listings: DataFrame) -> DataFrame:
    items = item_count(col("wording"))
    item_ml = coalesce(item_millilitres(col("name")), lit(DEFAULT_ITEM_ML))
    categorical_terms = expr(
        "array('shop=' || shop, 'brand=' || brand, 'items=' || items, 'ml=' || item_ml)"
    )
    return (
        listings.withColumn("wording", strip_measurements(col("name")))
        .withColumns({"items": items, "item_ml": item_ml})
        .withColumns(
            {
                "litres": expr("items * item_ml / 1000"),
                "terms": concat(categorical_terms, product_words(col("wording"))),
            }
        )
    )


def train_price_model(listings: DataFrame) -> PipelineModel:
    """Train on materialized listings with ``shop``, ``name``, ``brand`` and ``actual_price``."""
    examples = checkpoint(
        _with_price_features(listings).selectExpr(
            "terms", "ln(actual_price / litres) AS label"
        )
    )
    median_label = examples.selectExpr("median(round(label, 1))").scalar()
    prior = listings.sparkSession.range(1, numPartitions=1).selectExpr(
        "array()", f"ln({PRIOR_LITRE_PRICE})"
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    training = hasher.transform(examples.union(prior))
    # The L2 penalty acts as one pseudo-observation per term in which that term has no effect.
    ridge = LinearRegression(
        regParam=1 / (examples.count() + 1),
        standardization=False,
        maxIter=25,
        weightCol="weight",
    )
    fitted = training.withColumn("prediction", coalesce(median_label, "label"))
    for scale in RESIDUAL_SCALES:
        weight = f"1 / (1 + pow((label - prediction) / {scale}, 2)) AS weight"
        regression = fit_without_summary(
            ridge, fitted.selectExpr("features", "label", weight)
        )
        fitted = regression.transform(training)
    return PipelineModel([hasher, regression])


def with_expected_price(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``expected_price`` to listings with ``shop``, ``name`` and ``brand``."""
    predictions = model.transform(_with_price_features(listings))
    return predictions.selectExpr(
        *listings.columns, "exp(prediction) * litres AS expected_price"
    )


def learned_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a price model and score each listing to detect overpricing and underpricing."""
    output_dir = output_dir or default_output_dir(spark, "learned_price_model")
    listings = checkpoint(
        read_current_listings(
            spark,
            data_dir,
            "shop",
            "name",
            "brand",
            "capacity",
            "price_after_promotion",
        )
        .where(IS_COMPARABLE)
        .withColumnRenamed("price_after_promotion", "actual_price")
        .withColumn("holdout", substring("code", -1, 1).isin(*HOLDOUT_CODE_SUFFIXES))
    )
    model = train_price_model(listings.where("NOT holdout"))
    model.write().overwrite().save(f"{output_dir}/model")
    predictions = with_expected_price(listings, model)
    metrics = predictions.where("holdout").selectExpr(
        "count(*) AS held_out",
        "percentile_approx(abs(ln(expected_price / actual_price)), 0.5) AS median_log_error",
    )
    report(spark, output_dir, **metrics.first().asDict())
    return predictions.select(
        "code", "shop", "holdout", "actual_price", "expected_price"
    )

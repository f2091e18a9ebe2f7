"""Logistic regression on named feature columns, shared by all binary classifiers here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from shelfline.session import checkpoint

NUM_HASH_FEATURES = 1 << 12


def fit_without_summary(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model and drop its training summary so that it can be serialized to executors.

    The summary references the session, which Spark 4.1 cannot serialize once any job has used an
    ``Observation`` in it.
    """
    model = estimator.fit(examples)
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str, shrinkage: float = 0.5
) -> PipelineModel:
    """Train a binary classifier to predict the SQL condition ``label``.

    Numeric features are treated as continuous and all others as categorical. Duplicate examples are
    collapsed into one weighted row, so each iteration scans few rows. One example with null
    features is added per class to keep the model well defined when a class is missing.
    ``shrinkage`` is the L2 penalty on the total loss, so its effect decreases with more examples.
    """
    labelled_df = examples.selectExpr(*features, f"double({label}) AS label")
    prior_df = examples.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, count)"
    )
    weighted_df = labelled_df.groupBy(labelled_df.columns).count()
    train_df = checkpoint(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=shrinkage / train_df.selectExpr("sum(count)").first()[0],
        standardization=False,
        maxIter=25,
    )
    return PipelineModel(
        [hasher, fit_without_summary(regression, hasher.transform(train_df))]
    )


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )

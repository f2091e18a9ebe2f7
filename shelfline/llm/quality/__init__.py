"""An interpretable quality classifier with a lookup table per text signal and per signal pair.

``signals`` extracts features from full texts, ``boosting`` fits the tables of the ``additive``
model, and ``classifier`` handles training, scoring and explanations on Spark.
"""

"""Filter on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter like ``df.where(condition)``, but evaluate each derived column only once.

    Catalyst pushes a plain filter below the projections that define its columns by inlining their
    expressions, so each name would be parsed twice. Exploding a single-element or null array keeps
    the same rows and is not pushed down. Filters on stored columns should use ``where`` so that
    they are pushed down to the scan.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    return df.withColumn("_kept", explode(when(predicate, array(lit(True))))).drop(
        "_kept"
    )

"""Joins that use a Bloom filter to reduce shuffle volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shelfline.llm.batches import column
from shelfline.operators.bloom import BloomFilterSpec


def build_bloom_predicate(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate testing whether ``key`` is in ``lookup_df``, with no false negatives."""
    key_col = column(key).cast(lookup_df.schema[key].dataType)
    return BloomFilterSpec.for_keys(lookup_df.count()).may_be_among(lookup_df, key_col)


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or anti join, shuffling only the rows of ``df`` that may have a match.

    Use this when ``df`` is wide and few rows match. ``lookup_df`` should be materialized: it is
    read several times, and materializing lets adaptive execution split skewed join keys. It is
    never broadcast, because position arrays take many times their on-disk size in memory.
    """
    may_match = build_bloom_predicate(lookup_df, key)
    joined = df.where(may_match).join(lookup_df.hint("merge"), key, how)
    if how == "inner":
        return joined
    return df.where(~may_match).unionByName(joined, allowMissingColumns=True)

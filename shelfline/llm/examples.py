"""Deterministic, size-limited sampling of texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftrightunsigned, xxhash64


def sample_texts(texts: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` of the distinct ``ids`` by hash and join them to their texts.

    The ids are prefiltered to about ``2 * limit`` rows, so that each task does not send ``limit``
    rows to the global sort.
    """
    uniform_hash = shiftrightunsigned(xxhash64("id"), 11) / 2.0**53
    candidate_ids = ids.where(uniform_hash * ids.count() < 2 * limit)
    return texts.join(
        broadcast(candidate_ids.orderBy(uniform_hash, "id").limit(limit)), "id"
    )

"""Exact deduplication in two passes, with built-in functions only.

The first pass counts how often each cell of a Bloom filter is hit and keeps the cells hit twice.
In the second, a text with any other cell is certainly unique and passes without a shuffle. The
rest are grouped by SHA-256; tasks combine their own copies first, so no group is too large.

The counting filter is sharded by hash and grows with the corpus. Only its cells hit twice go into
the bounded bitmap that tasks receive, so that fills with the repeated texts, not the unique ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, sha2, struct, xxhash64

from shelfline.llm.batches import column, text_or_empty
from shelfline.operators.aggregates import summarize
from shelfline.operators.bloom import BITS_PER_KEY, BloomFilterSpec
from shelfline.session import materialize


def build_duplicate_prefilter(
    docs: DataFrame, text: Column, bits_per_key: float = BITS_PER_KEY
) -> Column:
    """A condition that holds for every text that occurs twice in ``docs``, and for few others."""
    count = docs.count()
    shape = BloomFilterSpec.for_keys(count, bits_per_key)
    cells = shape.sharded(count, bits_per_key).cells(docs, text)
    hit_twice = cells.groupBy("cell").count().where("count > 1")
    return shape.holds(materialize(shape.bitmap(hit_twice)).scalar(), text)


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """For every row: its ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with the same text, that with the largest id is kept; a null id is the smallest. Null
    and empty texts are the same. Repeated rows each count, and are all marked alike.
    """
    text = text_or_empty(text_col)
    suspect = build_duplicate_prefilter(docs, text, bits_per_key)
    digest = [
        column(id_col).cast("long").alias("id"),
        sha2(text, 256).alias("text_sha256"),
    ]
    unique = docs.where(~suspect).select(*digest)
    suspects = materialize(docs.where(suspect).select(*digest))
    groups = summarize(
        suspects, ["text_sha256"], keep_id="max(id)", group_size="count(*)"
    )
    return (
        unique.selectExpr("*", "id AS keep_id", "1L AS group_size")
        .unionByName(suspects.join(materialize(groups), "text_sha256"))
        .selectExpr(
            "id", "keep_id", "group_size", "id <=> keep_id AS kept", "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """One whole row for each text, chosen as in ``copy_groups``; ties go by the rows' content."""
    text = text_or_empty(text_col)
    suspect = build_duplicate_prefilter(docs, text, bits_per_key)
    row = struct(*map(column, docs.columns))
    last = max_by(row, struct(column(id_col), xxhash64(row.cast("string"))))
    kept = docs.where(suspect).groupBy(sha2(text, 256)).agg(last.alias("row"))
    return docs.where(~suspect).union(kept.select("row.*"))

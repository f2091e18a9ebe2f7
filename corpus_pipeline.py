"""Training data pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, including any extra columns. Null text is treated as empty, there is no limit on
text length, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.bpe import encode_texts
from shelfline.llm.chosen_path import ChosenPath
from shelfline.llm.exact_dedup import drop_exact_duplicates
from shelfline.llm.jobs import (
    SOURCE_WEIGHTS,
    fit_toxicity,
    load_tokenizer,
    read_corpus_table,
)
from shelfline.llm.mixing import mix_sources, cyclic_weights
from shelfline.llm.near_dedup import drop_near_duplicates
from shelfline.session import materialize_result


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop the rows it flags.

    Rows with a null id and duplicate rows are classified like any others. Empty texts are kept.
    """
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (null ids rank lowest)."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked if they share at least 80% of their five-word shingles. Rows with a null
    id or no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs, ChosenPath(threshold=0.8))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents zero to three times each to approximate the source weights.

    Rows are returned in mix order. Rows with no words are dropped, and a null source is treated as
    a separate source. Distinct texts are sampled independently, regardless of id. Duplicate rows
    count as one document in the sampling plan, and each is emitted the planned number of times.
    """
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS)).whole_documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id``, ``n_tokens`` and ``token_ids``."""
    tokens = encode_texts(docs, load_tokenizer())
    return tokens.selectExpr(
        "id AS doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs

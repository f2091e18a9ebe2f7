"""Corpus jobs that run each operator with production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic, quality), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id,
turn, role, text). The jobs return audit rows, with digests in place of texts; the operators they
call return the texts themselves.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from shelfline.llm.bpe import ByteBpe, encode_texts
from shelfline.llm.chosen_path import ChosenPath
from shelfline.llm.embedding_dedup import CollisionSearch, find_similar_vector_groups
from shelfline.llm.exact_dedup import find_duplicate_groups
from shelfline.llm.hard_negatives import Mining, mine_hard_negatives
from shelfline.llm.line_dedup import LineRule, drop_duplicate_lines
from shelfline.llm.mixing import mix_sources, cyclic_weights
from shelfline.llm.near_dedup import find_near_duplicate_groups
from shelfline.llm.passage_dedup import remove_duplicate_passages
from shelfline.llm.prefix_trie import PrefixTrie, build_prefix_trie
from shelfline.llm.quality.classifier import MIN_QUALITY, train_quality
from shelfline.llm.toxicity.classifier import THRESHOLD, ToxicityClassifier
from shelfline.llm.toxicity.training import train_toxicity
from shelfline.llm.url_filter import classify_urls
from shelfline.llm.warc import read_archives, write_archives
from shelfline.session import default_output_dir
from shelfline.sources.tables import ensure_parallelism, table_path

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# (host, path prefix, verdict)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Advertising, adult, gambling and spam domains, blocked when no URL rule matches.
BLOCKED_DOMAINS = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning by id if it is too small to use all cores."""
    path = table_path(data_dir, name)
    return ensure_parallelism(spark.read.parquet(path), path)


def held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the 20% of documents held out from training."""
    return expr("crc32(binary(string(doc_id))) % 5 <=> 0")


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityClassifier:
    """Train a toxicity classifier on the training split of ``docs`` and their labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity(docs.where(~held_out()), labels.where(~held_out())).classifier


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return ByteBpe.load(os.path.join(vocab_dir, RANK_FILE))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte passages seen earlier in the corpus and return per-document statistics."""
    deduped_df = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents"), window=100
    )
    n_removed = (
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return deduped_df.selectExpr(
        "id AS doc_id",
        f"length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))
    return mix.taken().withColumnRenamed("id", "doc_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_tokenizer(tokenizer_dir), round_trip=True
    ).selectExpr(
        "id AS doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule.

    ``blocklist`` is the path of a table with a ``domain`` column; it overrides ``BLOCKED_DOMAINS``.
    """
    single_row_df = spark.range(0, 1, 1, 1)
    rules = inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    domains = explode(lit(list(BLOCKED_DOMAINS))).alias("domain")
    classified_df = classify_urls(
        spark.read.parquet(table_path(data_dir, "pages")),
        single_row_df.select(rules).toDF("host", "path", "verdict"),
        spark.read.parquet(blocklist) if blocklist else single_row_df.select(domains),
    )
    return classified_df.withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_toxicity(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings connected by a cosine similarity of at least 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    groups = find_similar_vector_groups(vectors, CollisionSearch(threshold=0.93))
    return groups.withColumnRenamed("id", "vec_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by at least 85% overlap in five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, ChosenPath(threshold=0.85)
    ).withColumnRenamed("id", "doc_id")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep long lines found in 5+ documents only in the newest; return per-document statistics."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rule = LineRule(min_chars=40, min_documents=5, largest_id_first=True)
    return drop_duplicate_lines(docs, rule).selectExpr(
        "id AS doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new ``archives`` directory and return the records read back."""
    archive_dir = (
        f"{output_dir or default_output_dir(spark, 'archived_pages')}/archives"
    )
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return read_archives(spark, archive_dir).selectExpr(
        "id AS page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the newest in each group as kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return find_duplicate_groups(docs).withColumnRenamed("id", "doc_id")


def summarize_trie_nodes(trie: PrefixTrie) -> DataFrame:
    """Return each trie node's counts and a digest of the conversations that end there."""
    return trie.with_end_digests().selectExpr(
        "id AS conv_id",
        "depth",
        "parent_id AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared conversation prefixes and the words saved by processing each only once."""
    return summarize_trie_nodes(
        build_prefix_trie(spark.read.parquet(table_path(data_dir, "conversations")))
    )


def mine_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five positives for every 100th id, each with ten negatives at 30-90% of its score."""
    settings = Mining(
        positives=5, negatives=10, min_ratio=0.3, max_ratio=0.9, scale=256
    )
    return mine_hard_negatives(vectors, col("vec_id") % 100 == 0, settings)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from the ``embeddings`` table."""
    return mine_training_triplets(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    score = train_quality(docs, labels.where(~held_out())).score()
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        repeated_passages,
        source_mix,
        token_round_trip,
        url_verdicts,
        toxicity_scores,
        similar_embeddings,
        near_copies,
        boilerplate_lines,
        archived_pages,
        exact_copies,
        shared_prefixes,
        hard_negatives,
        quality_scores,
    )
}

"""Remove boilerplate lines that are repeated across many documents.

Two Bloom filters track the line keys seen at least once and at least twice. Only lines that match
the second filter are shuffled for an exact count by SHA-256 digest, and only documents with lines
to drop are joined with the result.

Both filters are sharded by hash and scale with the corpus. Only the second is broadcast, with its
shards folded into one bounded bitmap whose fill rate depends on duplicate lines, not unique ones.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from shelfline.llm.batches import (
    Batches,
    flatten_binary,
    select_id_and_bytes,
    run_start_mask,
    slice_batches,
)
from shelfline.llm.bloom import bloom_join
from shelfline.operators.aggregates import summarize
from shelfline.operators.bloom import BITS_PER_KEY, NUM_HASHES, BloomFilterSpec
from shelfline.session import materialize, materialize_result

_BLOCKS_PER_PAGE = 1 << 12
_FILTER_SLICE_BYTES = 16 << 20

# Filters are shuffled in sparse form: one entry per non-empty block, with its bits in both filters.
_BLOCK_DTYPE = np.dtype([("block", "<i8"), ("once", "<u8"), ("twice", "<u8")])
_PAGE_SCHEMA = "page BIGINT, blocks BINARY"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for deduplicating lines across documents.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    A key of at least ``min_chars`` characters found in at least ``min_documents`` documents is kept
    only in the document with the smallest id, or the largest if ``largest_id_first`` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    largest_id_first: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a line is repeated only if it is in at least 2 documents")

    def keys(self, text: bytes) -> dict[bytes, list[int]]:
        """Map each key of at least ``min_chars`` characters to its line numbers in ``text``."""
        line_numbers: dict[bytes, list[int]] = {}
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= self.min_chars:
                line_numbers.setdefault(key, []).append(line_no)
        return line_numbers


def _sightings(keys: list[bytes], blocks: int) -> np.ndarray:
    """Hash each key to a filter block entry that records a single occurrence of that key."""
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    entries = np.zeros(len(keys), _BLOCK_DTYPE)
    entries["block"] = (hashes >> 6 * NUM_HASHES) % blocks
    for probe in range(NUM_HASHES):
        entries["once"] |= np.uint64(1) << (hashes >> 6 * probe & 63)
    return entries


def _merge_filter_blocks(entries: np.ndarray) -> np.ndarray:
    """Merge entries pairwise into one per block. Bits set in both ``once`` masks set ``twice``."""
    entries = entries[np.argsort(entries["block"])]
    while not (is_run_start := run_start_mask(entries["block"])).all():
        indices = np.arange(len(entries))
        right = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2
        )
        once, twice = entries["once"], entries["twice"]
        twice[right - 1] |= twice[right] | once[right - 1] & once[right]
        once[right - 1] |= once[right]
        entries = np.delete(entries, right)
    return entries


def _build_partial_filters(
    rule: LineRule, blocks: int, span: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Build both partial filters for each batch slice, split into pages of ``span`` blocks."""
    for batch in slice_batches(batches, "text", _FILTER_SLICE_BYTES):
        keys = [key for text in batch["text"].to_pylist() for key in rule.keys(text)]
        if keys:
            entries = _merge_filter_blocks(_sightings(keys, blocks))
            pages = entries["block"] // span
            starts = np.flatnonzero(run_start_mask(pages))
            chunks = [
                entries[start:end].tobytes()
                for start, end in pairwise([*starts, len(entries)])
            ]
            yield pa.record_batch({"page": pages[starts], "blocks": chunks})


def _allocate_pages(blocks: int) -> np.ndarray:
    return np.zeros((blocks // _BLOCKS_PER_PAGE + 1, _BLOCKS_PER_PAGE), np.uint64)


def _emit_nonempty_pages(pages: np.ndarray) -> Iterator[pa.RecordBatch]:
    for page in np.flatnonzero(pages.any(axis=1)).tolist():
        yield pa.record_batch({"page": [page], "blocks": [pages[page].tobytes()]})


def _build_duplicate_pages(
    blocks: int, span: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge partial filters sorted by page and fold the ``twice`` filter into ``blocks`` blocks."""
    twice = _allocate_pages(blocks)
    entries = np.zeros(0, _BLOCK_DTYPE)
    for batch in slice_batches(batches, "blocks"):
        carryover = entries[entries["block"] // span == batch["page"][0].as_py()]
        entries = _merge_filter_blocks(
            np.concatenate(
                [carryover, flatten_binary(batch["blocks"])[0].view(_BLOCK_DTYPE)]
            )
        )
        np.bitwise_or.at(twice.ravel(), entries["block"] % blocks, entries["twice"])
    yield from _emit_nonempty_pages(twice)


def _union_pages(blocks: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    merged = _allocate_pages(blocks)
    for batch in slice_batches(batches, "blocks"):
        for page, bits in zip(*batch.to_pydict().values()):
            merged[page] |= np.frombuffer(bits, np.uint64)
    yield from _emit_nonempty_pages(merged)


def _build_duplicate_filter(
    texts: DataFrame, rule: LineRule, bits_per_key: float
) -> np.ndarray:
    """Build a Bloom filter of keys in multiple documents. ``BloomFilterSpec`` bounds its size."""
    line_count_expr = (
        "octet_length(text) - octet_length(replace(string(text), '\\n')) + 1"
    )
    (num_lines,) = texts.selectExpr(f"coalesce(sum({line_count_expr}), 0)").first()
    spec = BloomFilterSpec.for_keys(num_lines, bits_per_key)
    blocks = spec.blocks
    sharded_blocks = spec.sharded(num_lines, bits_per_key).blocks
    # Shards get sparser as their number grows, so widen pages to keep keys per page about constant.
    span = _BLOCKS_PER_PAGE * math.isqrt(sharded_blocks // blocks)
    pages = (
        texts.select("text")
        .mapInArrow(
            partial(_build_partial_filters, rule, sharded_blocks, span), _PAGE_SCHEMA
        )
        .repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(partial(_build_duplicate_pages, blocks, span), _PAGE_SCHEMA)
        .repartition("page")
        .mapInArrow(partial(_union_pages, blocks), _PAGE_SCHEMA)
    )
    twice = _allocate_pages(blocks)
    for page, bits in pages.collect():
        twice[page] = np.frombuffer(bits, np.uint64)
    return twice.ravel()[:blocks]


def _digest(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()


def _probe_duplicate_filter(
    rule: LineRule, twice: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        doc_keys = [
            (doc_id, key)
            for doc_id, text in zip(*batch.to_pydict().values())
            for key in rule.keys(text)
        ]
        probes = _sightings([key for _, key in doc_keys], len(twice.value))
        hits = np.flatnonzero(
            twice.value[probes["block"]] & probes["once"] == probes["once"]
        )
        if len(hits):
            ids, keys = zip(*(doc_keys[index] for index in hits))
            yield pa.record_batch({"id": ids, "key": list(map(_digest, keys))})


def find_candidate_lines(
    texts: DataFrame, rule: LineRule, bits_per_key: float
) -> DataFrame:
    """Return the ``id`` and ``key`` digest of each line that may occur in multiple documents.

    ``texts`` must have an ``id`` column and a binary ``text`` column.
    """
    twice = texts.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, rule, bits_per_key)
    )
    return texts.mapInArrow(
        partial(_probe_duplicate_filter, rule, twice), "id BIGINT, key BINARY"
    )


def _find_keys_to_drop(
    texts: DataFrame, rule: LineRule, bits_per_key: float
) -> DataFrame:
    """Return each ``id`` that has lines to drop, with their key digests in ``lost``."""
    candidates = find_candidate_lines(texts.where("id IS NOT NULL"), rule, bits_per_key)
    candidates = materialize(candidates.distinct())
    retained_id_expr = "max(id)" if rule.largest_id_first else "min(id)"
    key_counts = summarize(
        candidates, ["key"], documents="count(*)", keeper=retained_id_expr
    )
    duplicate_keys = materialize(
        key_counts.where(col("documents") >= rule.min_documents)
    )
    keys_to_drop = candidates.join(duplicate_keys, "key").where("id != keeper")
    return summarize(keys_to_drop, ["id"], lost="collect_list(key)")


def _find_line_numbers(rule: LineRule, text: bytes, digests: set[bytes]) -> set[int]:
    keys = rule.keys(text)
    return {line_no for key in keys if _digest(key) in digests for line_no in keys[key]}


def _remove_lines(rule: LineRule, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        n_lines, n_dropped, texts = [], [], []
        for text, digests in zip(batch["text"].to_pylist(), batch["lost"].to_pylist()):
            lines, dropped = text.split(b"\n"), (
                _find_line_numbers(rule, text, set(digests)) if digests else ()
            )
            retained_lines = [
                line for line_no, line in enumerate(lines) if line_no not in dropped
            ]
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(retained_lines))
            texts.append(b"\n".join(retained_lines))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_lines": n_lines,
                "n_dropped": n_dropped,
                "text": texts,
            }
        )


def drop_duplicate_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Return ``id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for every row.

    Lines are split on line feeds; a null or empty text counts as one empty line. Rows that share an
    id are treated as one document, and that document's dropped keys are removed from each of them.
    Rows with a null id do not count towards duplicates and keep all their lines.
    """
    texts = select_id_and_bytes(docs, id_col, text_col)
    keys_to_drop = materialize_result(
        docs.sparkSession, partial(_find_keys_to_drop, texts, rule, bits_per_key)
    )
    schema = "id BIGINT, n_lines BIGINT, n_dropped BIGINT, text BINARY"
    joined = bloom_join(texts, keys_to_drop, "id", "left")
    cleaned = joined.mapInArrow(partial(_remove_lines, rule), schema)
    return cleaned.withColumn("text", col("text").cast("string"))

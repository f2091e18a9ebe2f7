"""Remove passages that occur earlier in the corpus (exact substring deduplication by suffix sort).

A *window* is a fixed-length byte string. Its *anchor* is its minimizer, the smallest hash of its
shorter substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor
and are shuffled together as one *segment*. Segments are partitioned by anchor; each task sorts
their suffixes to group equal windows and emits each first occurrence. All others are duplicates.

Hashes are used only for routing; matches are decided by comparing bytes. Text is shuffled only for
anchors that occur more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfline.llm.batches import (
    Batches,
    concat_ranges,
    flatten_binary,
    select_id_and_bytes,
    run_start_mask,
    splitmix64,
    slice_batches,
    align_batches_to_groups,
)
from shelfline.llm.bloom import bloom_join
from shelfline.llm.suffix_array import WORD_BYTES, SuffixSorter
from shelfline.operators.aggregates import summarize
from shelfline.session import materialize, materialize_result

DEFAULT_WINDOW_BYTES = 100
SEGMENTS_PER_ANCHOR = 1 << 13

_CACHE_SLICE_BYTES = 1 << 15
_COMBINE_SLICE_BYTES = 8 << 20
_MULTIPLIERS = splitmix64(np.arange(1, 65)) | 1
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_SEGMENT_SCHEMA = "anchor BIGINT, id BIGINT, start BIGINT, text BINARY"


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width.bit_length())
        current_width += step
    return values


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return each anchor run's offset and anchor, and the windows that begin with their anchor."""
    chunks = [[np.empty(0, np.int64)] * 3]
    for offset in range(0, len(data) - window + 1, _CACHE_SLICE_BYTES):
        hashes = _rolling_reduce(
            (data[offset : offset + _CACHE_SLICE_BYTES + window - 1] + np.uint64(1))
            * _MULTIPLIERS[0],
            anchor_bytes,
            lambda left, right, level: left * _MULTIPLIERS[level] + right,
        ).view(np.int64)
        anchors = _rolling_reduce(
            hashes, window - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        local_starts = np.flatnonzero(run_start_mask(anchors))
        anchor_offsets = np.flatnonzero(hashes[: len(anchors)] == anchors)
        chunks.append(
            [local_starts + offset, anchors[local_starts], anchor_offsets + offset]
        )
    run_starts, run_anchors, anchor_offsets = map(np.concatenate, zip(*chunks))
    return [
        run_starts[run_start_mask(run_anchors)],
        run_anchors[run_start_mask(run_anchors)],
        anchor_offsets,
    ]


def _split_into_segments(
    texts: pa.Array, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start and stop window offsets, and anchor."""
    data, bounds = flatten_binary(texts)
    run_starts, run_anchors, anchor_offsets = _find_anchor_runs(
        data, window, anchor_bytes
    )
    starts = np.sort(np.concatenate([run_starts, bounds[:-1]]))
    # A run extending past its anchor's first occurrence may repeat itself; split it to count twice.
    split_points = (
        anchor_offsets[run_start_mask(np.searchsorted(starts, anchor_offsets, "right"))]
        + 1
    )
    starts = np.sort(np.concatenate([starts, split_points]))
    rows = np.searchsorted(bounds[:-1], starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), bounds[rows + 1] - window + 1)
    # Periodic text produces unbounded anchor runs, so split long runs into repeating segments.
    segment_counts = np.maximum(-((starts - stops) // window), 0)
    rows, starts, stops = (
        np.repeat(arr, segment_counts) for arr in (rows, starts, stops)
    )
    starts += concat_ranges(segment_counts) * window
    stops = np.minimum(stops, starts + window)
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return rows, starts - bounds[rows], stops - bounds[rows], anchors


def _locate_segments(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield segment positions, with anchor counts pre-aggregated per batch slice.

    An anchor's first segment in a slice carries the count as its ``weight``; the others get 0.
    """
    for batch in slice_batches(batches, "text", _COMBINE_SLICE_BYTES):
        rows, starts, stops, anchors = _split_into_segments(
            batch["text"], window, anchor_bytes
        )
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        weights = np.zeros(len(rows), np.int64)
        weights[first_indices] = counts
        yield pa.record_batch(
            [anchors, batch["id"].take(rows), starts, stops - starts, weights],
            ["anchor", "id", "start", "windows", "weight"],
        )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return, per document, the positions (``places``) of segments whose anchor is not unique.

    Zero-weight segments are already known to qualify, so a hot anchor's window partition receives
    only one row per slice. Which row that is depends on input order, so the segments are
    materialized first to keep task retries consistent.
    """
    segments = texts.mapInArrow(
        partial(_locate_segments, window, anchor_bytes),
        "anchor BIGINT, id BIGINT, start BIGINT, windows BIGINT, weight BIGINT",
    )
    total_expr = "sum(weight) OVER (PARTITION BY anchor, if(weight = 0, id, NULL))"
    candidates = (
        materialize(segments)
        .selectExpr("*", f"{total_expr} AS total")
        .where("total != 1")
    )
    return summarize(
        candidates.repartition("id")
        .select("id", "start", "windows", "anchor")
        .distinct(),
        ["id"],
        places="collect_list(struct(start, start + windows AS stop, anchor))",
    )


def _extract_segment_bytes(
    texts: pa.Array, window: int, *positions: np.ndarray
) -> pa.Array:
    data = texts.to_pylist()
    spans = zip(*(arr.tolist() for arr in positions))
    segments = [data[row][start : stop + window - 1] for row, start, stop in spans]
    return pa.array(segments, pa.binary())


def _read_segments(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        starts, stops, anchors = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        text = _extract_segment_bytes(batch["text"], window, rows, starts, stops)
        yield pa.record_batch(
            {
                "anchor": anchors,
                "id": batch["id"].take(rows),
                "start": starts,
                "text": text,
            }
        )


def _resplit_segments(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _CACHE_SLICE_BYTES * 4):
        rows, starts, stops, anchors = _split_into_segments(
            batch["text"], window, anchor_bytes
        )
        text = _extract_segment_bytes(batch["text"], window, rows, starts, stops)
        starts = starts + batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "id": batch["id"].take(rows),
                "start": starts,
                "text": text,
            }
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of identical segments, since only it can contain a first occurrence."""
    earliest = summarize(segments, ["anchor", "text"], place="min(struct(id, start))")
    return materialize(earliest.select("anchor", "place.*", "text"))


def _split_skewed_anchors(
    segments: DataFrame, window: int, anchor_sizes: list[int], max_segments: int
) -> DataFrame:
    """Re-split anchors with more than ``max_segments`` segments, using increasing ``anchor_sizes``.

    The last size is the full window, where an anchor's segments are identical and collapse to one.
    """
    segments = _deduplicate_segments(segments)
    if not anchor_sizes:
        return segments
    skewed_anchors = materialize(
        segments.groupBy("anchor").count().where(col("count") > max_segments)
    )
    if skewed_anchors.isEmpty():
        return segments
    resplit = segments.join(skewed_anchors, "anchor", "semi").mapInArrow(
        partial(_resplit_segments, window, anchor_sizes[0]), _SEGMENT_SCHEMA
    )
    non_skewed = segments.join(skewed_anchors, "anchor", "anti")
    return non_skewed.union(
        _split_skewed_anchors(resplit, window, anchor_sizes[1:], max_segments)
    )


def _find_first_occurrences(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that do not match any earlier window."""
    for batch in align_batches_to_groups(slice_batches(batches, "text"), "anchor"):
        batch = batch.sort_by([("id", "ascending"), ("start", "ascending")])
        data, bounds = flatten_binary(batch["text"])
        window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
        sorter = SuffixSorter(data)
        is_first = np.zeros(len(data), bool)
        for suffixes in sorter.buckets(
            np.repeat(bounds[:-1], window_counts) + concat_ranges(window_counts)
        ):
            group_starts = np.flatnonzero(
                sorter.differs_from_previous(suffixes, window)
            )
            is_first[np.minimum.reduceat(suffixes, group_starts)] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(bounds, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - bounds[rows]
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "start": starts + shift,
                "stop": stops + shift,
            }
        )


def _find_duplicate_windows(
    texts: DataFrame, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the ``runs`` of windows that also occur earlier, for each document that has any."""
    anchor_bytes, *fallback_sizes = window // 3, window * 3 // 4, window
    candidates = materialize_result(
        texts.sparkSession,
        partial(_find_candidate_segments, texts, window, anchor_bytes),
    )
    segments = bloom_join(texts, candidates, "id").mapInArrow(
        partial(_read_segments, window), _SEGMENT_SCHEMA
    )
    first_occurrences = (
        _split_skewed_anchors(segments, window, fallback_sizes, pieces_per_anchor)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_occurrences, window),
            "id BIGINT, start BIGINT, stop BIGINT",
        )
    )
    # Duplicate runs start where a candidate starts or a first occurrence stops, and vice versa.
    candidate_spans = candidates.selectExpr("id", "inline(places)").drop("anchor")
    boundaries = summarize(
        candidate_spans.union(first_occurrences.select("id", "stop", "start")),
        ["id"],
        start="sort_array(collect_list(start))",
        stop="sort_array(collect_list(stop))",
    )
    runs_expr = "filter(arrays_zip(start, stop), run -> run.start < run.stop) AS runs"
    return boundaries.selectExpr("id", runs_expr).where("size(runs) > 0")


def _remove_duplicate_spans(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        removed_spans, cleaned_texts = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            boundaries: list[int] = []
            for run in runs or ():
                start, stop = run["start"], min(run["stop"] + window - 1, len(text))
                if boundaries and start <= boundaries[-1]:
                    boundaries[-1] = stop
                elif start < stop:
                    boundaries += start, stop
            removed_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
            retained_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
            cleaned_texts.append(
                b"".join(text[start:stop] for start, stop in retained_spans)
            )
        spans = pa.array(removed_spans, _SPANS_TYPE)
        yield pa.record_batch(
            {"id": batch["id"], "removed": spans, "kept": cleaned_texts}
        )


def _with_document_number(texts: DataFrame) -> DataFrame:
    """Add ``number``, a surrogate key that is unique per document and increases with the id.

    Ids are reused if each maps to a single text. Otherwise documents are numbered in sorted order.
    """
    with_id = texts.where("id IS NOT NULL")
    hashed = with_id.selectExpr("id", "xxhash64(text) AS hash")
    if (
        summarize(hashed, ["id"], shared="min(hash) != max(hash)")
        .where("shared")
        .isEmpty()
    ):
        return texts.withColumn("number", col("id"))
    document_expr = "struct(id, unhex(sha2(text, 256)) AS digest) AS document"
    sorted_docs = with_id.selectExpr(document_expr).distinct().orderBy("document")
    doc_numbers = materialize(
        sorted_docs.withColumn("number", monotonically_increasing_id())
    )
    numbered = texts.selectExpr("*", document_expr).join(
        doc_numbers.hint("merge"), "document", "left"
    )
    return materialize(numbered.drop("document"))


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    pieces_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``id``, the maximal byte spans ``removed`` and the bytes ``kept`` for every row.

    A byte is removed if it lies in a substring of ``window`` UTF-8 bytes that also starts in a
    document with a smaller id, or earlier in the same document. A span may split a multi-byte
    character, so ``kept`` is binary. Null, empty and short texts are left unchanged. Duplicate rows
    count as one document and have the same spans removed. Different texts that share an id are
    separate documents, ordered by SHA-256 digest. Rows with a null id are never compared.
    """
    if window < WORD_BYTES:
        raise ValueError(f"the window must be at least {WORD_BYTES} bytes")
    rows = _with_document_number(select_id_and_bytes(docs, id_col, text_col))
    texts = rows.where("number IS NOT NULL").selectExpr("number AS id", "text")
    find_duplicates = partial(_find_duplicate_windows, texts, window, pieces_per_anchor)
    duplicates = materialize_result(
        docs.sparkSession, find_duplicates
    ).withColumnRenamed("id", "number")
    return bloom_join(rows, duplicates, "number", "left").mapInArrow(
        partial(_remove_duplicate_spans, window),
        "id BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY",
    )

"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores nearly as high as a positive. Two
exact top-k searches run in sequence: one for each anchor's positives, then one for the negatives in
each positive's score band. Both partition anchors and candidates into blocks of bounded size, so a
label of any size is distributed across tasks. Each task searches one anchor block against one
candidate block using shared candidate lists, and emits only the top k rows per anchor and band.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, ceil, expr, floor, get, lit, nvl

from shelfline.llm.batches import column
from shelfline.llm.shared_lists import HIGHEST, LOWEST, SharedListSearch, Vectors
from shelfline.operators.aggregates import summarize
from shelfline.session import materialize, materialize_result

_ANCHOR_KEYS = ["id", "variant"]
# Larger components would overflow the vector norm.
_MAX_COMPONENT = 1e100
_HIT_SCHEMA = "id BIGINT, variant BIGINT, band BIGINT, partner BIGINT, score BIGINT"


@dataclass(frozen=True)
class Mining:
    """Mining and partitioning settings. Block and cluster sizes do not affect the results.

    Components are multiplied by ``scale`` and floored, so scores are integers and reproducible
    across machines. ``positives`` is the maximum number of positives per anchor, and ``negatives``
    the maximum number of negatives per positive. A negative must score between ``min_ratio`` and
    ``max_ratio`` times the positive's score: easier negatives provide little training signal, and
    harder ones are often mislabelled.

    Each task processes about ``block_size`` anchors and as many candidates, or fewer for vectors
    with over 64 dimensions. About ``cluster_size`` anchors share a candidate list.
    """

    positives: int = 5
    negatives: int = 10
    min_ratio: float = 0.3
    max_ratio: float = 0.9
    scale: int = 256
    block_size: int = 32_768
    cluster_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.block_size,
                self.cluster_size,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be at least 1")
        if not -1 <= self.min_ratio <= self.max_ratio <= 1:
            raise ValueError("the ratios must lie in order between -1 and 1")


@dataclass(frozen=True)
class _TopKSearch:
    """Search for the top ``count`` candidates with the anchor's label, or with any other label."""

    settings: Mining
    count: int
    same_label: bool

    @property
    def space(self) -> list[str]:
        return ["dimensions", "label"] if self.same_label else ["dimensions"]

    def in_tile(self, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(anchors) and len(candidates)):
            names = [field.split()[0] for field in _HIT_SCHEMA.split(",")]
            return pa.table(dict.fromkeys(names, pa.array([], pa.int64())))
        candidates = candidates.sort_by("id")
        tables = (anchors, candidates)
        anchor_labels = anchors["label"].unique()
        ids = [table["id"].to_numpy() for table in tables]
        labels = [
            pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy()
            for table in tables
        ]

        def is_valid_pair(
            anchor_idx: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            labels_match = labels[0][anchor_idx] == labels[1][candidate_idx]
            return (labels_match == self.same_label) & (
                ids[0][anchor_idx] != ids[1][candidate_idx]
            )

        vectors = (self._quantized(table["vector"]) for table in tables)
        bands = (_to_matrix(anchors[bound]) for bound in ("low", "high"))
        search = SharedListSearch(*vectors, *bands, self.count, is_valid_pair)
        hits = search.hits(self.settings.cluster_size)
        anchor_cols = {
            name: anchors[name].take(hits["anchor"]) for name in _ANCHOR_KEYS
        }
        hit_cols = {
            "band": hits["band"],
            "partner": ids[1][hits["candidate"]],
            "score": hits["score"],
        }
        return pa.table(anchor_cols | hit_cols)

    def _quantized(self, vectors: pa.ChunkedArray) -> Vectors:
        return Vectors(
            np.floor(_to_matrix(vectors).astype(np.float64) * self.settings.scale)
        )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _compute_block_grids(
    points: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Return the number of anchor blocks (``height``) and candidate blocks (``width``) by group."""
    blocks_per_row = f"greatest(dimensions / 64, 1) / {block_size}"
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    sizes = summarize(points, group_cols, anchors="count_if(anchor)", rows="count(*)")
    return sizes.where("anchors > 0").selectExpr(
        *group_cols,
        f"ceil(anchors * {blocks_per_row}) AS height",
        f"ceil(rows * greatest({blocks_per_row}, {parallelism} / {max(points.count(), 1)})) AS width",
    )


def _find_top_k(
    search: _TopKSearch, anchors: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the ``partner``, ``score`` and ``rank`` of the top k points per anchor and ``band``.

    An anchor's score bands are defined by its ``low`` and ``high`` array columns.
    """
    grids = materialize(
        _compute_block_grids(points, search.space, search.settings.block_size)
    )

    def group_by_tile(df: DataFrame, row_expr: str, col_expr: str) -> GroupedData:
        tiled_df = df.join(grids, search.space).selectExpr(
            *df.columns, f"{row_expr} AS down", f"{col_expr} AS across"
        )
        return tiled_df.groupBy(*search.space, "down", "across")

    hash_block = "pmod(xxhash64(id, variant), {})"
    all_blocks = "explode(sequence(0, {} - 1))"
    anchor_tiles = group_by_tile(
        anchors, hash_block.format("height"), all_blocks.format("width")
    )
    candidate_tiles = group_by_tile(
        points, all_blocks.format("height"), hash_block.format("width")
    )
    hits = anchor_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda anchors, candidates: search.in_tile(anchors, candidates), _HIT_SCHEMA
    )
    rank_expr = "row_number() OVER (PARTITION BY id, variant, band ORDER BY score DESC, partner)"
    return hits.withColumn("rank", expr(rank_expr)).where(f"rank <= {search.count}")


def _select_valid_vectors(input_df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and deduplicate; ``variant`` distinguishes rows that share an id."""
    # Spark sorts NaN above infinity. array_contains returns null if there is no match and the array
    # has a null element, so the NaN check also drops vectors that contain nulls.
    max_abs_expr = "nvl(double(greatest(array_max(vector), -array_min(vector))), 0)"
    valid_df = input_df.where(f"""
        id IS NOT NULL AND label IS NOT NULL AND NOT array_contains(vector, float('nan'))
        AND {max_abs_expr} * {scale} < {_MAX_COMPONENT}
        """)
    return summarize(
        valid_df.selectExpr(
            "*", "xxhash64(label, vector) AS variant", "size(vector) AS dimensions"
        ),
        [*_ANCHOR_KEYS, "label", "dimensions"],
        anchor="any(anchor)",
        vector="first(vector)",
    )


def _with_score_bands(anchors: DataFrame, settings: Mining) -> DataFrame:
    """Add a score band for each of the ``positives``, padding with empty bands for missing ones."""
    scores = [get("positives", i).score for i in range(settings.positives)]
    min_ratio, max_ratio = (
        lit(Decimal(str(ratio))) for ratio in (settings.min_ratio, settings.max_ratio)
    )
    lower_bounds = [
        nvl(ceil(score * min_ratio).cast("long"), lit(HIGHEST)) for score in scores
    ]
    upper_bounds = [
        nvl(floor(score * max_ratio).cast("long"), lit(LOWEST)) for score in scores
    ]
    return anchors.withColumns(
        {"low": array(*lower_bounds), "high": array(*upper_bounds)}
    )


def _build_triplets(input_df: DataFrame, settings: Mining) -> DataFrame:
    points = materialize(_select_valid_vectors(input_df, settings.scale))
    anchors = materialize(points.where("anchor"))
    unbounded_anchors = anchors.withColumns(
        {"low": lit([LOWEST]), "high": lit([HIGHEST])}
    )
    positives = summarize(
        _find_top_k(
            _TopKSearch(settings, settings.positives, True), unbounded_anchors, points
        ),
        _ANCHOR_KEYS,
        positives="sort_array(collect_list(struct(rank, partner, score)))",
    )
    with_positives = materialize(anchors.join(positives, _ANCHOR_KEYS))
    with_bands = _with_score_bands(with_positives, settings).drop("positives")
    negatives = _find_top_k(
        _TopKSearch(settings, settings.negatives, False), with_bands, points
    )
    return negatives.join(
        with_positives.select(*_ANCHOR_KEYS, "positives"), _ANCHOR_KEYS
    ).selectExpr(
        "id AS anchor_id",
        "positives[band].partner AS positive_id",
        "rank",
        "partner AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    settings: Mining = Mining(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    A score is the inner product with the anchor. Candidates are ranked by descending score, with
    ties broken by the smaller id. ``rank`` is the negative's 1-based position for its anchor and
    positive. A positive with no negatives, such as one that scores below zero, produces no rows.
    Empty input gives an empty result.

    Only vectors of the same dimensionality are compared. A row is ignored if its id, label or
    vector is null, or a scaled component is null, non-finite or above 1e100 in magnitude. Duplicate
    rows count once. Different rows that share an id are all used but never paired with each other.
    Pairs whose score would overflow 64 bits are skipped.
    """
    input_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("string").alias("label"),
        column(vector_col).alias("vector"),
        is_anchor.alias("anchor"),
    )
    return materialize_result(
        df.sparkSession, lambda: _build_triplets(input_df, settings)
    )

"""Embedding deduplication by cosine similarity, using collision-counting LSH.

Based on Huang et al., "Query-aware locality-sensitive hashing" (VLDB 2015). Unit vectors are sorted
along many random projections. Two vectors collide on a projection if one falls in the window
centred on the other. Collisions are counted on *sketches* of one byte per projection, so the
shuffle size is independent of the dimensionality. Full vectors are fetched only for candidate
pairs, to compute their exact cosine similarity.

A fixed fraction of all pairs collides on any projection, so counting over a whole label would take
quadratic time. Large labels are therefore first partitioned into cells by direction from the label
centroid, which keeps cells balanced even for anisotropic embeddings. The closer a vector is to the
centroid, the more often it is separated from its neighbours, so each vector is replicated across as
many layouts (independent partitionings) as the target recall requires. *Core* vectors, for which
that would be too expensive, are compared all-pairs. Each pair is assigned to the core or else to
the first layout that puts both vectors in the same cell. No stage emits one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from shelfline.llm.batches import Batches, column, flatten_binary
from shelfline.llm.bloom import bloom_join
from shelfline.llm.direction_cells import assign_cells, collision_probability
from shelfline.operators.aggregates import summarize
from shelfline.operators.components import connected_components, find_component_roots
from shelfline.session import materialize, materialize_result

# Window half-width, in standard deviations of the projected distance between two vectors at the
# threshold, and a lower bound on their per-projection collision probability in any dimensionality.
_WINDOW_DEVIATIONS = 1.5
_COLLISION_PROBABILITY = 0.85
# An int8 covers +/- 4 standard deviations. Clipping values beyond that only reduces distances.
_STEPS_PER_DEVIATION = 32
# A vector is in the core if the angle to a neighbour, measured at the centroid, can exceed this.
_MAX_ANGLE = math.pi / 3
# Number of preceding layouts whose cell ids are shuffled with a sketch, to avoid most refetches.
_RECENT_LAYOUTS = 4
_CORE_LAYOUT = -1
_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_SPACE_KEYS, "layout", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_IS_VALID_VECTOR = """
    id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


@dataclass(frozen=True)
class _TilePairs:
    """Row pairs within a tile: ``left[i]`` pairs with ``right[j]`` if ``held[i, j]`` is true."""

    left: np.ndarray
    right: np.ndarray
    held: np.ndarray

    def where(self, condition: np.ndarray | bool) -> _TilePairs:
        """Filter pairs by ``condition`` and drop rows that are no longer in any pair."""
        pair_mask = self.held & condition
        left_mask = pair_mask.any(axis=1)
        right_mask = pair_mask.any(axis=0)
        return _TilePairs(
            self.left[left_mask],
            self.right[right_mask],
            pair_mask[left_mask][:, right_mask],
        )

    def not_met_before(self, rows: pa.RecordBatch) -> _TilePairs:
        """Drop pairs already covered by the core or by one of the ``earlier`` cells."""
        if rows["layout"][0].as_py() == _CORE_LAYOUT:
            return self
        is_core = rows["core"].to_numpy(zero_copy_only=False)
        seen = is_core[self.left, None] & is_core[self.right]
        for cells in rows["earlier"].flatten().to_numpy().reshape(len(rows), -1).T:
            seen |= cells[self.left, None] == cells[self.right]
        return self.where(~seen)


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search for vector pairs with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. The target cell size is ``cell_size`` vectors. A cell more than twice
    that size, e.g. due to many near-duplicates, is split into blocks and every block pair is
    searched. A label's centroid is estimated from about ``centre_sample`` of its vectors; recall
    does not depend on the centroid.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 64
    cell_size: int = 512
    centre_sample: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def reach(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most a quarter of the false-negative budget."""
        trials = self.projections
        p = _COLLISION_PROBABILITY
        pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 4 for cdf in accumulate(pmf))

    def max_gap(self, dimensions: int) -> float:
        """Return the sketch distance cutoff, using another quarter of the false-negative budget.

        The squared distance is approximately chi-squared (Wilson and Hilferty, 1931). If the
        projections span the whole space, a tighter deterministic bound applies.
        """
        n_projections = self.projections
        radius = self.reach * _STEPS_PER_DEVIATION
        variance = 2 / (9 * n_projections)
        z_score = -NormalDist().inv_cdf((1 - self.recall) / 4)
        quantile = n_projections * (1 - variance + z_score * math.sqrt(variance)) ** 3
        hard_bound = radius * math.sqrt(
            dimensions * math.ceil(n_projections / dimensions)
        ) + math.sqrt(n_projections)
        return min(hard_bound, math.sqrt(quantile * (radius**2 + 1 / 4)))

    def layouts(self, bits: int, angles: np.ndarray | float) -> np.ndarray:
        """Count the layouts of ``2**bits`` cells needed for half the false-negative budget."""
        p_same_cell = np.minimum(collision_probability(bits, angles), self.recall)
        return np.ceil(math.log((1 - self.recall) / 2) / np.log1p(-p_same_cell)).astype(
            np.int64
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto random axes, orthogonal where possible, and quantize them."""
        rng = np.random.default_rng(self.seed)
        dimensions = vectors.shape[1]
        shape = dimensions, min(dimensions, self.projections)
        bases = rng.normal(size=(math.ceil(self.projections / dimensions), *shape))
        axes = np.hstack(np.linalg.qr(bases)[0])[:, : self.projections]
        projected = vectors @ axes * (math.sqrt(dimensions) * _STEPS_PER_DEVIATION)
        return projected.round().clip(-128, 127).astype(np.int8)

    def collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count the projections on which each point sketch is in each query sketch's window."""
        half_width = math.ceil(_WINDOW_DEVIATIONS * self.reach * _STEPS_PER_DEVIATION)
        rank_type = np.min_scalar_type(len(points))
        counts = np.zeros(
            (len(queries), len(points)), np.min_scalar_type(self.projections)
        )
        for query_coords, point_coords in zip(
            queries.T.astype(np.int16), points.T.astype(np.int16)
        ):
            order = np.argsort(point_coords, kind="stable")
            ranks = np.argsort(order).astype(rank_type)
            centres, inverse = np.unique(query_coords, return_inverse=True)
            window = np.searchsorted(
                point_coords[order], [centres - half_width, centres + half_width + 1]
            )
            start, end = window.astype(rank_type)[:, :, None]
            # Unsigned subtraction wraps for ranks below start, so one comparison checks both ends.
            counts += (ranks - start < end - start).view(np.uint8)[inverse]
        return counts

    def place_in_cells(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace the ``centre`` column with ``core``, ``cells`` and ``sketch`` columns."""
        for batch in batches:
            group_keys = np.column_stack([batch["dimensions"], batch["bits"]])
            for dimensions, bits in np.unique(group_keys, axis=0).tolist():
                rows = batch.filter((group_keys == (dimensions, bits)).all(axis=1))
                vectors = _unit_vectors(rows["vector"])
                is_core, cells = self._cells(vectors - _to_matrix(rows["centre"]), bits)
                yield (
                    rows.drop_columns("centre")
                    .append_column("core", pa.array(is_core))
                    .append_column("cells", pa.array(cells, pa.list_(pa.int64())))
                    .append_column("sketch", _to_binary_array(self.sketches(vectors)))
                )

    def _cells(
        self, offsets: np.ndarray, bits: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's core flag and its cell id in each of its layouts.

        Core vectors join every layout that others may use, since those skip the core search.
        """
        angles = np.arcsin(
            self.reach / np.maximum(np.linalg.norm(offsets, axis=1), self.reach)
        )
        required_layouts = self.layouts(bits, angles)
        max_layouts = self.layouts(bits, _MAX_ANGLE)
        # Cap replication: an all-pairs search of a label needs at most one copy per block.
        counts = np.minimum(required_layouts, min(max_layouts, 2**bits // 2))
        starts = np.cumsum(counts) - counts
        cells = np.empty(counts.sum(), np.int64)
        rng = np.random.default_rng([self.seed, 1])
        for layout in range(counts.max()):
            rows = np.flatnonzero(counts > layout)
            cells[starts[rows] + layout] = assign_cells(offsets[rows], bits, rng)
        return required_layouts > counts, np.split(cells, starts[1:])

    def sieve_tile(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that are in a candidate pair, with a ``partners`` bitmap."""
        (rows,) = tile.sort_by("number").combine_chunks().to_batches()
        dimensions, low, high = (
            rows[name][0].as_py() for name in ("dimensions", "low", "high")
        )
        left, right = (
            np.flatnonzero(rows["block"].to_numpy() == block) for block in (low, high)
        )
        sketches = _to_byte_matrix(rows["sketch"]).view(np.int8)

        is_candidate = (
            self.collisions(sketches[left], sketches[right]) >= self.min_collisions
        )
        pairs = _TilePairs(left, right, is_candidate).where(
            low != high or left[:, None] < right
        )
        sq_distances = _squared_distances(sketches[pairs.left], sketches[pairs.right])
        pairs = pairs.where(
            sq_distances <= self.max_gap(dimensions) ** 2
        ).not_met_before(rows)

        members = np.union1d(pairs.left, pairs.right)
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[np.ix_(*map(members.searchsorted, (pairs.left, pairs.right)))] = (
            pairs.held
        )
        candidates = pa.table(rows.select([*_TILE_KEYS, "number"]).take(members))
        return candidates.append_column(
            "partners", _to_binary_array(np.packbits(adjacency, axis=1))
        )

    def verify_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact cosine; return matched rows' tile-local degree and root."""
        (rows,) = tile.sort_by("number").combine_chunks().to_batches()
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        indices = np.arange(len(rows))
        adjacency = np.unpackbits(
            _to_byte_matrix(rows["partners"]), axis=1, count=len(rows)
        )
        pairs = (
            _TilePairs(indices, indices, adjacency.view(bool))
            .where(True)
            .not_met_before(rows)
        )
        vectors = _unit_vectors(rows["vector"])
        pairs = pairs.where(
            vectors[pairs.left] @ vectors[pairs.right].T >= self.threshold
        )

        degrees = np.zeros(len(rows), np.int64)
        degrees[pairs.left] += pairs.held @ copies[pairs.right]
        degrees[pairs.right] += copies[pairs.left] @ pairs.held
        edges = np.nonzero(pairs.held)
        roots = ids[
            find_component_roots(len(rows), pairs.left[edges[0]], pairs.right[edges[1]])
        ]
        partial_counts = pa.table(
            {"number": rows["number"], "id": ids, "links": degrees, "root": roots}
        )
        return partial_counts.filter(degrees > 0)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    return flatten_binary(values)[0].reshape(len(values), -1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_centroids(search: CollisionSearch, vectors: DataFrame) -> DataFrame:
    """Add each label's cell id width (``bits``) and centroid (``centre``) to its vectors."""
    bits_expr = f"int(greatest(ceil(log2(count(*) / {search.cell_size})), 0))"
    label_stats = summarize(vectors, _SPACE_KEYS, bits=bits_expr, size="count(*)")
    with_stats = vectors.join(materialize(label_stats), _SPACE_KEYS)
    sample = with_stats.where(
        f"bits > 0 AND pmod(xxhash64(id), size) < {search.centre_sample}"
    )
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + 1D * x * x)) AS length"
    )
    exploded = sample.selectExpr("*", norm_expr).selectExpr(
        "*", "posexplode(vector) AS (place, x)"
    )
    mean_expr = "nvl(round(avg(try_divide(x, length)), 4), 0)"
    means = summarize(exploded, [*_SPACE_KEYS, "place"], mean=mean_expr)
    centroids = summarize(
        means, _SPACE_KEYS, centre="sort_array(collect_list(struct(place, mean))).mean"
    )
    return with_stats.join(materialize(centroids), _SPACE_KEYS, "left").selectExpr(
        "* EXCEPT (size, centre)", "nvl(centre, array_repeat(0D, dimensions)) AS centre"
    )


def with_lsh_cells(search: CollisionSearch, vectors: DataFrame) -> DataFrame:
    """Add ``sketch``, ``cells``, ``core`` and a row ``number`` that is stable once materialized.

    ``vectors`` must be materialized and have ``id``, ``label``, ``dimensions`` and ``vector``.
    """
    with_centroids = _with_centroids(search, vectors)
    added_fields = "core BOOLEAN, cells ARRAY<BIGINT>, sketch BINARY"
    schema = (
        f"{with_centroids.drop('centre').schema.toNullable().toDDL()}, {added_fields}"
    )
    indexed_df = with_centroids.mapInArrow(search.place_in_cells, schema)
    return indexed_df.withColumn("number", monotonically_increasing_id())


def assign_tiles(search: CollisionSearch, indexed_df: DataFrame) -> DataFrame:
    """Replicate each materialized sketch to every tile (blocks ``low``, ``high``) it is part of."""
    layout_counts = summarize(
        indexed_df.where("NOT core"), _SPACE_KEYS, layouts="max(size(cells))"
    )
    lookback = f"least(layout, {_RECENT_LAYOUTS})"
    cell_rows = (
        indexed_df.join(materialize(layout_counts), _SPACE_KEYS)
        .selectExpr("*", "posexplode(slice(cells, 1, layouts)) AS (layout, cell)")
        .withColumn(
            "earlier", expr(f"slice(cells, layout - {lookback} + 1, {lookback})")
        )
    )
    core_rows = indexed_df.where("core").selectExpr(
        "*", f"{_CORE_LAYOUT} AS layout", "0L AS cell"
    )
    members = cell_rows.unionByName(core_rows, allowMissingColumns=True)
    block_counts = summarize(
        members, _CELL_KEYS, blocks=f"ceil(count(*) / {2 * search.cell_size})"
    )
    return (
        members.join(materialize(block_counts.where("blocks > 1")), _CELL_KEYS, "left")
        .fillna({"blocks": 1})
        .selectExpr("*", "pmod(xxhash64(number), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select(*_TILE_KEYS, "block", "number", "core", "earlier", "sketch")
    )


def find_tile_candidates(search: CollisionSearch, indexed_df: DataFrame) -> DataFrame:
    """Return the ``number`` and ``partners`` bitmap of the vectors each tile must fetch."""
    tiles = assign_tiles(search, indexed_df)
    schema = f"{tiles.select(*_TILE_KEYS, 'number').schema.toNullable().toDDL()}, partners BINARY"
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: search.sieve_tile(tile), schema
    )


def _partial_edge_counts(search: CollisionSearch, indexed_df: DataFrame) -> DataFrame:
    """Return each vector's per-tile edge count (``links``) and local component ``root``."""
    vectors = indexed_df.select("number", "id", "copies", "core", "cells", "vector")
    candidates = bloom_join(
        vectors, materialize(find_tile_candidates(search, indexed_df)), "number"
    ).selectExpr("* EXCEPT (cells)", "slice(cells, 1, greatest(layout, 0)) AS earlier")
    schema = "number BIGINT, id BIGINT, links BIGINT, root BIGINT"
    return candidates.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: search.verify_tile(tile), schema
    )


def _aggregate_edges(search: CollisionSearch, input_df: DataFrame) -> DataFrame:
    """Return the edge count (``links``) and component ``root`` of each ``digest`` with edges."""
    distinct_df = summarize(
        input_df.where("digest IS NOT NULL"),
        ["digest", "label"],
        id="min(id)",
        copies="count(*)",
        vector="first(vector)",
    ).selectExpr("*", "size(vector) AS dimensions")
    spark = input_df.sparkSession
    indexed_df = materialize_result(
        spark, lambda: with_lsh_cells(search, materialize(distinct_df))
    )
    partial_counts = materialize_result(
        spark, lambda: _partial_edge_counts(search, indexed_df)
    )
    components = connected_components(partial_counts.select("id", "root")).toDF(
        "id", "root"
    )
    return (
        indexed_df.join(
            summarize(partial_counts, ["number"], links="sum(links)"), "number", "left"
        )
        .join(components, "id", "left")
        .selectExpr(
            "digest", "nvl(links, 0) + copies - 1 AS links", "nvl(root, id) AS root"
        )
        .where("links > 0")
    )


def find_similar_vector_groups(
    df: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group similar vectors; return ``id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Vectors are compared only if they have the same dimensionality and, unless ``label_col`` is
    None, the same label. ``component_id`` is the smallest id in the connected component, and that
    row is kept. A row has no edges if its id, label or vector is null, or the vector is zero or has
    a null or non-finite element. Identical vectors are deduplicated before the search; they count
    as connected to each other, as do duplicate rows. Different vectors that share an id have
    separate edge counts, but their edges all belong to that id's component.
    """
    input_df = df.select(
        column(id_col).cast("long").alias("id"),
        (column(label_col) if label_col else lit(0)).alias("label"),
        column(vector_col).alias("vector"),
    )
    digest_expr = (
        "struct(xxhash64(label, vector) AS high, xxhash64(1, vector, label) AS low)"
    )
    input_df = input_df.selectExpr(
        "*", f"if({_IS_VALID_VECTOR}, {digest_expr}, NULL) AS digest"
    )
    edge_stats = materialize_result(
        df.sparkSession, lambda: _aggregate_edges(search, input_df)
    )
    return (
        input_df.join(edge_stats, "digest", "left")
        .selectExpr("id", "nvl(links, 0) AS n_links", "nvl(root, id) AS component_id")
        .selectExpr("*", "id <=> component_id AS kept")
    )

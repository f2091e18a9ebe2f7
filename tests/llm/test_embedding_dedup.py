import math

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm.direction_cells import assign_cells, collision_probability
from shelfline.llm.embedding_dedup import (
    CollisionSearch,
    with_lsh_cells,
    find_similar_vector_groups,
    find_tile_candidates,
    assign_tiles,
)
from shelfline.session import materialize
from tests.llm.corpus import to_sorted_tuples, find_connected_components, table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_lsh_matches_brute_force_with_dense_cluster(spark, uncoalesced):
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(120, 24)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(bases[:1], 120, axis=0), 0.965
    )
    parts = [
        bases,
        make_vectors_at_cosine(rng, bases, 0.9301),
        make_vectors_at_cosine(rng, bases, 0.9299),
        dense_cluster,
        dense_cluster[:9],
    ]
    vectors = np.vstack(parts)
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]

    scaled = vectors * 2.0 ** rng.integers(0, 2, (len(vectors), 1))
    df = table(spark, zip(components, scaled.tolist(), labels.tolist()), VECTORS_SCHEMA)
    assert to_sorted_tuples(
        find_similar_vector_groups(df, CollisionSearch(cell_size=16))
    ) == to_sorted_tuples(expected)


def make_correlated_vectors(rng, count, dimensions=64):
    """Generate unit vectors with a mean pairwise cosine similarity of 0.7."""
    direction = normalize_rows(np.ones((count, dimensions)))
    return make_vectors_at_cosine(rng, direction, math.sqrt(0.7))


def test_pairs_in_and_around_dense_core_are_counted_once(spark, uncoalesced):
    rng = np.random.default_rng(3)
    cosines = np.linspace(0.7, 0.99, 400)
    bases = np.vstack(
        [
            make_vectors_at_cosine(rng, normalize_rows(np.ones((1, 24))), cosine)
            for cosine in cosines
        ]
    )
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(rng, bases, 0.9301),
            make_correlated_vectors(rng, 1600, 24),
        ]
    )
    neighbor_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result = find_similar_vector_groups(df, CollisionSearch(cell_size=32))
    assert to_sorted_tuples(result.select("id", "n_links")) == to_sorted_tuples(
        enumerate(neighbor_counts.tolist())
    )


def build_placed_vectors(spark, search, vectors):
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": list(vectors)})
    )
    df = df.selectExpr("*", "0 AS label", "size(vector) AS dimensions")
    return materialize(with_lsh_cells(search, materialize(df)))


def test_correlated_vectors_do_not_skew_cells(spark):
    vectors = make_correlated_vectors(np.random.default_rng(4), 8000)
    search = CollisionSearch(cell_size=32, recall=0.9)
    tiles = assign_tiles(search, build_placed_vectors(spark, search, vectors))
    assert "vector" not in tiles.columns
    tile_sizes = tiles.groupBy("layout", "cell", "low", "high").count()
    num_copies, num_pairs = tile_sizes.selectExpr(
        "sum(count)", "sum(count * count)"
    ).first()
    assert num_copies < 40 * len(vectors) and num_pairs < len(vectors) ** 2 / 3


def test_collision_filter_keeps_threshold_pairs_and_drops_dissimilar_pairs():
    rng = np.random.default_rng(2)
    search = CollisionSearch(recall=0.99)
    queries = normalize_rows(rng.normal(size=(1000, 64)))
    sketches = search.sketches(queries), search.sketches(
        make_vectors_at_cosine(rng, queries, 0.93)
    )
    is_candidate = search.collisions(*sketches) >= search.min_collisions
    assert is_candidate.diagonal().mean() >= 0.99
    assert is_candidate.sum() - is_candidate.diagonal().sum() < 100


@pytest.mark.parametrize("dimensions", [2, 5, 24, 64, 100, 768])
def test_sketch_filters_meet_recall_budget_across_dimensions(dimensions):
    rng = np.random.default_rng(5)
    search = CollisionSearch(recall=0.96)
    queries = normalize_rows(rng.normal(size=(2000, dimensions)))
    left = search.sketches(queries)
    right = search.sketches(make_vectors_at_cosine(rng, queries, 0.93))
    has_min_collisions = (
        search.collisions(left, right).diagonal() >= search.min_collisions
    )
    within_max_gap = np.linalg.norm(
        left.astype(float) - right, axis=1
    ) <= search.max_gap(dimensions)
    assert (has_min_collisions & within_max_gap).mean() >= 0.98


@pytest.mark.parametrize("bits", [1, 4, 10, 13])
def test_cell_collision_rate_matches_predicted_probability(bits):
    rng = np.random.default_rng(6)
    angle = math.radians(39.99)
    pair = np.array([[1, 0], [math.cos(angle), math.sin(angle)]])
    collision_rate = np.mean(
        [np.ptp(assign_cells(pair, bits, rng)) == 0 for _ in range(6000)]
    )
    assert collision_rate == pytest.approx(collision_probability(bits, angle), abs=0.02)


def test_quadrupling_cells_increases_layouts_by_less_than_half():
    layout_counts = [
        CollisionSearch().layouts(bits, math.radians(43)) for bits in (8, 10)
    ]
    assert layout_counts[1] < 1.5 * layout_counts[0]


@pytest.mark.parametrize("dimensions", [64, 256])
def test_candidates_include_few_false_positives(spark, dimensions):
    rng = np.random.default_rng(7)
    search = CollisionSearch(cell_size=64, recall=0.99)
    bases = make_correlated_vectors(rng, 4000, dimensions)
    vectors = build_placed_vectors(
        spark,
        search,
        np.vstack([bases, make_vectors_at_cosine(rng, bases[:100], 0.97)]),
    )
    candidate_ids = [
        row.id
        for row in find_tile_candidates(search, vectors)
        .join(vectors, "number")
        .collect()
    ]
    assert set(candidate_ids) >= {*range(100), *range(4000, 4100)}
    assert len(candidate_ids) < 1000


def test_distinct_vectors_with_same_id_have_separate_link_counts(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.1], 1),
        (2, [0.0, 1.0], 1),
        (3, [1.0, 0.2], 1),
    ]
    result = find_similar_vector_groups(table(spark, rows, VECTORS_SCHEMA))
    assert to_sorted_tuples(result.select("id", "n_links")) == to_sorted_tuples(
        [(1, 2), (2, 2), (2, 0), (3, 2)]
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    duplicates = [(31, [1.0, 1.0], 1), (31, [1.0, 1.0], 1), (30, [1e300, 1e300], 1)]
    assert to_sorted_tuples(
        find_similar_vector_groups(
            table(spark, singletons + duplicates, VECTORS_SCHEMA)
        )
    ) == to_sorted_tuples(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 2, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vector_groups(
        table(spark, [], VECTORS_SCHEMA), label_col=None
    ).isEmpty()

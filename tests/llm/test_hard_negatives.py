"""Test hard negative mining against a brute-force search using exact integer arithmetic."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfline.llm.hard_negatives import Mining, mine_hard_negatives
from shelfline.llm.jobs import hard_negatives
from shelfline.llm.shared_lists import HIGHEST, LOWEST, SharedListSearch, Vectors
from tests.llm.corpus import to_sorted_tuples, table
from tests.tables import read_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def reference_triples(rows, anchor_modulus, settings=Mining()):
    points = {
        (vec_id, tuple(math.floor(x * settings.scale) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    min_ratio = Fraction(str(settings.min_ratio))
    max_ratio = Fraction(str(settings.max_ratio))
    triples = []
    for anchor_id, anchor, anchor_label in (
        point for point in points if point[0] % anchor_modulus == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in points
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        ranked = [candidate for candidate in ranked if abs(candidate[0]) < 2**63]
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: settings.positives]:
            score_band = range(
                math.ceil(min_ratio * positive_score),
                math.floor(max_ratio * positive_score) + 1,
            )
            in_band = [
                candidate for candidate in negatives if candidate[1] in score_band
            ][: settings.negatives]
            for rank, (negative_id, score) in enumerate(in_band, 1):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return to_sorted_tuples(triples)


def run_mining(spark, rows, anchor_modulus, settings=Mining()):
    is_anchor = col("vec_id") % anchor_modulus == 0
    return to_sorted_tuples(
        mine_hard_negatives(table(spark, rows, VECTORS_SCHEMA), is_anchor, settings)
    )


@pytest.mark.parametrize(
    "settings",
    [
        Mining(),
        Mining(block_size=50, cluster_size=4),
        Mining(
            positives=2,
            negatives=3,
            min_ratio=-0.25,
            max_ratio=1,
            scale=2,
            cluster_size=1,
        ),
    ],
)
def test_triples_match_reference_for_any_block_and_cluster_size(spark, settings):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 4)) * rng.choice([0.2, 1, 3], (900, 1))
    vectors[::3] = vectors[0]
    labels = rng.choice(4, 900, p=[0.6, 0.3, 0.095, 0.005])
    rows = list(zip(range(-450, 450), vectors.tolist(), labels.tolist()))
    expected = reference_triples(rows, 7, settings)
    assert len(expected) > 500 and run_mining(spark, rows, 7, settings) == expected


def test_search_terminates_early_with_full_recall_for_clustered_anchors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(16, 32)) * 100
    anchors, candidates = (
        np.floor(
            centroids[rng.integers(16, size=size)] + rng.normal(size=(size, 32)) * 10
        )
        for size in (320, 20_000)
    )
    min_scores = np.full((320, 1), LOWEST)
    max_scores = np.full((320, 1), HIGHEST)
    search = SharedListSearch(
        Vectors(anchors),
        Vectors(candidates),
        min_scores,
        max_scores,
        10,
        lambda a, c: (a + c) % 2 == 0,
    )
    hits = search.hits(cluster_size=20)

    scores = anchors @ candidates.T
    scores[np.add.outer(np.arange(320), np.arange(20_000)) % 2 == 1] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (
        hits[np.argsort(hits["anchor"], kind="stable")]["candidate"] == top_k.ravel()
    ).all()
    assert search.scored < scores.size / 5


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29, 6: 90}
    rows = [
        (0, [1.0], 0),
        *((n, [float(score)], int(n > 1)) for n, score in scores.items()),
    ]
    assert run_mining(spark, rows, 100, Mining(scale=1)) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]


def test_edge_cases_match_reference(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(2 + n % 2)], n % 3) for n in range(60)
    ]
    rows += [
        (n, [rng.uniform(2e6, 5e6) for _ in range(4)], n % 2) for n in range(60, 80)
    ]
    extreme_vectors = [
        [1e7, 0.0],
        [1e13, -1e13],
        [1e30, 1e30],
        [1e30, 0.5],
        [0.0, 1.0],
        [0.0, 0.9],
    ]
    rows += [
        (200 + 5 * n, vector, n // 2 % 2) for n, vector in enumerate(extreme_vectors)
    ]
    rows += [(80 + n, [], n // 2) for n in range(3)]
    rows += [
        (85, [0.0, 0.0], 0),
        (90, [1.0, 1.0], 9),
        (5, [0.5, 0.5], 1),
        rows[10],
        rows[11],
    ]
    rows += [
        (95, [1.0, invalid], 0) for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(None, [1.0, 1.0], 0), (100, None, 0), (105, [1.0, 1.0], None)]
    assert run_mining(spark, [*rows, (110, [1e300, 1.0], 0)], 5) == reference_triples(
        rows, 5
    )


def test_empty_input_or_no_anchors_returns_no_triples(spark):
    assert (
        run_mining(spark, [], 5)
        == run_mining(spark, [(1, [1.0], 0), (2, [1.0], 0)], 5)
        == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    assert (
        to_sorted_tuples(hard_negatives(spark, sample_dir))
        == reference_triples(rows, 100)
        != []
    )

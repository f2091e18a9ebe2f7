"""Exact maximum inner product search using one sorted candidate list per cluster of anchors.

Based on MAXIMUS, by Abuzaid et al., "To index or not to index: optimizing exact maximum inner
product search" (ICDE 2019). If every anchor in a cluster is within ``max_angle`` of the centroid,
then its angle to a candidate is at least the centroid's angle to it minus ``max_angle``. This gives
an upper bound on the candidate's score for the whole cluster. Candidates are sorted by this bound,
and an anchor stops scanning as soon as no remaining candidate can enter its top-k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from shelfline.llm.batches import concat_ranges

# A pair that scores outside this range matches no band.
LOWEST, HIGHEST = 1 - 2**63, 2**63 - 1

HIT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "band", "candidate", "score")]
)

_KMEANS_ITERATIONS = 4
# Each cluster scans candidates in batches that double in size: small batches establish a threshold
# early, and large ones improve throughput.
_INITIAL_STRIDE = 64
_SCORE_BATCH_SIZE = 1 << 18
# Added to the cosine in each upper bound so that rounding errors never stop a scan too early.
_EPSILON = 1e-6


class Vectors:
    """Integer vectors stored as doubles, with L2 norms (``lengths``) and unit ``directions``.

    The direction of a zero vector is all zeros.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.lengths = np.linalg.norm(values, axis=1)
        self.directions = _normalize_vectors(values)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))


def spherical_kmeans(directions: np.ndarray, max_clusters: int) -> list[np.ndarray]:
    """Run spherical k-means with farthest-first seeding and return each cluster's row indices."""
    centroids = directions[:1]
    max_similarity = directions @ directions[0]
    while len(centroids) < max_clusters:
        centroids = np.vstack([centroids, directions[max_similarity.argmin()]])
        max_similarity = np.maximum(max_similarity, directions @ centroids[-1])
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        centroids = _normalize_vectors(sums)
    return [
        np.flatnonzero(assignments == cluster) for cluster in np.unique(assignments)
    ]


@dataclass
class SharedListSearch:
    """Finds the top ``count`` candidates within each score band of each anchor.

    ``low`` and ``high`` are inclusive bounds, with one row per anchor and one column per band.
    ``allowed`` takes anchor and candidate indices and returns a mask of eligible pairs. Ties are
    broken by the lower candidate index. ``scored`` counts the inner products computed so far.
    """

    anchors: Vectors
    candidates: Vectors
    low: np.ndarray
    high: np.ndarray
    count: int
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]
    scored: int = 0

    def hits(self, cluster_size: int) -> np.ndarray:
        """Return all hits as ``HIT_DTYPE`` records, using clusters of about ``cluster_size``."""
        num_clusters = math.ceil(len(self.low) / cluster_size)
        clusters = spherical_kmeans(self.anchors.directions, num_clusters)
        return np.concatenate([self._walk(members) for members in clusters])

    def _shared_list(self, members: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield ``(upper_bound, candidate_indices)`` batches in descending order of bound.

        The bound caps a unit-norm member's score on this batch and all later ones.
        """
        centroid = _normalize_vectors(self.anchors.directions[members].sum(axis=0))
        max_angle = _angles(self.anchors.directions[members], centroid).max()
        min_angles = np.maximum(
            _angles(self.candidates.directions, centroid) - max_angle, 0
        )
        upper_bounds = self.candidates.lengths * (np.cos(min_angles) + _EPSILON)
        order = np.argsort(-upper_bounds, kind="stable")
        start, batch_size = 0, _INITIAL_STRIDE
        while start < len(order):
            yield upper_bounds[order[start]], order[start : start + batch_size]
            start += batch_size
            batch_size = max(
                min(2 * batch_size, _SCORE_BATCH_SIZE // len(members)), _INITIAL_STRIDE
            )

    def _walk(self, members: np.ndarray) -> np.ndarray:
        """Scan the candidate list for one cluster and return its hits.

        A band's threshold is its lower bound until it has ``count`` hits, then their lowest score.
        """
        high = self.high[members]
        norms = self.anchors.lengths[members]
        thresholds = np.where(self.low[members] <= high, self.low[members], HIGHEST)
        top_hits = np.empty(0, HIT_DTYPE)
        for upper_bound, batch in self._shared_list(members):
            min_thresholds = thresholds.min(axis=1)
            active = np.flatnonzero(norms * upper_bound >= min_thresholds)
            if not len(active):
                break
            scores = self._scores(members[active], batch)
            rows, cols = np.nonzero(scores >= min_thresholds[active, None])
            anchor = active[rows]
            candidate = batch[cols]
            score = scores[rows, cols]
            in_band = (thresholds[anchor] <= score[:, None]) & (
                score[:, None] <= high[anchor]
            )
            pair, band = np.nonzero(
                in_band & self.allowed(members[anchor], candidate)[:, None]
            )
            if len(pair):
                new_hits = np.rec.fromarrays(
                    [anchor[pair], band, candidate[pair], score[pair]], HIT_DTYPE
                )
                top_hits, kth_hits = self._best(np.concatenate([top_hits, new_hits]))
                thresholds[kth_hits["anchor"], kth_hits["band"]] = kth_hits["score"]
        top_hits["anchor"] = members[top_hits["anchor"]]
        return top_hits

    def _scores(
        self, anchor_indices: np.ndarray, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products in the fastest numeric type that loses no precision."""
        self.scored += len(anchor_indices) * len(candidate_indices)
        left = self.anchors.values[anchor_indices]
        right = self.candidates.values[candidate_indices]
        norms = (
            self.anchors.lengths[anchor_indices],
            self.candidates.lengths[candidate_indices],
        )
        if norms[0].max() * norms[1].max() < 2**52:
            return (left @ right.T).astype(np.int64)
        int_matrices = [
            matrix.clip(-(2**62), 2**62).astype(np.int64) for matrix in (left, right)
        ]
        scores = int_matrices[0] @ int_matrices[1].T
        for row, col in np.argwhere(np.outer(*norms) >= 2**62):
            score = sum(int(x) * int(y) for x, y in zip(left[row], right[col]))
            scores[row, col] = score if LOWEST <= score <= HIGHEST else LOWEST - 1
        return scores

    def _best(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` hits per anchor and band, and the last hit of each full band."""
        group_keys = hits["anchor"] * self.low.shape[1] + hits["band"]
        hits = hits[np.lexsort((hits["candidate"], -hits["score"], group_keys))]
        ranks = concat_ranges(np.bincount(group_keys))
        return hits[ranks < self.count], hits[ranks == self.count - 1]

"""Cross-polytope locality-sensitive hashing (LSH) and its collision probabilities.

Each hash projects a vector onto random Gaussian axes. Its cell (LSH bucket) is given by the index
and sign of the largest absolute projection (Andoni et al., "Practical and optimal LSH for angular
distance", NIPS 2015). This separates far fewer neighbours than hyperplane LSH with the same number
of cells. Above ``2**10`` cells, several hashes are concatenated so that hashing a vector costs no
more than searching its cell.
"""

from __future__ import annotations

import math

import numpy as np

_BITS_PER_HASH = 10
# Numerical integration grid, in standard deviations, and the smallest angle it can resolve.
_GRID_STEP, _GRID_END = 0.02, 6
_MIN_ANGLE_DEGREES = 5


def _projections_per_hash(bits: int) -> list[int]:
    """Return the number of random projections for each concatenated hash."""
    full_hashes, remainder = divmod(bits, _BITS_PER_HASH)
    return [
        2 ** (hash_bits - 1)
        for hash_bits in [*[_BITS_PER_HASH] * full_hashes, remainder]
        if hash_bits
    ]


def assign_cells(
    vectors: np.ndarray, bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Hash each row to one of ``2**bits`` cells, using projections drawn from ``rng``."""
    cells = np.zeros(len(vectors), np.int64)
    for num_projections in _projections_per_hash(bits):
        projections = vectors @ rng.normal(size=(vectors.shape[1], num_projections))
        max_index = np.abs(projections).argmax(axis=1)
        cells = (cells * num_projections + max_index) * 2 + (
            projections[np.arange(len(projections)), max_index] < 0
        )
    return cells


def collision_probability(bits: int, angles: np.ndarray | float) -> np.ndarray:
    """Return a lower bound on the probability that two vectors at each angle share a cell."""
    degrees = np.maximum(np.ceil(np.degrees(angles)), _MIN_ANGLE_DEGREES)
    unique_angles, inverse = np.unique(np.radians(degrees), return_inverse=True)
    probabilities = [
        math.prod(
            _cross_polytope_collision_probability(n, angle)
            for n in _projections_per_hash(bits)
        )
        for angle in unique_angles
    ]
    return np.array(probabilities, float)[inverse].reshape(np.shape(angles))


def _cross_polytope_collision_probability(num_projections: int, angle: float) -> float:
    """Return the probability that two vectors' largest projections share an axis and sign.

    On each axis the two projections are jointly normal, regardless of dimensionality.
    """
    x = np.arange(_GRID_STEP / 2, _GRID_END, _GRID_STEP)
    y, sine = x[:, None], math.sin(angle)
    same_sign, opposite_sign = (
        np.exp((2 * cosine * x * y - x**2 - y**2) / (2 * sine**2))
        * (_GRID_STEP**2 / (math.pi * sine))
        for cosine in (math.cos(angle), -math.cos(angle))
    )
    joint_cdf = same_sign + opposite_sign
    for axis in (0, 1):
        joint_cdf = joint_cdf.cumsum(axis) - joint_cdf / 2
    return num_projections * (same_sign * joint_cdf ** (num_projections - 1)).sum()

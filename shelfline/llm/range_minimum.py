"""Vectorised range minimum queries (RMQ) and binary searches over range minima.

Based on Bender and Farach-Colton, "The LCA problem revisited" (LATIN 2000).
"""

from __future__ import annotations

import numpy as np


class SparseTable:
    """An RMQ table whose level ``k`` stores the minimum of ``values[i : i + 2**k]`` at ``i``."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._levels = np.tile(values, (self._size.bit_length(), 1))
        for level in range(1, len(self._levels)):
            prev_level = self._levels[level - 1]
            half = 1 << level - 1
            self._levels[level, :-half] = np.minimum(
                prev_level[:-half], prev_level[half:]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of ``values[start:end]`` for each range. Ranges must be non-empty."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._levels[level, starts], self._levels[level, ends - (1 << level)]
        )

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the largest ``end`` per query such that all ``values[start:end] >= threshold``."""
        ends = starts.copy()
        for level in reversed(range(len(self._levels))):
            in_bounds = ends + (1 << level) <= self._size
            ends += (
                in_bounds & (self._levels[level].take(ends, mode="clip") >= thresholds)
            ) << level
        return ends

    def reach_left(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the smallest ``start`` per query with all ``values[start:end] >= threshold``."""
        starts = ends.copy()
        for level in reversed(range(len(self._levels))):
            next_starts = starts - (1 << level)
            can_extend = (next_starts >= 0) & (
                self._levels[level].take(next_starts, mode="clip") >= thresholds
            )
            starts -= can_extend << level
        return starts

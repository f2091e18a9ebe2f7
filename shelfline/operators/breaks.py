"""Natural breaks: split positive values into ranges that minimize squared error on a log scale.

Spark aggregates the values into a histogram, whose optimal breaks are then found exactly by dynamic
programming. Unlike k-means, this cannot converge to a poor local optimum and needs no seed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfline.operators.aggregates import summarize
from shelfline.session import collect_bounded

INITIAL_BIN_WIDTH = 0.005
MAX_BINS = 1_000_000

# If the within-bin error is at most this fraction of the between-bin error, the triangle inequality
# puts the result within 10% of the optimum over all possible breaks. Otherwise bins are refined.
MAX_BINNING_ERROR = 0.002


class ValueRange(NamedTuple):
    """The maximum and the geometric mean of the values in a range."""

    top: float
    centre: float


def _find_optimal_breaks(
    means: np.ndarray, weights: np.ndarray, num_segments: int
) -> list[int]:
    """Return the segment bounds that minimize the weighted squared error of ascending ``means``."""
    centred = means - np.average(means, weights=weights)
    cum_weight, cum_moment = (
        np.append(0, np.cumsum(terms)) for terms in (weights, weights * centred)
    )
    num_bins = len(means)
    explained_ss = np.full((num_segments + 1, num_bins + 1), -np.inf)
    explained_ss[0, 0] = 0
    last_split = np.zeros_like(explained_ss, dtype=int)

    def fill_dp_row(segment: int, ends: range, min_split: int, max_split: int) -> None:
        """Fill a DP row by divide and conquer; the best last split is nondecreasing in the end."""
        if not ends:
            return
        mid = len(ends) // 2
        end = ends[mid]
        splits = np.arange(min_split, min(max_split, end - 1) + 1)
        gains = explained_ss[segment - 1, splits] + (
            cum_moment[end] - cum_moment[splits]
        ) ** 2 / (cum_weight[end] - cum_weight[splits])
        explained_ss[segment, end], last_split[segment, end] = (
            gains.max(),
            splits[gains.argmax()],
        )
        fill_dp_row(segment, ends[:mid], min_split, last_split[segment, end])
        fill_dp_row(segment, ends[mid + 1 :], last_split[segment, end], max_split)

    for segment in range(1, num_segments + 1):
        fill_dp_row(segment, range(segment, num_bins + 1), segment - 1, num_bins)
    bounds = [num_bins]
    for segment in range(num_segments, 0, -1):
        bounds.insert(0, last_split[segment, bounds[0]])
    return bounds


def compute_natural_breaks(
    df: DataFrame, column: str, num_ranges: int
) -> list[ValueRange]:
    """Split a materialized column into ``num_ranges`` ascending ranges.

    A column with fewer distinct values gets one range per value.
    """
    bin_width = INITIAL_BIN_WIDTH
    while True:
        histogram = summarize(
            df.selectExpr(
                column,
                f"ln({column}) AS log",
                f"rint(log / double({bin_width})) AS bin",
            ),
            ["bin"],
            weight="count(*)",
            mean="avg(log)",
            error="if(min(log) = max(log), 0, var_pop(log) * count(*))",
            top=f"max({column})",
        )
        bins = sorted(collect_bounded(histogram, MAX_BINS, "histogram bins"))
        if not bins:
            return []
        _, weights, means, errors, max_values = np.array(bins).T
        bounds = _find_optimal_breaks(means, weights, min(num_ranges, len(bins)))
        centres = np.add.reduceat(means * weights, bounds[:-1]) / np.add.reduceat(
            weights, bounds[:-1]
        )
        between_bin_error = weights @ (means - np.repeat(centres, np.diff(bounds))) ** 2
        if errors.sum() <= MAX_BINNING_ERROR * between_bin_error:
            return [
                ValueRange(float(max_values[end - 1]), float(np.exp(mean)))
                for end, mean in zip(bounds[1:], centres)
            ]
        bin_width /= 8

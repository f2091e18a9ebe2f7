"""Least squares for ``value = item effect + cell effect``, with many items and few cells.

Demeaning each item's values removes the item effects and leaves one equation per cell. Spark
computes each matrix-vector product in one pass over the items, so neither the matrix nor anything
as large as the data is collected to the driver. Conjugate gradient, preconditioned by cell size,
needs about a dozen passes when the cells are well connected, regardless of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.operators.aggregates import summarize
from shelfline.operators.components import connected_components
from shelfline.session import checkpoint, collect_bounded, run_concurrently

MAX_CELLS = 1_000_000

# The solver stops when the mean residuals per cell fall to roughly this value.
RESIDUAL_TOLERANCE = 1e-9


def _multiply(items: DataFrame, cells: pa.Array, vector: np.ndarray) -> np.ndarray:
    """Multiply the system matrix by ``vector``: demean it within each item, then sum per cell."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(cells))
        for batch in batches:
            cell_idx = pc.index_in(batch["cells"].flatten(), cells).to_numpy()
            sizes = batch["cells"].value_lengths().to_numpy()
            means = np.add.reduceat(vector[cell_idx], np.cumsum(sizes) - sizes) / sizes
            sums += np.bincount(
                cell_idx, vector[cell_idx] - np.repeat(means, sizes), len(cells)
            )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"place": nonzero_idx, "total": sums[nonzero_idx]})

    partial_sums = items.selectExpr("observed.cell AS cells").mapInArrow(
        compute_partial_sums, "place LONG, total DOUBLE"
    )
    totals = summarize(partial_sums, ["place"], total="sum(total)").toArrow()
    return np.bincount(
        totals["place"].to_numpy(), totals["total"].to_numpy(), len(cells)
    )


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Solve by conjugate gradient; the result is unique up to a constant per connected component."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / sizes
    for _ in range(10 * len(rhs) + 1):
        error = residual @ (residual / sizes)
        if error <= RESIDUAL_TOLERANCE**2 * sizes.sum():
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual / sizes + residual @ (residual / sizes) / error * direction
    raise ArithmeticError("the cell effects did not converge")


def _label_components(items: DataFrame, cells: pa.Array) -> np.ndarray:
    """Return each cell's connected component label, where shared items connect cells."""
    edges = items.selectExpr(
        "array_min(observed.cell)", "explode(observed.cell)"
    ).distinct()
    components = connected_components(edges).toArrow()
    labels = np.arange(len(cells))
    node_idx, root_idx = (
        pc.index_in(components[column], cells).to_numpy() for column in ("node", "root")
    )
    labels[node_idx] = root_idx
    return np.unique(labels, return_inverse=True)[1]


def estimate_cell_effects(observations: DataFrame) -> DataFrame:
    """Estimate each cell's fixed effect from rows of ``item``, string ``cell`` and ``value``.

    Returns ``cell``, ``observations`` and ``effect``. The input must have at most one row per item
    and cell. Effects have a mean of 0 within each group of cells connected by shared items.
    """
    items = checkpoint(
        summarize(
            observations,
            ["item"],
            observed="collect_list(struct(cell, value))",
            mean="avg(value)",
        )
    )
    cell_stats = summarize(
        items.selectExpr("mean", "inline(observed)"),
        ["cell"],
        size="count(*)",
        excess="sum(value - mean)",
    )
    rows = sorted(collect_bounded(cell_stats, MAX_CELLS, "cells"))
    cells = pa.array([row.cell for row in rows], pa.string())
    sizes = np.array([row.size for row in rows], np.int64)
    rhs = np.array([row.excess for row in rows])
    effects, labels = run_concurrently(
        observations.sparkSession,
        lambda: _solve_linear_system(partial(_multiply, items, cells), rhs, sizes),
        lambda: _label_components(items, cells),
    )
    effects -= (np.bincount(labels, effects) / np.bincount(labels))[labels]
    result = {"cell": cells, "observations": sizes, "effect": effects}
    return observations.sparkSession.createDataFrame(pa.table(result))

"""Connected components of a graph of any size and diameter.

Follows the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014), which never increase the edge count. Between rounds, each task merges the
edges in its partition, which resolves most components immediately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.operators.aggregates import summarize
from shelfline.operators.skew import salted_join
from shelfline.session import checkpoint, materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node connected to each of ``0..size-1`` by ``left``-``right`` edges."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum node."""
    all_batches = list(batches)
    if not all_batches:
        return
    edges = pa.Table.from_batches(all_batches)
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    roots = find_component_roots(
        len(nodes), *(pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    )
    yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = summarize(edges, ["node"], least_node="least(node, min(root))")
    return salted_join(edges, min_neighbours, ["node"], spread_by="root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.where("root > node")
        .selectExpr("root AS node", "least_node AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges)
    return neighbours.selectExpr(
        "if(root = least_node, node, root) AS node", "least_node AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = summarize(
        _symmetrize_edges(edges), ["node"], degree="count(*)", hangs="any(root < node)"
    )
    return nodes.where("hangs AND degree > 1").isEmpty()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's minimum as ``root``.

    Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(edges.toDF("node", "root").where("node != root"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        num_partitions = max(parallelism, math.ceil(edges.count() / edges_per_task))
        partitioned = edges.repartitionByRange(num_partitions, "root", "node")
        merged = materialize(
            partitioned.mapInArrow(_merge_in_task, edges.schema.toNullable())
        )
        non_root_edges = merged.where("node != root")
        if _has_converged(non_root_edges):
            return merged.distinct()
        # A checkpoint inherits its plan's size estimate, which every join multiplies until the huge
        # number itself stalls planning. Writing a table resets the estimate to the actual size.
        edges = materialize(_small_star(checkpoint(_large_star(non_root_edges))))

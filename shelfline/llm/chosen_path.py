"""Candidate generation for a set similarity join, using random trees over MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). The
path to a node selects a signature position, and the node's documents are split by their MinHash
value at that position. Small nodes are compared exhaustively.

A cluster of near-duplicates would stay together for hundreds of levels. To avoid this, a large node
compares each member with its most central member, the *hub*, and moves it directly to the node
where its path diverges from the hub's. This costs one comparison per member. Two similar members
that are both dissimilar to the hub move to the same node with probability at least 1/3, which the
number of trees accounts for. If one of them is very close to the hub, every tree may separate them;
``crowds.merge_hub_components`` finds those pairs with an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from shelfline.llm.batches import (
    Batches,
    flatten_binary,
    run_start_mask,
    splitmix64,
    align_batches_to_groups,
)
from shelfline.llm.shingles import NUM_PERMUTATIONS, MINHASH_DTYPE
from shelfline.operators.aggregates import summarize
from shelfline.session import materialize

# Split these levels unconditionally: at scale, nodes this close to the root are too large to search.
_INITIAL_LEVELS = 4
_PAIR_COLUMNS = ["size", "hub", "id", "partner"]
_PAIR_SCHEMA = "size BIGINT, hub BIGINT, id BIGINT, partner BIGINT"


@dataclass(frozen=True)
class ChosenPath:
    """Chosen Path search for pairs with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the target for pairs exactly at the threshold and close to a dense cluster; recall
    for other pairs is much higher. Nodes with up to ``leaf_size`` members are compared exhaustively,
    those with up to ``task_size`` are split within one task, and larger ones across executors.
    """

    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 32
    task_size: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        recall_per_tree = self.threshold**_INITIAL_LEVELS / 3
        return math.ceil(math.log(1 - self.recall) / math.log(1 - recall_per_tree))

    def _look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Test if estimated similarity is at most four standard deviations below the threshold."""
        expected_matches = NUM_PERMUTATIONS * self.threshold
        stddev = math.sqrt(expected_matches * (1 - self.threshold))
        return (left == right).sum(axis=1) >= expected_matches - 4 * stddev

    def branch_rows(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Assign rows to child nodes. Each row must include its current node's size and hub."""
        for batch in batches:
            ids = batch["id"].to_numpy()
            hub_ids = batch["hub"].field("id").to_numpy()
            signatures = _sketch_matrix(batch["sketch"])
            hub_signatures = _sketch_matrix(batch["hub"].field("sketch"))
            children, diverges = _find_divergent_nodes(
                batch["node"].to_numpy(), signatures, hub_signatures
            )
            yield pa.record_batch(
                {
                    "size": batch["size"],
                    "hub": hub_ids,
                    "id": ids,
                    "partner": pa.array(
                        hub_ids, mask=~self._look_alike(signatures, hub_signatures)
                    ),
                    "node": pa.array(children, mask=~diverges),
                    "centrality": batch["centrality"],
                    "sketch": batch["sketch"],
                }
            )

    def search_nodes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Traverse each batch's nodes breadth-first to the leaves, yielding candidate pairs."""
        for batch in align_batches_to_groups(batches, "node"):
            batch = batch.sort_by([("centrality", "descending"), ("id", "descending")])
            frontier = (
                batch["node"].to_numpy(),
                batch["id"].to_numpy(),
                _sketch_matrix(batch["sketch"]),
            )
            while len(frontier[0]):
                order = np.argsort(frontier[0], kind="stable")
                nodes, ids, signatures = (array[order] for array in frontier)
                starts = np.flatnonzero(run_start_mask(nodes))
                sizes = np.diff(starts, append=len(nodes))
                hub_rows = np.repeat(starts, sizes)
                node_sizes = np.repeat(sizes, sizes)
                for rows, partner_rows in self._comparisons(hub_rows, node_sizes):
                    is_similar = self._look_alike(
                        signatures[rows], signatures[partner_rows]
                    )
                    rows = rows[is_similar]
                    partner_rows = partner_rows[is_similar]
                    columns = [
                        node_sizes[rows],
                        ids[hub_rows[rows]],
                        ids[rows],
                        ids[partner_rows],
                    ]
                    yield pa.record_batch(columns, _PAIR_COLUMNS)
                split_rows = np.flatnonzero(node_sizes > self.leaf_size)
                children, diverges = _find_divergent_nodes(
                    nodes[split_rows],
                    signatures[split_rows],
                    signatures[hub_rows[split_rows]],
                )
                frontier = (
                    children[diverges],
                    ids[split_rows[diverges]],
                    signatures[split_rows[diverges]],
                )

    def _comparisons(
        self, hub_rows: np.ndarray, node_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices to compare: member-hub pairs in large nodes, all pairs in leaves."""
        split_rows = np.flatnonzero(node_sizes > self.leaf_size)
        leaf_rows = np.flatnonzero(node_sizes <= self.leaf_size)
        yield split_rows, hub_rows[split_rows]
        offset = 1
        while len(leaf_rows := leaf_rows[leaf_rows - offset >= hub_rows[leaf_rows]]):
            yield leaf_rows, leaf_rows - offset
            offset += 1


def _sketch_matrix(signatures: pa.Array) -> np.ndarray:
    return (
        flatten_binary(signatures)[0].view(MINHASH_DTYPE).reshape(-1, NUM_PERMUTATIONS)
    )


def _find_divergent_nodes(
    nodes: np.ndarray, signatures: np.ndarray, hub_signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's first node off its hub's path, and a mask of members that diverge."""
    seeds = splitmix64(nodes)
    priorities = splitmix64(
        seeds[:, None] + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    )
    differs = signatures != hub_signatures
    rows = np.arange(len(nodes))
    positions = np.where(differs, priorities, 0).argmax(axis=1)
    children = splitmix64(priorities[rows, positions] ^ signatures[rows, positions])
    return children.view(np.int64), differs.any(axis=1)


def find_candidate_pairs(search: ChosenPath, signatures: DataFrame) -> DataFrame:
    """Return distinct ``id``, ``partner`` pairs from materialized ``id, copies, sketch`` rows.

    ``partner`` is the more central document. ``size`` and ``hub`` describe the pair's largest
    common node.
    """
    members = _build_initial_nodes(search, signatures)
    small_node_dfs = []
    pair_dfs = []
    while True:
        nodes = summarize(
            members,
            ["node"],
            size="count(*)",
            hub="max(struct(centrality, id, sketch))",
        )
        large_nodes = materialize(nodes.where(col("size") > search.task_size))
        if large_nodes.isEmpty():
            break
        small_node_dfs.append(members.join(large_nodes, "node", "anti"))
        schema = f"{_PAIR_SCHEMA}, node BIGINT, centrality DOUBLE, sketch BINARY"
        branched = materialize(
            members.join(large_nodes, "node").mapInArrow(search.branch_rows, schema)
        )
        pair_dfs.append(branched.where("partner IS NOT NULL").select(_PAIR_COLUMNS))
        members = branched.where("node IS NOT NULL").select(members.columns)
    partitioned = reduce(DataFrame.unionByName, small_node_dfs, members).repartition(
        "node"
    )
    local_pairs = partitioned.sortWithinPartitions("node").mapInArrow(
        search.search_nodes, _PAIR_SCHEMA
    )
    all_pairs = reduce(DataFrame.union, pair_dfs, local_pairs).where("id != partner")
    distinct_pairs = summarize(
        all_pairs, ["id", "partner"], node="max(struct(size, hub))"
    )
    return materialize(distinct_pairs.select("id", "partner", "node.*"))


def find_dense_node_members(search: ChosenPath, pairs: DataFrame) -> DataFrame:
    """Return ``hub`` and ``id`` for candidate pairs from nodes not compared exhaustively."""
    return pairs.where(col("size") > min(search.leaf_size, search.task_size)).select(
        "hub", "id"
    )


def _build_initial_nodes(search: ChosenPath, signatures: DataFrame) -> DataFrame:
    """Return one row per document and node after the initial levels, dropping singleton nodes.

    A document's centrality increases with the total size of its nodes across all trees.
    """
    tree_expr = f"explode(sequence(1, {search.trees})) AS tree"
    paths = signatures.selectExpr("*", tree_expr).withColumn("node", xxhash64("tree"))
    position = f"int(pmod(node, {NUM_PERMUTATIONS})) * {MINHASH_DTYPE.itemsize} + 1"
    child = expr(
        f"xxhash64(node, substring(sketch, {position}, {MINHASH_DTYPE.itemsize}))"
    )
    for _ in range(_INITIAL_LEVELS):
        paths = paths.withColumn("node", child)
    shared_nodes = materialize(paths.groupBy("node").count().where("count > 1"))
    nodes_by_doc = summarize(
        paths.join(shared_nodes, "node"),
        ["id"],
        nodes="collect_set(node)",
        company="sum(count)",
    )
    return materialize(nodes_by_doc.join(signatures, "id")).selectExpr(
        "explode(nodes) AS node", "id", "company - 1 / copies AS centrality", "sketch"
    )

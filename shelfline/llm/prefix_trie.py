"""Build a prefix trie of conversation turns and count the tokens saved by prefix sharing.

Turns are hashed on read, so no text is shuffled. Conversations are range partitioned by their
digests and then by id, which avoids skew when there are many duplicates. Each task processes its
partition block by block. Only the few nodes that span blocks need to be merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_count

from shelfline.llm.batches import Batches, column, slice_batches, text_or_empty
from shelfline.llm.prefix_blocks import (
    DIGEST_BYTES,
    NO_NEIGHBOUR,
    NODE_SCHEMA,
    PrefixBlock,
    BlockBoundaries,
    common_prefix_lengths,
)
from shelfline.operators.aggregates import summarize
from shelfline.session import checkpoint, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TURNS_PER_BLOCK = 1 << 17

_ID_BATCH_SIZE = 4096
# Number of low bits in which ``monotonically_increasing_id`` stores the per-partition row index.
_ROW_BITS = 33


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with a node per distinct turn prefix; its members are the conversations under it.

    ``members`` holds each conversation's ``id``, its ``rank`` in trie order, its ``depth`` and a
    digest of its full ``sequence``. Training or serving in rank order maximises prefix reuse.

    ``nodes`` is keyed by ``id`` (the minimum member id) and ``depth``, and references the parent by
    ``parent_id``. A node's ``n_convs`` members have consecutive ranks starting at ``first_rank``,
    and the first ``n_ends`` of them end at the node. ``n_tokens`` counts the tokens of its last
    turn, ``n_children`` its children, ``n_leaves`` the leaves of its subtree, and ``saved_tokens``
    the tokens saved in the subtree if each turn is processed once for all members. A subtree
    includes its own root.
    """

    nodes: DataFrame
    members: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn; null for the root."""
        texts = self.turns.selectExpr("id", "digest AS last_turn", "role", "text")
        join_keys = ["id", "last_turn"]
        return self.nodes.join(texts.dropDuplicates(join_keys), join_keys, "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids ending at each.

        The ids are sorted ascending and comma-separated. SHA-256 cannot be parallelised, so each
        node's list is streamed through a single hasher in pre-aggregated chunks.
        """
        id_chunks = summarize(
            self.members.withColumn("piece", expr(f"rank div {_ID_BATCH_SIZE}")),
            ["sequence", "depth", "piece"],
            first_rank="min(rank)",
            ids="binary(array_join(CAST(sort_array(collect_list(id)) AS ARRAY<STRING>), ','))",
        )
        digests = (
            id_chunks.repartition("sequence")
            .sortWithinPartitions("first_rank")
            .mapInArrow(
                _hash_id_lists, "first_rank BIGINT, depth BIGINT, ends_sha256 STRING"
            )
        )
        joined = self.nodes.join(digests, ["first_rank", "depth"], "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _hash_id_list(chunks: Iterator[dict]) -> dict:
    first_chunk = next(chunks)
    hasher = hashlib.sha256(first_chunk["ids"])
    for chunk in chunks:
        hasher.update(b"," + chunk["ids"])
    node_key = {"first_rank": first_chunk["first_rank"], "depth": first_chunk["depth"]}
    return node_key | {"ends_sha256": hasher.hexdigest()}


def _hash_id_lists(batches: Batches) -> Batches:
    chunks = (
        chunk for batch in slice_batches(batches, "ids") for chunk in batch.to_pylist()
    )
    digests = (
        _hash_id_list(group) for _, group in groupby(chunks, itemgetter("sequence"))
    )
    while rows := list(islice(digests, _ID_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows)


def _build_sorted_paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation, range partitioned, sorted and checkpointed.

    ``part`` is the partition id and ``place`` is the row index within the partition.
    """
    turn_structs = turns.selectExpr("id", "struct(turn, digest, tokens) AS step")
    if ids is not None:
        turn_structs = turn_structs.union(
            ids.toDF("id").selectExpr("bigint(id)", "NULL")
        )
    paths = summarize(
        turn_structs.where("id IS NOT NULL"),
        ["id"],
        steps="sort_array(collect_list(step))",
    ).selectExpr(
        "id",
        "unhex(array_join(transform(steps.digest, digest -> hex(digest)), '')) AS path",
        "steps.tokens AS tokens",
    )
    row_index_expr = f"monotonically_increasing_id() % {1 << _ROW_BITS} AS place"
    sorted_paths = paths.repartitionByRange("path", "id").sortWithinPartitions(
        "path", "id"
    )
    return checkpoint(
        sorted_paths.selectExpr("*", "spark_partition_id() AS part", row_index_expr)
    )


def _borders(paths: DataFrame) -> dict[int, BlockBoundaries]:
    """Return the boundaries of each partition. Collects one row per shuffle partition."""
    stats_df = summarize(
        paths, ["part"], rows="count(*)", low="min(path)", high="max(path)"
    )
    partition_stats = sorted(stats_df.collect())
    boundary_paths = pa.array(
        [path for stats in partition_stats for path in (stats.low, stats.high)],
        pa.binary(),
    )
    lcp = [
        NO_NEIGHBOUR,
        *common_prefix_lengths(boundary_paths)[1::2].tolist(),
        NO_NEIGHBOUR,
    ]
    borders, rank = {}, 0
    for stats, (before, after) in zip(partition_stats, pairwise(lcp)):
        borders[stats.part] = BlockBoundaries(rank, before, after)
        rank += stats.rows
    return borders


def _find_partition_nodes(
    borders: dict[int, BlockBoundaries], turns_per_block: int, batches: Batches
) -> Batches:
    def boundary_lcp(left: pa.RecordBatch, right: pa.RecordBatch) -> int:
        return common_prefix_lengths(
            pa.concat_arrays([left["path"][-1:], right["path"][:1]])
        ).item()

    prev_block = None
    blocks = slice_batches(batches, "path", turns_per_block * DIGEST_BYTES)
    for block, next_block in pairwise(chain(blocks, [None])):
        partition_bounds = borders[block["part"][0].as_py()]
        block_bounds = BlockBoundaries(
            partition_bounds.first_rank + block["place"][0].as_py(),
            (
                partition_bounds.before
                if prev_block is None
                else boundary_lcp(prev_block, block)
            ),
            (
                partition_bounds.after
                if next_block is None
                else boundary_lcp(block, next_block)
            ),
        )
        yield PrefixBlock(block, block_bounds).nodes()
        prev_block = block


def _merge_partial_nodes(block_nodes: DataFrame) -> DataFrame:
    """Aggregate the nodes that span blocks and update their children's ``parent_id``.

    The join key includes the block to avoid skew on parents with many children, such as the root.
    """
    partial_nodes = block_nodes.where("node IS NOT NULL")
    sum_cols = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
    agg_exprs = {
        name: f"{'sum' if name in sum_cols else 'min'}({name})"
        for name in block_nodes.columns
    }
    del agg_exprs["node"]
    merged_nodes = materialize(summarize(partial_nodes, ["node"], **agg_exprs))
    parents = partial_nodes.select("block", "node").join(
        merged_nodes.select("node", "id"), "node"
    )
    nodes = block_nodes.where("node IS NULL").unionByName(merged_nodes)
    updated_children = nodes.drop("parent_id").join(
        parents.toDF("parent", "block", "parent_id"), ["parent", "block"]
    )
    return (
        nodes.where("parent IS NULL")
        .unionByName(updated_children)
        .drop("block", "node", "parent")
    )


def build_prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    token_pattern: str = WORD_PATTERN,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns``.

    ``ids`` is an optional single-column DataFrame that can add conversations with no turns.

    Two turns are equal if their role and full text match; a null role or text is treated as empty.
    Turns are ordered by turn number, nulls first, with ties broken by digest for determinism.
    Duplicate rows count as repeated turns. Rows with a null id are ignored, and if there are no
    conversations the trie has no root. Each conversation is shuffled as a single row, at 20 bytes
    per turn.
    """
    normalized_turns = turns.select(
        column(id_col).cast("long").alias("id"),
        column(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    digest_expr = f"unhex(left(sha2(concat(length(role), ':', role, text), 256), {2 * DIGEST_BYTES}))"
    hashed_turns = normalized_turns.withColumns(
        {
            "digest": expr(digest_expr),
            "tokens": regexp_count("text", lit(token_pattern)),
        }
    )
    paths = _build_sorted_paths(hashed_turns, ids)
    borders = _borders(paths)
    block_nodes = paths.mapInArrow(
        partial(_find_partition_nodes, borders, turns_per_block), NODE_SCHEMA
    )

    rank_offsets = [0] * (max(borders, default=0) + 1)
    for partition_id, bounds in borders.items():
        rank_offsets[partition_id] = bounds.first_rank
    members = paths.selectExpr(
        "id",
        f"get(array({', '.join(map(str, rank_offsets))}), part) + place AS rank",
        "bigint(size(tokens)) AS depth",
        "unhex(sha2(path, 256)) AS sequence",
    )
    return PrefixTrie(
        _merge_partial_nodes(materialize(block_nodes)), members, hashed_turns
    )

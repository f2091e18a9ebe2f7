"""Compute the trie nodes for one block of sorted conversations.

The conversations under a node form a contiguous interval, which ends where the longest common
prefix (LCP) of adjacent rows drops below the node's depth. Each candidate prefix finds its interval
with two binary searches over range minima of the LCP array, and its statistics come from range
minimum queries and prefix sums. Candidates are processed independently, so no stack is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128

from shelfline.llm.batches import concat_ranges, flatten_binary
from shelfline.llm.range_minimum import SparseTable

# A conversation's ``path`` is the concatenation of its turn digests.
DIGEST_BYTES = 16

# Sentinel LCP length for a missing neighbour. It is negative so that even the root is not shared.
NO_NEIGHBOUR = -1

NODE_SCHEMA = (
    "block BIGINT, node BINARY, parent BINARY, id BIGINT, depth BIGINT, parent_id BIGINT, "
    "first_rank BIGINT, n_convs BIGINT, n_ends BIGINT, n_children BIGINT, n_leaves BIGINT, "
    "saved_tokens BIGINT, n_tokens BIGINT, last_turn BINARY"
)


@dataclass(frozen=True)
class BlockBoundaries:
    """A block's starting rank and its LCP lengths with the rows just before and after it."""

    first_rank: int
    before: int
    after: int


def common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return the LCP length, in turns, of each pair of adjacent paths."""
    data, offsets = flatten_binary(paths)
    digests = data.view(f"S{DIGEST_BYTES}")
    starts = offsets // DIGEST_BYTES
    lengths = np.diff(starts)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_idx = np.repeat(np.arange(len(lcp)), lcp)
    turn_idx = concat_ranges(lcp)
    is_mismatch = (
        digests[starts[pair_idx] + turn_idx] != digests[starts[pair_idx + 1] + turn_idx]
    )
    np.minimum.at(lcp, pair_idx[is_mismatch], turn_idx[is_mismatch])
    return lcp


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _prefix_digests(path: bytes, max_depth: int) -> list[bytes]:
    """Return a digest for each prefix of the path, from 0 to ``max_depth`` turns inclusive."""
    hasher, digests = xxh3_128(), []
    for depth in range(max_depth + 1):
        digests.append(hasher.digest())
        hasher.update(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES])
    return digests


class PrefixBlock:
    """A block of rows with ``id``, ``path`` and per-turn ``tokens``, sorted by path.

    A row's candidate nodes are its prefixes, starting from its LCP with the previous row.
    Candidate ``c`` is the first ``depth[c]`` turns of ``row[c]`` and covers ``first[c]:end[c]``.
    """

    def __init__(self, rows: pa.RecordBatch, boundaries: BlockBoundaries):
        self._rows, self._borders = rows, boundaries
        self._digests, byte_offsets = flatten_binary(rows["path"])
        self._starts = byte_offsets // DIGEST_BYTES
        self._lengths = np.diff(self._starts)
        lcp = common_prefix_lengths(rows["path"])
        self._shared = np.concatenate([[boundaries.before], lcp, [boundaries.after]])

        min_depths = np.concatenate([[0], lcp])
        counts = self._lengths - min_depths + 1
        self._row = np.repeat(np.arange(len(rows)), counts)
        self._depth = min_depths[self._row] + concat_ranges(counts)
        lcp_table = SparseTable(lcp)
        self._first = lcp_table.reach_left(self._row, self._depth)
        self._end = lcp_table.reach_right(self._row, self._depth) + 1

        # Each node is represented by the candidate from the first row in its interval.
        offsets = _prefix_sums(counts)
        self._node = offsets[self._first] + self._depth - min_depths[self._first]
        self._whole_rows = offsets[1:] - 1

    def nodes(self) -> pa.RecordBatch:
        """Return the block's nodes as a record batch matching ``NODE_SCHEMA``.

        A node that spans blocks has partial counts for this block only, and a ``node`` key that is
        identical in every block it spans. Its children reference that key in ``parent``.
        """
        is_root = self._depth == 0
        keys = self._crossing_keys()
        parents = np.roll(self._node, 1)
        is_new_child = ~is_root & (self._depth > self._shared[self._row])
        ids = SparseTable(self._rows["id"].to_numpy()).minimum(self._first, self._end)
        leaf_sums = _prefix_sums(self._shared[1:] < self._lengths)
        columns = {
            "block": np.full(len(ids), self._borders.first_rank),
            "node": keys,
            "parent": keys.take(pa.array(parents, mask=is_root)),
            "id": ids,
            "depth": self._depth,
            "parent_id": pa.array(ids[parents], mask=is_root),
            "first_rank": self._borders.first_rank + self._first,
            "n_convs": self._end - self._first,
            "n_ends": np.bincount(self._node[self._whole_rows], minlength=len(ids)),
            "n_children": np.bincount(parents[is_new_child], minlength=len(ids)),
            "n_leaves": leaf_sums[self._end] - leaf_sums[self._first],
            **self._token_figures(),
            "last_turn": self._last_turns(),
        }
        return pa.record_batch(columns).filter(self._first == self._row)

    def _reaches_back(self) -> np.ndarray:
        return self._shared[self._first] >= self._depth

    def _crossing_keys(self) -> pa.Array:
        paths = self._rows["path"]
        spans_previous = self._reaches_back()
        left_keys = _prefix_digests(paths[0].as_py(), self._borders.before)
        right_keys = _prefix_digests(paths[-1].as_py(), self._borders.after)
        is_local = ~spans_previous & (self._shared[self._end] < self._depth)
        indices = self._depth + np.where(spans_previous, 0, len(left_keys))
        return pa.array(left_keys + right_keys, pa.binary()).take(
            pa.array(indices, mask=is_local)
        )

    def _token_figures(self) -> dict[str, np.ndarray]:
        """Compute token counts. In a subtree, each row after the first saves its LCP tokens."""
        token_sums = _prefix_sums(self._rows["tokens"].flatten().to_numpy())
        starts = self._starts[:-1]

        def count_prefix_tokens(
            rows: np.ndarray | slice, depths: np.ndarray
        ) -> np.ndarray:
            return (
                token_sums[starts[rows] + np.maximum(depths, 0)]
                - token_sums[starts[rows]]
            )

        lcp_sums = _prefix_sums(count_prefix_tokens(slice(None), self._shared[:-1]))
        ancestor_tokens = count_prefix_tokens(self._row, self._depth - 1)
        reuse_start = self._first + ~self._reaches_back()
        return {
            "saved_tokens": lcp_sums[self._end]
            - lcp_sums[reuse_start]
            - (self._end - reuse_start) * ancestor_tokens,
            "n_tokens": count_prefix_tokens(self._row, self._depth) - ancestor_tokens,
        }

    def _last_turns(self) -> pa.Array:
        digests = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(DIGEST_BYTES),
            self._starts[-1],
            [None, pa.py_buffer(self._digests)],
        )
        indices = pa.array(
            self._starts[self._row] + self._depth - 1, mask=self._depth == 0
        )
        return digests.take(indices).cast(pa.binary())

"""Exact similarity search among documents that were compared only with their hub.

A hub represents the members in its connected component. A member outside that component (flagged
``stray``) may still be similar to one of them, so the hub's group is searched for cross-component
edges.

Each shingle set is shuffled as its diffs (``changes``), the symmetric difference with the hub's
set. Two sets have the same symmetric difference as their diffs. They are therefore similar if twice
the number of shared diffs is at least the sum of their ``excess`` values, where ``excess`` is a
set's diff count minus its share of the allowed difference. Prefix filtering groups members by their
rarest shared diff, and only if enough diffs remain to reach the threshold. Pages generated from the
same template share no rare diff, so they are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfline.llm.batches import (
    Batches,
    concat_ranges,
    run_start_mask,
    slice_batches,
    align_batches_to_groups,
)
from shelfline.llm.bloom import bloom_join
from shelfline.llm.shingles import shingle_set
from shelfline.operators.aggregates import summarize
from shelfline.operators.components import connected_components
from shelfline.session import materialize

MEMBERS_PER_BLOCK = 1024
DIFFS_PER_BLOCK = 1 << 19

_TEXTS_PER_CHUNK = 64
# Tolerance for floating-point pruning. The final similarity check uses exact arithmetic.
_EPSILON = 1e-6

_MEMBER = ["hub", "id"]
_MEETING = ["hub", "change"]


def merge_hub_components(
    components: DataFrame,
    hub_members: DataFrame,
    texts: DataFrame,
    words_per_shingle: int,
    threshold: Fraction,
) -> DataFrame:
    """Merge ``components`` wherever two members of the same hub are similar.

    ``hub_members`` has one ``hub``, ``id`` row for each member that was compared with its hub.
    """
    components = materialize(components)
    members = materialize(
        hub_members.join(components.toDF("id", "root"), "id", "left")
        .join(components.toDF("hub", "hub_root"), "hub", "left")
        .selectExpr(
            "hub",
            "id",
            "nvl(root, id) AS root",
            "nvl(root, id) != nvl(hub_root, hub) AS stray",
        )
    )
    if members.where("stray").isEmpty():
        return components
    excess_expr = (
        f"size(changes) - size * {float((1 - threshold) / (1 + threshold))}D AS excess"
    )
    member_diffs = _with_hub_diffs(
        materialize(_group_overlapping_hubs(members)), texts, words_per_shingle
    )
    member_diffs = materialize(member_diffs.selectExpr("*", excess_expr))
    candidate_groups = materialize(
        _group_by_rare_diffs(member_diffs).unionByName(
            _group_with_min_excess_member(member_diffs)
        )
    )
    edges = materialize(
        _tiles(candidate_groups)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_search_tiles, threshold), "node BIGINT, root BIGINT")
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _group_overlapping_hubs(members: DataFrame) -> DataFrame:
    """Keep hub groups with a ``stray`` member and merge each into the largest one it overlaps."""
    hubs = summarize(members, ["hub"], crowd="count(*)", strays="any(stray)").where(
        "strays"
    )
    members = members.join(materialize(hubs), "hub")
    largest_hubs = summarize(members, ["id"], largest="max(struct(crowd, hub))")
    hub_mapping = summarize(
        members.join(largest_hubs, "id"), ["hub"], family="max(largest).hub"
    )
    joined = members.join(materialize(hub_mapping), "hub")
    return joined.selectExpr("family AS hub", "id", "root").distinct()


def _with_hub_diffs(
    members: DataFrame, texts: DataFrame, words_per_shingle: int
) -> DataFrame:
    """Add each member's shingle count (``size``) and diffs against its hub (``changes``)."""
    hubs = materialize(
        summarize(members, ["hub"], parts=f"ceil(count(*) / {_TEXTS_PER_CHUNK})")
    )
    salted_members = members.join(hubs, "hub").selectExpr(
        *members.columns, "pmod(xxhash64(id), parts) AS part"
    )
    replicated_hubs = hubs.selectExpr(
        "hub", "hub AS id", "explode(sequence(0, parts - 1)) AS part"
    )
    assignments = materialize(
        salted_members.unionByName(replicated_hubs, allowMissingColumns=True)
    )
    schema = "hub BIGINT, id BIGINT, root BIGINT, size BIGINT, changes ARRAY<BIGINT>"
    return (
        bloom_join(texts, assignments, "id")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", expr("root IS NOT NULL"), "id", "text")
        .select("hub", "id", "root", "text")
        .mapInArrow(partial(_diff_against_hub, words_per_shingle), schema)
        .where("root IS NOT NULL")
    )


def _diff_against_hub(words_per_shingle: int, batches: Batches) -> Batches:
    """Diff each text's shingles against its hub's. The hub row must come first in its group."""
    current_hub, hub_shingles = None, None
    for batch in slice_batches(batches, "text"):
        sizes, diffs = [], []
        for hub, text in zip(batch["hub"].to_pylist(), batch["text"].to_pylist()):
            shingles = shingle_set(text, words_per_shingle)
            if hub != current_hub:
                current_hub, hub_shingles = hub, shingles
            sizes.append(len(shingles))
            diffs.append(
                np.setxor1d(shingles, hub_shingles, assume_unique=True).view(np.int64)
            )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, sizes, pa.array(diffs, pa.list_(pa.int64()))],
            [*passthrough.column_names, "size", "changes"],
        )


def _block_fraction_expr() -> str:
    """Return a SQL expression for the fraction of a block that one member occupies."""
    return f"greatest(1 / {MEMBERS_PER_BLOCK}, size(changes) / {DIFFS_PER_BLOCK})"


def _filter_cross_component_diffs(
    holders: DataFrame, /, **aggregations: str
) -> DataFrame:
    """Keep rows whose diff occurs in multiple components, adding per-diff ``aggregations``."""
    diff_stats = summarize(
        holders, _MEETING, mixed="min(root) != max(root)", **aggregations
    )
    return holders.join(materialize(diff_stats.where("mixed").drop("mixed")), _MEETING)


def _select_prefix_filter_keys(member_diffs: DataFrame) -> DataFrame:
    """Collect as ``meetings`` each member's diffs that could be the rarest shared with a match.

    For each diff, one component (most likely the largest) is only indexed. The others are flagged
    ``seeks`` and probe the index.
    """
    postings = member_diffs.selectExpr(
        *_MEMBER, "root", "excess", "explode(changes) AS change"
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY hub, id ORDER BY holders DESC, change)"
    )
    ranked = _filter_cross_component_diffs(postings, holders="count(*)").selectExpr(
        *postings.columns, f"2 * {frequency_rank} - excess + {_EPSILON} AS spare"
    )
    eligible = _filter_cross_component_diffs(
        materialize(ranked), least="min(excess)", most="max(spare)"
    )
    eligible = eligible.where("spare >= least AND most >= excess")
    prefix_keys = _filter_cross_component_diffs(
        eligible, waiting="max_by(root, xxhash64(id))"
    )
    return summarize(
        prefix_keys,
        _MEMBER,
        meetings="collect_list(struct(change, root != waiting AS seeks))",
    )


def _group_by_rare_diffs(member_diffs: DataFrame) -> DataFrame:
    """Return one row per member and candidate group (``meeting``).

    All of a hub's members go into a single group if that shuffles fewer diffs.
    """
    members = materialize(
        member_diffs.join(_select_prefix_filter_keys(member_diffs), _MEMBER)
    )
    replication_factor = f"sum(size(meetings) * {_block_fraction_expr()}) / sum({_block_fraction_expr()})"
    hub_strategies = summarize(
        members,
        ["hub"],
        as_one=f"ceil(sum({_block_fraction_expr()})) <= {replication_factor}",
    )
    single_group = "array(named_struct('change', 0L, 'seeks', array_contains(meetings.seeks, true)))"
    return (
        members.join(materialize(hub_strategies), "hub")
        .selectExpr("*", f"inline(if(as_one, {single_group}, meetings))")
        .selectExpr("xxhash64(hub, change) AS meeting", "seeks", *member_diffs.columns)
    )


def _group_with_min_excess_member(member_diffs: DataFrame) -> DataFrame:
    """Group members with their hub's minimum-excess member to cover matches with no shared diff.

    If two members match without sharing a diff, both also match the minimum-excess member.
    """
    min_excess_members = summarize(
        member_diffs, ["hub"], plainest="min(struct(excess, id, root))"
    )
    return (
        member_diffs.join(materialize(min_excess_members), "hub")
        .where(f"excess + plainest.excess <= {_EPSILON}")
        .where("id = plainest.id OR root != plainest.root")
        .selectExpr(
            "xxhash64(hub) AS meeting",
            "id = plainest.id AS seeks",
            *member_diffs.columns,
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Split each candidate group into tiles, one per block of probe rows and block of members."""
    grid_sizes = summarize(
        members,
        ["meeting"],
        height=f"ceil(sum({_block_fraction_expr()}) FILTER (WHERE seeks))",
        width=f"ceil(sum({_block_fraction_expr()}))",
        mixed="min(root) != max(root)",
    )
    with_grid = members.join(materialize(grid_sizes.where("mixed")), "meeting")
    probe_side = with_grid.where("seeks").selectExpr(
        "*",
        "pmod(xxhash64(id), height) AS down",
        "explode(sequence(0, width - 1)) AS across",
    )
    build_side = with_grid.withColumn("seeks", lit(False)).selectExpr(
        "*",
        "explode(sequence(0, height - 1)) AS down",
        "pmod(xxhash64(id), width) AS across",
    )
    return probe_side.unionByName(build_side).selectExpr(
        "xxhash64(meeting, down, across) AS tile", "seeks", "root", "size", "changes"
    )


def _search_tiles(threshold: Fraction, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "tile"):
        tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
        for start, end in pairwise([*tile_starts, len(batch)]):
            if edges := list(
                _find_tile_edges(batch.slice(start, end - start), threshold)
            ):
                yield pa.RecordBatch.from_pylist(edges)


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterator[dict[str, int]]:
    """Yield edges between components, skipping pairs already connected within this tile."""
    is_probe, roots, sizes = (
        tile[name].to_numpy(zero_copy_only=False, writable=True)
        for name in ("seeks", "root", "size")
    )
    diffs = tile["changes"].flatten().to_numpy()
    max_distance = float(1 - threshold) + _EPSILON
    lengths = tile["changes"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(tile)), lengths)
    build_positions = np.flatnonzero(~is_probe[row_indices])
    build_positions = build_positions[np.argsort(diffs[build_positions])]
    index = diffs[build_positions]
    row_indices = row_indices[build_positions]
    for row in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (roots != roots[row])
        if not is_candidate.any():
            continue
        probe_diffs = tile["changes"][row].values.to_numpy()
        starts = np.searchsorted(index, probe_diffs)
        counts = np.searchsorted(index, probe_diffs, "right") - starts
        hits = row_indices[np.repeat(starts, counts) + concat_ranges(counts)]
        symmetric_diff = (
            len(probe_diffs) + lengths - 2 * np.bincount(hits, minlength=len(tile))
        )
        intersection = (sizes[row] + sizes - symmetric_diff) // 2
        union = intersection + symmetric_diff
        for other in np.flatnonzero(
            is_candidate & (intersection > 0) & (symmetric_diff <= max_distance * union)
        ):
            min_root, max_root = sorted((int(roots[row]), int(roots[other])))
            if min_root != max_root and int(intersection[other]) >= threshold * int(
                union[other]
            ):
                roots[roots == max_root] = min_root
                yield {"node": max_root, "root": min_root}

"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are collapsed to one representative. Chosen-path trees generate
candidate pairs, each pair is verified on the full sets, and the verified edges are grouped into
connected components. A document that appears to be the hub of a dense node but is still outside its
component is then compared with that node's members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from shelfline.llm.batches import Batches, select_id_and_bytes, slice_batches
from shelfline.llm.bloom import bloom_join
from shelfline.llm.chosen_path import (
    ChosenPath,
    find_candidate_pairs,
    find_dense_node_members,
)
from shelfline.llm.crowds import merge_hub_components
from shelfline.llm.shingles import (
    meets_jaccard_threshold,
    shingle_set,
    minhash_signature,
)
from shelfline.operators.aggregates import get_latest_per_key, summarize
from shelfline.operators.components import connected_components
from shelfline.session import materialize, materialize_result

WORDS_PER_SHINGLE = 5

_PROBES_PER_GROUP = 32


def _sketch_texts(words_per_shingle: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = [
            shingle_set(text, words_per_shingle) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "sketch": [minhash_signature(shingles) for shingles in shingle_sets],
            }
        )


def build_comparison_groups(pairs: DataFrame) -> DataFrame:
    """Batch candidate pairs into bounded groups to avoid shuffling a text once per pair.

    A document is compared with all its more central partners in one ``group``, which it shares with
    other documents from its largest node. Each row has an ``id``, its ``partners`` in that group,
    and a ``sought`` flag that is true if other documents are compared against it.
    """
    probes = summarize(
        pairs, ["id"], partners="collect_set(partner)", node="max(struct(size, hub))"
    )
    num_buckets = f"bigint(pow(2, ceil(log2(ceil(node.size / {_PROBES_PER_GROUP})))))"
    grouped_pairs = probes.selectExpr(
        f"xxhash64(node.hub, pmod(xxhash64(id), {num_buckets})) AS group",
        "id",
        "explode(partners) AS partner",
    )
    endpoints_expr = (
        "stack(2, id, partner, false, partner, id, true) AS (id, partner, sought)"
    )
    return summarize(
        grouped_pairs.selectExpr("group", endpoints_expr),
        ["group", "id"],
        partners="collect_list(partner)",
        sought="any(sought)",
    )


def _verify_candidates(
    words_per_shingle: int, threshold: Fraction, batches: Batches
) -> Batches:
    """Yield edges verified on the full shingle sets, skipping pairs already connected in a group.

    A group's ``sought`` documents must come first; only their sets are kept in memory.
    """
    group, shingles_by_id, parents = None, {}, {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for batch in slice_batches(batches, "text"):
        edges = []
        for row in batch.to_pylist():
            if row["group"] != group:
                group, shingles_by_id, parents = row["group"], {}, {}
            shingles = shingle_set(row["text"], words_per_shingle)
            for partner in shingles_by_id.keys() & row["partners"]:
                roots = find_root(row["id"]), find_root(partner)
                if roots[0] != roots[1] and meets_jaccard_threshold(
                    shingles, shingles_by_id[partner], threshold
                ):
                    parents[roots[0]] = roots[1]
                    edges.append({"id": row["id"], "partner": partner})
            if row["sought"]:
                shingles_by_id[row["id"]] = shingles
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _find_verified_edges(
    texts: DataFrame, confirm: Callable, comparisons: DataFrame
) -> DataFrame:
    return (
        bloom_join(texts, materialize(comparisons), "id")
        .repartition("group")
        .sortWithinPartitions("group", "sought", ascending=False)
        .mapInArrow(confirm, "id BIGINT, partner BIGINT")
    )


def find_components_in_rounds(
    pairs: DataFrame, verify_groups: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the connected components of the candidate pairs that ``verify_groups`` confirms.

    The first round compares each document with a single partner from its largest node. That
    connects most of a dense node, so the second round only compares pairs that are still in
    different components.
    """
    order_by = ["size", "partner = hub", "partner"]
    best_pairs = get_latest_per_key(pairs, ["id"], order_by, ["partner", "size", "hub"])
    initial_components = materialize(
        connected_components(verify_groups(build_comparison_groups(best_pairs)))
    )
    remaining_pairs = (
        pairs.join(
            initial_components.toDF("partner", "partner_root"), "partner", "left"
        )
        .join(initial_components.toDF("id", "own_root"), "id", "left")
        .where("nvl(own_root, id) != nvl(partner_root, partner)")
    )
    return connected_components(
        initial_components.union(
            verify_groups(build_comparison_groups(remaining_pairs))
        )
    )


def _cluster_shingle_sets(
    search: ChosenPath, words_per_shingle: int, texts: DataFrame, linkable: DataFrame
) -> DataFrame:
    """Map the ``digest`` of each shingle set with exact or near duplicates to its ``root`` id."""
    distinct_sets = materialize(
        summarize(
            linkable,
            ["digest"],
            id="min(id)",
            copies="count(*)",
            sketch="first(sketch)",
        )
    )
    threshold = Fraction(str(search.threshold))
    verify = partial(_verify_candidates, words_per_shingle, threshold)
    pairs = find_candidate_pairs(search, distinct_sets.drop("digest"))
    components = find_components_in_rounds(
        pairs, partial(_find_verified_edges, texts, verify)
    )
    dense_node_members = find_dense_node_members(search, pairs)
    components = merge_hub_components(
        components, dense_node_members, texts, words_per_shingle, threshold
    )
    return (
        distinct_sets.join(components.toDF("id", "root"), "id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr("digest", "coalesce(root, id) AS root")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    words_per_shingle: int = WORDS_PER_SHINGLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id reachable through edges with a similarity of at least
    ``search.threshold``, and that document is kept. Texts without words and rows with a null id are
    never matched and always kept. The same applies to different texts that share an id, because
    edges identify documents by id. Duplicate rows count as one document and get the same result.
    """
    texts = select_id_and_bytes(docs, id_col, text_col)
    schema = "id BIGINT, n_shingles BIGINT, digest BINARY, sketch BINARY"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_texts, words_per_shingle), schema)
    )
    ids = summarize(
        sketches, ["id"], ambiguous="min(xxhash64(digest)) != max(xxhash64(digest))"
    )
    sketches = sketches.join(materialize(ids.where("ambiguous")), "id", "left")
    linkable = sketches.where("id IS NOT NULL AND n_shingles > 0 AND ambiguous IS NULL")
    build_clusters = partial(
        _cluster_shingle_sets, search, words_per_shingle, texts, linkable
    )
    return (
        sketches.join(
            materialize_result(docs.sparkSession, build_clusters), "digest", "left"
        )
        .selectExpr(
            "*", "if(root < id AND ambiguous IS NULL, root, id) AS component_id"
        )
        .selectExpr("id", "n_shingles", "component_id", "id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    words_per_shingle: int = WORDS_PER_SHINGLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full input rows that ``find_near_duplicate_groups`` marks as kept."""
    groups = find_near_duplicate_groups(
        docs, search, words_per_shingle, id_col, text_col
    )
    duplicate_ids = materialize(groups.where("NOT kept").select("id")).toDF(id_col)
    return bloom_join(docs, duplicate_ids, id_col, "anti")

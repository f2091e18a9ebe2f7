"""Test the conversation trie against a dict-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfline.llm.jobs import summarize_trie_nodes, shared_prefixes
from shelfline.llm.prefix_trie import build_prefix_trie
from shelfline.llm.range_minimum import SparseTable
from tests.llm.corpus import to_sorted_tuples, generate_text, table
from tests.tables import read_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def reference_report(conversations):
    """Return the expected report rows for a mapping of conversation ID to (role, text) turns."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)
    leaf_counts, subtree_savings, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        tokens_saved = (
            (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        )
        leaf_counts[node] = sum(map(leaf_counts.get, children[node])) or 1
        subtree_savings[node] = tokens_saved + sum(
            map(subtree_savings.get, children[node])
        )
        terminal_ids = ",".join(
            str(n) for n in members[node] if len(conversations[n]) == len(node)
        )
        parent_id = members[node[:-1]][0] if node else None
        counts = (
            len(members[node]),
            len(children[node]),
            leaf_counts[node],
            subtree_savings[node],
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append((members[node][0], len(node), parent_id, *counts, digest))
    return to_sorted_tuples(rows)


def build_test_trie(spark, conversations, **options):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    return build_prefix_trie(table(spark, rows, TURNS_SCHEMA), ids_df, **options)


def generate_conversations(seed, count):
    rng = random.Random(seed)
    turns = [
        ("user", "hi there"),
        ("user", ""),
        ("bot", "hi there"),
        ("bot", "a\tb\xa0c d"),
    ]
    ids = rng.sample(range(-count, count), count)
    return {
        conv_id: rng.choices(turns, [6, 1, 1, 2], k=rng.randrange(7)) for conv_id in ids
    }


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    sparse_table = SparseTable(np.array(values, int))
    positions = np.arange(len(values) + 1)
    thresholds = np.full(len(positions), threshold)
    spans = [
        (a, b)
        for a in positions
        for b in positions[a:]
        if min(values[a:b], default=9) >= threshold
    ]
    assert list(sparse_table.reach_right(positions, thresholds)) == [
        max(b for a, b in spans if a == position) for position in positions
    ]
    assert list(sparse_table.reach_left(positions, thresholds)) == [
        min(a for a, b in spans if b == position) for position in positions
    ]
    starts, ends = np.triu_indices(len(positions), 1)
    assert list(sparse_table.minimum(starts, ends)) == [
        min(values[a:b]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("turns_per_block", [1, 23, 100_000])
def test_nodes_are_independent_of_block_size(spark, uncoalesced, turns_per_block):
    conversations = generate_conversations(turns_per_block, 700)
    trie = build_test_trie(spark, conversations, turns_per_block=turns_per_block)
    assert to_sorted_tuples(summarize_trie_nodes(trie)) == reference_report(
        conversations
    )


def test_node_exposes_member_rank_range_and_last_turn(spark, uncoalesced):
    conversations = generate_conversations(0, 200)
    trie = build_test_trie(spark, conversations, turns_per_block=40)
    members = trie.members.orderBy("rank").collect()
    assert [member.rank for member in members] == list(range(200))
    for node in trie.with_texts().collect():
        prefix = conversations[node.id][: node.depth]
        member_ids = [
            member.id for member in members[node.first_rank :][: node.n_convs]
        ]
        expected_ids = {
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: node.depth] == prefix
        }
        assert set(member_ids) == expected_ids
        assert member_ids[: node.n_ends] == sorted(
            i for i in expected_ids if conversations[i] == prefix
        )
        assert (node.role, node.text) == (prefix[-1] if prefix else (None, None))
        assert node.n_tokens == len((node.text or "").encode().split())


def test_duplicate_conversations_are_fully_counted_without_partition_skew(
    spark, uncoalesced
):
    duplicates = {
        conv_id: [("user", "same"), ("bot", "as ever")]
        for conv_id in range(1000, 11_000)
    }
    conversations = generate_conversations(1, 300) | duplicates
    trie = build_test_trie(spark, conversations)
    assert to_sorted_tuples(summarize_trie_nodes(trie)) == reference_report(
        conversations
    )
    partition_sizes_df = (
        trie.members.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 2500


def test_long_conversations_and_long_texts_are_compared_in_full(spark, uncoalesced):
    long_conversation = [("user", f"turn {n}") for n in range(1500)]
    long_text = generate_text(0, 100_000)
    conversations = {
        1: long_conversation,
        2: [*long_conversation[:-1], ("user", "other")],
        3: long_conversation[:700],
        4: [("user", long_text + " a")],
        5: [("user", long_text + " b")],
        6: [("user", long_text + " a")],
    }
    trie = build_test_trie(spark, conversations, turns_per_block=100)
    assert to_sorted_tuples(summarize_trie_nodes(trie)) == reference_report(
        conversations
    )


def test_edge_cases_match_reference(spark):
    rows = [
        (1, 5, "user", None),
        (1, None, None, "first"),
        (2, -1, "", "first"),
        *[(2, 0, "user", "")] * 2,
        (3, 0, "us", "er"),
        (4, 0, "u", "ser"),
        (None, 0, "user", "nobody's"),
    ]
    shared_prefix = [("", "first"), ("user", "")]
    expected = {
        1: shared_prefix,
        2: [*shared_prefix, ("user", "")],
        3: [("us", "er")],
        4: [("u", "ser")],
    }
    assert to_sorted_tuples(
        summarize_trie_nodes(build_prefix_trie(table(spark, rows, TURNS_SCHEMA)))
    ) == reference_report(expected)


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_prefix_trie(table(spark, rows, TURNS_SCHEMA)).nodes
    assert to_sorted_tuples(nodes_df.select("depth", "n_convs")) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("conversations", [{}, {7: [], 3: []}])
def test_trie_without_turns_has_at_most_a_root_node(spark, conversations):
    assert to_sorted_tuples(
        summarize_trie_nodes(build_test_trie(spark, conversations))
    ) == reference_report(conversations)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert to_sorted_tuples(shared_prefixes(spark, sample_dir)) == reference_report(
        conversations
    )

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfline.llm import crowds
from shelfline.llm.batches import select_id_and_bytes
from shelfline.llm.chosen_path import ChosenPath, find_candidate_pairs
from shelfline.llm.near_dedup import (
    find_components_in_rounds,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfline.llm.shingles import shingle_set, minhash_signature
from tests.llm.corpus import (
    to_sorted_tuples,
    find_connected_components,
    generate_text,
    table,
)

SEARCH = ChosenPath(threshold=0.85)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return to_sorted_tuples(
        (n, len(shingles(text)), component_ids.get(n), component_ids.get(n) == n)
        for n, text in rows
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_edge_cases_match_brute_force(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    chain_words = generate_text(3, 400).split()
    rows = [
        *[(5, " ".join(words)), (6, " ".join(words[:89])), (7, " ".join(words[16:]))],
        *[
            (10, "Two Words"),
            (11, "two\t\nwords "),
            (12, "words two"),
            (13, "É"),
            (14, "é"),
        ],
        *[
            (20, None),
            (21, ""),
            (22, " \n"),
            (None, "two words"),
            (11, "two\t\nwords "),
        ],
        *[
            (31, long_text),
            (30, apply_random_edits(long_text, 1, 100)),
            (32, apply_random_edits(long_text, 2, 2000)),
        ],
        *[(100 - n, " ".join(chain_words[n * 10 : n * 10 + 200])) for n in range(20)],
    ]
    expected = brute_force_dedup(rows)
    assert {(6, 85, 5, False), (7, 84, 7, True), (100, 196, 81, False)} <= set(expected)
    assert (
        to_sorted_tuples(find_near_duplicate_groups(table(spark, rows), SEARCH))
        == expected
    )


def test_finds_matches_inside_and_near_dense_cluster(spark, uncoalesced):
    base = generate_text(4, 300)
    outliers = [apply_random_edits(base, 1000 + n, 8) for n in range(30)]
    texts = [apply_random_edits(base, n, n % 4) for n in range(200)] + outliers
    texts += [apply_random_edits(text, 2000 + n, 4) for n, text in enumerate(outliers)]
    rows = list(enumerate(texts))
    search = ChosenPath(threshold=0.85, leaf_size=4, task_size=40)
    assert to_sorted_tuples(
        find_near_duplicate_groups(table(spark, rows), search)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("task_size", [512, 33])
def test_finds_only_match_of_text_just_below_threshold_to_hub(spark, task_size):
    base = generate_text(7, 304)
    # With 53 extra words, a text shares 300 of 353 shingles with the base (just below the
    # threshold) and 301 with its only match.
    texts = [
        base,
        *(
            f"{base} {generate_text(100 + n, num_words)}"
            for num_words in (1, 53)
            for n in range(40)
        ),
    ]
    rows = list(enumerate([*texts, f"{base} {generate_text(99, 53)}"]))
    expected = brute_force_dedup(rows)
    assert {row[2] for row in expected} == {0, len(texts)}
    search = ChosenPath(threshold=0.85, task_size=task_size)
    assert (
        to_sorted_tuples(find_near_duplicate_groups(table(spark, rows), search))
        == expected
    )


def test_unmatched_hub_members_are_matched_across_blocks(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr(crowds, "MEMBERS_PER_BLOCK", 16)
    base = generate_text(8, 104)
    texts = [apply_random_edits(base, n, 1 + n % 5) for n in range(50)]
    # An 89-word prefix is exactly at the similarity threshold to the full text; 88 is just below.
    texts += [" ".join(text.split()[: 88 + n % 2]) for n, text in enumerate(texts)]
    rows = list(enumerate(texts))
    components_df = crowds.merge_hub_components(
        spark.createDataFrame([], "node BIGINT, root BIGINT"),
        spark.range(len(rows)).selectExpr("-1L AS hub", "id"),
        select_id_and_bytes(table(spark, [(-1, base), *rows]), "doc_id", "text"),
        words_per_shingle=5,
        threshold=Fraction("0.85"),
    )
    expected_duplicates = to_sorted_tuples(
        (n, root) for n, _, root, is_kept in brute_force_dedup(rows) if not is_kept
    )
    assert 25 <= len(expected_duplicates) < 75
    assert to_sorted_tuples(components_df.where("node != root")) == expected_duplicates


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    original_tiles = crowds._tiles
    tile_row_counts = []

    def spy_tiles(members_df):
        tile_row_counts.append((tiles_df := original_tiles(members_df)).count())
        return tiles_df

    monkeypatch.setattr(crowds, "_tiles", spy_tiles)
    template = generate_text(9, 204)
    rows = [(n, f"{template} {generate_text(1000 + n, 25)}") for n in range(4000)]
    rows += [(4000 + n, f"{text} more") for n, text in rows[:500]]
    duplicates_df = find_near_duplicate_groups(table(spark, rows), SEARCH).where(
        "NOT kept"
    )
    assert to_sorted_tuples(
        duplicates_df.select("id", "component_id")
    ) == to_sorted_tuples((4000 + n, n) for n in range(500))
    assert tile_row_counts[0] < len(rows) / 10


def test_unmatched_hub_members_are_matched_on_rare_differences(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr(crowds, "MEMBERS_PER_BLOCK", 4)
    rng = random.Random(10)
    template = generate_text(10, 104)
    suffixes = [generate_text(200 + n, 40).split() for n in range(50)]
    texts = [
        apply_random_edits(
            " ".join([template, *rng.choice(suffixes)[: rng.randrange(40)]]), n, n % 3
        )
        for n in range(300)
    ]
    rows = list(enumerate(texts))
    components_df = crowds.merge_hub_components(
        spark.createDataFrame([], "node BIGINT, root BIGINT"),
        spark.range(len(rows)).selectExpr(
            "explode(array(0L, id % 2 + 1)) AS hub", "id"
        ),
        select_id_and_bytes(table(spark, rows), "doc_id", "text"),
        words_per_shingle=5,
        threshold=Fraction("0.85"),
    )
    expected_duplicates = to_sorted_tuples(
        (n, root) for n, _, root, is_kept in brute_force_dedup(rows) if not is_kept
    )
    assert 50 <= len(expected_duplicates) < 250
    assert to_sorted_tuples(components_df.where("node != root")) == expected_duplicates


def test_dense_cluster_shuffles_each_text_only_a_few_times(spark):
    base = generate_text(5, 300)
    rows = [
        (
            n,
            1,
            minhash_signature(shingle_set(apply_random_edits(base, n, 2).encode(), 5)),
        )
        for n in range(3000)
    ]
    pairs = find_candidate_pairs(
        SEARCH, spark.createDataFrame(rows, ["id", "copies", "sketch"])
    )
    shuffled_row_counts = []

    def accept_all_pairs(comparisons_df):
        shuffled_row_counts.append(comparisons_df.count())
        return comparisons_df.selectExpr("id", "explode(partners)")

    assert find_components_in_rounds(pairs, accept_all_pairs).where(
        "root = 0"
    ).count() == len(rows)
    assert sum(shuffled_row_counts) < 3 * len(rows)


def test_retained_rows_are_unchanged(spark):
    text = generate_text(6, 200)
    rows = [
        (2, text),
        (1, apply_random_edits(text, 1, 1)),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs_df = table(spark, [*rows, (5, text), (5, "unrelated, under the same id")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        docs_df.where("NOT doc_id <=> 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()

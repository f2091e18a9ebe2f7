"""Test shared operators against brute force, with low limits to exercise their large-data paths."""

import itertools
import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from shelfline.operators import components
from shelfline.operators.aggregates import summarize
from shelfline.operators.brands import BrandDictionary
from shelfline.operators.breaks import compute_natural_breaks
from shelfline.operators.catalog import with_name_attributes
from shelfline.operators.components import connected_components
from shelfline.operators.fixed_effects import estimate_cell_effects
from shelfline.operators.quantiles import (
    LOWER_MEDIAN_RANK,
    UPPER_MEDIAN_RANK,
    get_values_at_ranks,
)
from shelfline.operators.sequences import with_preceding
from shelfline.operators.set_similarity import (
    CLASS_COLUMNS,
    assign_equivalence_classes,
    find_similar_classes,
)
from shelfline.operators.skew import salted_join
from shelfline.session import (
    checkpoint,
    collect_bounded,
    materialize,
    materialize_result,
)
from shelfline.sources.tables import read_table
from shelfline.storage import exists
from tests.tables import NOON, assert_same_rows, make_brand_rule, query_statement


def test_salted_join_matches_plain_join_on_skewed_key(spark):
    skewed_df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    other_df = spark.range(80).selectExpr("id % 40 AS key", "id AS other_id")
    joined_df = salted_join(skewed_df, other_df, ["key"], "id", rows_per_slice=10)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(other_df, "key").collect()
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_materialize_result_removes_only_intermediate_tables(spark):
    existing_df = materialize(spark.range(1))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(1, 3)))
        return existing_df.union(intermediate_dfs[0])

    result = materialize_result(spark, compute)
    assert sorted(result.collect()) == [(0,), (1,), (2,)]
    assert existing_df.count() == 1
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_large_brand_dictionary_gives_same_brands(spark, awkward_dir):
    filler_rules_df = spark.range(20_000).selectExpr(
        "~id", "sha1(string(id))", "false", "'x'", "NULL"
    )
    brands = BrandDictionary(
        read_table(spark, awkward_dir, "brand_rules").union(filler_rules_df)
    )
    tagged_df = brands.tag(
        with_name_attributes(read_table(spark, awkward_dir, "raw_cards")),
        "lowered_name",
    )
    assert_same_rows(
        tagged_df.select("card_id", "brand", "rule_rank"),
        query_statement(awkward_dir, "parse_brand"),
    )


def test_brand_tagging_handles_overlapping_empty_and_anchored_phrases(
    spark, data_folder
):
    rules = [
        make_brand_rule(1, "🍺b", at_start=True),
        make_brand_rule(2, "bc"),
        make_brand_rule(3, "abcd"),
        make_brand_rule(4, "a.\n"),
        make_brand_rule(5, "", "any"),
        make_brand_rule(6, "bcd"),
        make_brand_rule(0, "bcde"),
    ]
    brands = BrandDictionary(
        read_table(spark, data_folder(brand_rules=rules), "brand_rules")
    )
    expected = {
        "🍺bc": 1,
        "x🍺bc": 2,
        "abcd": 2,
        "za.\n": 4,
        "ax\n": 5,
        "": 5,
        "bcde": 0,
    }
    tagged_df = brands.tag(
        spark.createDataFrame([(text,) for text in expected], "text STRING"), "text"
    )
    assert dict(tagged_df.select("text", "rule_rank").collect()) == expected


def test_values_at_ranks_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "dense": [10**6 + rng.randrange(3000) for _ in range(1000)],
        "huge": [10**18 - offset for offset in range(1, 6)],
        "apart": [1, 10**9],
        "single": [7],
    }
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    df = spark.createDataFrame(counts, "key STRING, value LONG, count LONG")
    result = get_values_at_ranks(
        df, ["key"], "value", low=LOWER_MEDIAN_RANK, high=UPPER_MEDIAN_RANK, top="n"
    )
    assert sorted(result.collect()) == sorted(
        (
            key,
            len(values),
            sorted(values)[(len(values) - 1) // 2],
            sorted(values)[len(values) // 2],
            max(values),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize(("count", "size"), [(1, 300), (7, 300), (7, 12)])
def test_preceding_values_span_partition_boundaries(spark, uncoalesced, count, size):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), NOON + timedelta(minutes=rng.randrange(600)), number)
        for number in range(size)
    ]
    df = spark.createDataFrame(rows, "key STRING, time TIMESTAMP, number LONG")
    result = with_preceding(df, ["key"], ["time", "number"], "number", count)
    expected = {}
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        numbers = [row[2] for row in group]
        expected |= {
            number: numbers[max(0, index - count) : index]
            for index, number in enumerate(numbers)
        }
    assert dict(result.select("number", "preceding").collect()) == expected


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, edges_per_task
):
    nodes = [f"n{number}" for number in range(500)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:498]
    pair = nodes[498:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
        ("x", None),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a STRING, b STRING"), edges_per_task
    )
    assert sorted(result.collect()) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def test_connected_components_distributes_small_graph_across_tasks(spark, monkeypatch):
    original_merge = components._merge_in_task
    task_count = spark.sparkContext.accumulator(0)

    def merge_and_count(batches):
        for merged in original_merge(batches):
            task_count.add(1)
            yield merged

    monkeypatch.setattr(components, "_merge_in_task", merge_and_count)
    result = connected_components(spark.range(1_000).selectExpr("2 * id", "2 * id + 1"))
    assert sorted(result.collect()) == [
        (node, node - node % 2) for node in range(2_000)
    ]
    assert task_count.value >= spark.sparkContext.defaultParallelism


def test_connected_components_converges_when_chain_needs_many_iterations(spark):
    chain_df = spark.range(4_000).selectExpr("md5(string(id))", "md5(string(id + 1))")
    sizes_df = (
        connected_components(chain_df, edges_per_task=1_000).groupBy("root").count()
    )
    assert [row["count"] for row in sizes_df.collect()] == [4_001]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_similar_classes_match_brute_force_jaccard_pairs(spark, threshold):
    rng = random.Random(5)
    shared_words = [
        rng.choices("abcdefghijklmnop", range(1, 17), k=size % 15)
        for size in range(150)
    ]
    rows = [
        (
            key,
            rng.choice("xxy"),
            [*{*rng.choice(shared_words)}, *[f"{key}a", f"{key}b"][: key % 3]],
        )
        for key in range(400)
    ]
    expected = [
        (a, b, len({*left} & {*right}) / len({*left, *right}))
        for (a, block_a, left), (b, block_b, right) in itertools.combinations(rows, 2)
        if block_a == block_b
        and len({*left} & {*right}) >= threshold * len({*left, *right}) > 0
    ]
    df = spark.createDataFrame(rows, "key LONG, block STRING, words ARRAY<STRING>")
    classes_df = summarize(
        assign_equivalence_classes(df, "key"), CLASS_COLUMNS, keys="collect_list(key)"
    )
    actual = [
        (min(pair), max(pair), similarity)
        for a, b, similarity in find_similar_classes(
            checkpoint(classes_df), threshold, 5
        ).collect()
        for pair in itertools.product(a.keys, b.keys)
        if a.class_id != b.class_id or pair[0] < pair[1]
    ]
    assert sorted(actual) == expected


def test_cell_effects_match_least_squares_per_connected_component(spark):
    rng = random.Random(6)
    groups = [list("abcdef"), list("xy"), list("z")]
    items = [
        group[start : start + 3]
        for group in groups
        for start in range(len(group))
        for _ in range(2)
    ]
    rows = [
        (item, cell, rng.random() + item)
        for item, cells in enumerate(items)
        for cell in cells
    ]
    cells = sum(groups, [])
    design_matrix = [
        [row[0] == item for item in range(len(items))]
        + [row[1] == cell for cell in cells]
        for row in rows
    ]
    coefficients = dict(
        zip(
            cells,
            np.linalg.lstsq(np.array(design_matrix, float), [row[2] for row in rows])[
                0
            ][len(items) :],
        )
    )
    expected = {
        cell: coefficients[cell] - np.mean([coefficients[member] for member in group])
        for group in groups
        for cell in group
    }
    result = estimate_cell_effects(
        spark.createDataFrame(rows, "item LONG, cell STRING, value DOUBLE")
    )
    assert dict(result.select("cell", "effect").collect()) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize(
    "values",
    [
        [math.exp(random.Random(seed).gauss(11, 1)) for seed in range(40)],
        [1.0, 1e9] + [50_000 + number**2 / 1000 for number in range(30)],
        [3.0, 3.0, 5.0, 5.000001],
        [7.0],
        [48_484.8, 61_111.1, 77_777.7] * 47,
    ],
)
def test_natural_breaks_are_near_optimal(spark, values):
    def compute_squared_error(upper_bounds):
        bins = [
            np.log([v for v in values if low < v <= high])
            for low, high in itertools.pairwise([0, *upper_bounds])
        ]
        return sum(len(log_values) * log_values.var() for log_values in bins)

    *candidates, max_value = sorted(set(values))
    min_error = min(
        compute_squared_error([*breaks, max_value])
        for breaks in itertools.combinations(candidates, min(3, len(candidates)))
    )
    ranges = compute_natural_breaks(
        spark.createDataFrame([(value,) for value in values], "value DOUBLE"),
        "value",
        4,
    )
    assert len(ranges) == min(4, len(set(values)))
    assert (
        compute_squared_error([value_range.top for value_range in ranges])
        <= 1.1 * min_error
    )

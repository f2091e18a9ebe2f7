from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfline.llm.mixing import (
    MixSettings,
    mix_sources,
    named_weights,
    permute_index,
    cyclic_weights,
)
from tests.llm.corpus import to_sorted_tuples, table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SETTINGS = MixSettings(block_tokens=16, shard_blocks=50)


def document(doc_id, num_words, source):
    return doc_id, " \t".join(f"{doc_id}:{n}" for n in range(num_words)), source


ROWS = [
    *[document(n, 10, "B") for n in range(10)],
    *[document(100 + n, 30, "a") for n in range(20)],
    *[document(200, 5000, "é"), document(201, 300, "é")],
    *[document(300 + n, 20, None) for n in range(200)],
    *[(900, None, "a"), (901, " \n", "a"), document(0, 10, "B"), (None, "", "B")],
]

# Of the 10,000-word budget, sources "B" and "a" hit their epoch caps; "é" and the null
# source split the remainder 1:5.
TARGETS = {"B": 300, "a": 1800, "é": 7900 / 6, None: 7900 * 5 / 6}


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, ROWS, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cyclic_weights(5, 2, 1), SETTINGS)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().collect()


def test_each_source_meets_target_within_epoch_cap(taken):
    assert Counter(row.id for row in taken) == Counter({row[0] for row in ROWS})
    assert {row.source: row.target for row in taken} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        assert sum(row.taken for row in taken if row.source == source) == round(target)
    for row in taken:
        epochs = row.target / row.source_size
        assert epochs // 1 * row.size <= row.taken <= min(epochs // 1 + 1, 3) * row.size


def test_blocks_contain_sampled_words_and_shards_interleave_sources(mix, taken):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {row.id: row.taken for row in taken if row.taken}
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 9
    null_source_blocks = Counter(
        row.shard for row in blocks if int(row.tokens[0].split(":")[0]) >= 300
    )
    assert all(20 < null_source_blocks[shard] < 46 for shard in range(12))


def test_whole_documents_approximate_targets(docs):
    sampled_df = mix_sources(
        docs.distinct(), cyclic_weights(5, 2, 1), SETTINGS
    ).whole_documents()
    assert sampled_df.columns == docs.columns
    words_per_source = Counter()
    for row in sampled_df.collect():
        assert row[:3] in ROWS
        words_per_source[row.source] += len(row.text.split())
    assert (words_per_source["B"], words_per_source["a"]) == (300, 1800)
    assert words_per_source[None] == pytest.approx(TARGETS[None], rel=0.05)


def test_whole_documents_preserve_mix_order(docs, uncoalesced):
    mix = mix_sources(docs.distinct(), cyclic_weights(5, 2, 1), SETTINGS)
    expected = [
        segment.document.id
        for segment in sorted(mix.segments.collect())
        if segment.start <= segment.size // 2 < segment.start + segment.length
    ]
    assert (
        [row.doc_id for row in mix.whole_documents().collect()]
        == expected
        != sorted(expected)
    )


def test_includes_texts_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c", "x"),
        (1, "d e", "x"),
        (1, "d e", "y"),
        (None, "f", "x"),
        (None, "g", "x"),
    ]
    mix = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA), cyclic_weights(1), MixSettings(share=3)
    )
    expected = [
        (1, 3, 7, 9),
        (1, 2, 7, 6),
        (1, 2, 2, 6),
        (None, 1, 7, 3),
        (None, 1, 7, 3),
    ]
    assert to_sorted_tuples(
        mix.taken().select("id", "size", "source_size", "taken")
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        mix.whole_documents().select("doc_id", "text", "source")
    ) == to_sorted_tuples(rows * 3)
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.tokens
    )
    assert word_counts == Counter("abcdedefg" * 3)


def test_result_is_independent_of_partitioning(docs, taken, uncoalesced):
    repartitioned_mix = mix_sources(
        docs.repartition(5), cyclic_weights(5, 2, 1), SETTINGS
    )
    assert to_sorted_tuples(repartitioned_mix.taken()) == to_sorted_tuples(taken)


def test_unweighted_sources_get_zero_target_even_when_others_are_capped(docs):
    sources = mix_sources(
        docs, named_weights({"B": 1, "a": 0.5}), SETTINGS
    ).sources.collect()
    assert {row.source: row.target for row in sources} == {
        "B": 300,
        "a": 1800,
        "é": 0,
        None: 0,
    }


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    positions = (
        spark.range(size)
        .select(permute_index(col("id"), lit(size), lit("key")))
        .collect()
    )
    assert sorted(position for (position,) in positions) == list(range(size))
    assert sum(position == index for index, (position,) in enumerate(positions)) < 8


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_samples_no_words(spark, rows):
    mix = mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), cyclic_weights(1))
    assert to_sorted_tuples(mix.taken()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)

"""Test jobs that have no reference SQL against plain Python, on sample data plus edge cases.

Every output column is checked.
"""

import math
from collections import Counter
from hashlib import sha256
from itertools import compress, cycle, groupby

import numpy as np
import pytest
import tiktoken

from shelfline.llm import jobs
from shelfline.llm.bpe import SPLIT_PATTERN
from tests.llm.corpus import to_sorted_tuples, find_connected_components, generate_text
from tests.llm.test_embedding_dedup import make_vectors_at_cosine, normalize_rows
from tests.llm.test_near_dedup import brute_force_dedup
from tests.tables import read_rows, write_rows


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    text = generate_text(0, 200)
    edge_case_texts = [None, "", " \n", text, text, f"{text} more", "é" * 300]
    embedding_rows = read_rows(tiny_dir, "embeddings")[:40]
    base_vectors = normalize_rows(
        np.array([row["embedding"] for row in embedding_rows])
    )
    rng = np.random.default_rng(0)
    extra_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": doc_text}
            for n, doc_text in enumerate(edge_case_texts)
        ],
        "labels": [],
        "embeddings": [
            row | {"vec_id": id_offset + row["vec_id"], "embedding": neighbor}
            for id_offset, cosine in ((10_000, 0.931), (20_000, 0.929), (30_000, 0.99))
            for row, neighbor in zip(
                embedding_rows,
                make_vectors_at_cosine(rng, base_vectors, cosine).tolist(),
            )
        ],
    }
    for name, rows in extra_rows.items():
        schema_path = f"{tiny_dir}/{name}.parquet"
        write_rows(
            corpus_dir / f"{name}.parquet",
            read_rows(tiny_dir, name) + rows,
            schema_path,
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = read_rows(data_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def test_repeated_passages(spark, data_dir, texts):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                keep_mask[start : start + 100] = [False] * 100
            seen.add(window)
        num_removed_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        digest = sha256(bytes(compress(data, keep_mask))).hexdigest()
        expected.append(
            (doc_id, len(data), keep_mask.count(False), num_removed_spans, digest)
        )
    assert to_sorted_tuples(
        jobs.repeated_passages(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_source_mix(spark, data_dir, texts):
    sources = {row["doc_id"]: row["source"] for row in read_rows(data_dir, "documents")}
    sizes = {n: len(text.encode().split()) for n, text in texts.items()}
    totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    weights = dict(
        zip(sorted(totals, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while weights:
        rate = (totals.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if rate * weight > 3 * totals[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(rate * weights.pop(name), 3 * totals[name])

    rows = jobs.source_mix(spark, data_dir).collect()
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(
        (n, sizes[n], totals[sources[n]]) for n in sizes
    )
    assert all(math.isclose(row.target, targets[sources[row.doc_id]]) for row in rows)
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    for name, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if sources[row.doc_id] == name) - target)
            <= 1
        )


def test_token_round_trip(spark, data_dir, texts):
    ranks = jobs.load_tokenizer().ranks
    reference_encoding = tiktoken.Encoding(
        "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = reference_encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(jobs.token_round_trip(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_similar_embeddings(spark, data_dir):
    rows = read_rows(data_dir, "embeddings")
    ids, vectors, labels = (np.array([row[name] for row in rows]) for name in rows[0])
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(component_ids, degrees)
    ]
    assert sum(degrees) >= 160 and to_sorted_tuples(
        jobs.similar_embeddings(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_near_copies(spark, data_dir, texts):
    assert to_sorted_tuples(jobs.near_copies(spark, data_dir)) == brute_force_dedup(
        texts.items()
    )


def test_toxicity_scores_ignore_held_out_labels(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(jobs.held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = [
        to_sorted_tuples(jobs.toxicity_scores(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]

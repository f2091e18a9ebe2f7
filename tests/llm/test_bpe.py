import random
import subprocess
import sys

import pytest
import tiktoken
from pyspark import cloudpickle

from shelfline.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from shelfline.llm.jobs import load_tokenizer
from tests.llm.corpus import to_sorted_tuples, generate_text, table


@pytest.fixture(scope="module")
def bpe():
    return load_tokenizer()


@pytest.fixture(scope="module")
def in_one_go(bpe):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("chunk_chars", [1, 3, 20])
def test_chunked_encoding_matches_unchunked(bpe, in_one_go, chunk_chars):
    fragments = [
        *"ab1é中。.'-  \n\t\r\x1c\x85\xa0\u3000😀",
        "'s",
        "'ll",
        " the",
        "12",
        "\n\n",
    ]
    rng = random.Random(chunk_chars)
    chunked_bpe = ByteBpe(bpe.ranks, chunk_chars)
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        assert chunked_bpe.encode(text).tolist() == in_one_go(text)


def test_long_chunk_splitting_matches_tiktoken_unicode_tables(bpe, in_one_go):
    code_points = (*range(0xD800), *range(0xE000, 0x34000))
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert ByteBpe(bpe.ranks, 100).encode(text).tolist() == in_one_go(text)
    assert bpe.encode("\u0558's" * 12_000).tolist() == in_one_go("\u0558's" * 12_000)


@pytest.mark.parametrize("sign", [" ", "a", "="])
def test_long_run_of_repeated_character_round_trips(bpe, sign):
    text = sign * 1_200_000 + "end"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_encoder_unpickles_without_shelfline_installed(bpe, tmp_path):
    script = "import pickle, sys; sys.modules['shelfline'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(ByteBpe(bpe.ranks))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_encodes_and_decodes_edge_case_rows(spark, bpe, in_one_go):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|> 你好\0"),
        (None, "it's"),
        (4, generate_text(1, 50_000)),
    ]
    rows += [(5, "twice")] * 2
    encoded = encode_texts(table(spark, rows), bpe, round_trip=True)
    expected = [
        (doc_id, in_one_go(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded) == to_sorted_tuples(expected)
    assert to_sorted_tuples(decode_tokens(encoded, bpe)) == to_sorted_tuples(
        (doc_id, data) for doc_id, _, data in expected
    )


def test_decode_returns_raw_bytes(spark, bpe):
    rows = [(1, [bpe.ranks[b"\xe4"], None]), (2, None)]
    tokens = spark.createDataFrame(rows, "id INT, token_ids ARRAY<BIGINT>")
    assert to_sorted_tuples(decode_tokens(tokens, bpe)) == [(1, b"\xe4"), (2, b"")]


def test_empty_input_returns_no_rows(spark, bpe):
    assert decode_tokens(encode_texts(table(spark, []), bpe), bpe).isEmpty()

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from shelfline.llm.passage_dedup import remove_duplicate_passages
from shelfline.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import to_sorted_tuples, generate_text, table


def brute_force_dedup(rows, window):
    def sort_key(row):
        return row[0], sha256((row[1] or "").encode()).digest()

    seen, results = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=sort_key
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        removed_spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = removed_spans, retained_bytes
    return [(row[0], *results.get(row, ([], (row[1] or "").encode()))) for row in rows]


def run_passage_dedup(spark, rows, **options):
    result_rows = remove_duplicate_passages(table(spark, rows), **options).collect()
    return to_sorted_tuples(
        (row.id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result_rows
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "data",
    [
        b"x",
        b"a" * 700,
        b"abaab" * 150,
        generate_text(1, 40).encode() * 3,
        b"\0\1" * 99 + b"\0" * 70,
    ],
    ids=["one byte", "one letter", "periodic", "copies", "zeros"],
)
def test_concatenated_buckets_equal_suffix_array(data):
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8)).buckets(np.arange(len(data)), 64)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    at_threshold = "é" + "0123456789" * 9 + "abcdefgh"
    below_threshold = "ß" + "9876543210" * 9 + "abcdefg"
    rows = [
        *[
            (7, passage),
            (3, f"{generate_text(3, 20)} {passage} {generate_text(4, 20)}"),
            (-1, passage[50:220]),
        ],
        *[
            (8, generate_text(5, 30) * 3),
            (9, "z" * 5000),
            (10, None),
            (11, ""),
            (12, "tiny"),
            (13, "tiny"),
        ],
        *[
            (14, f"<{at_threshold}>"),
            (15, f"[{at_threshold}]"),
            (16, f"<{below_threshold}>"),
            (17, f"[{below_threshold}]"),
        ],
        *[(20, long_text), (21, long_text[:9000] + "!" + long_text[9001:])],
        *[
            (30, generate_text(6, 30)[:80]),
            (31, generate_text(6, 30)[80:160]),
            (32, generate_text(6, 30)[:160]),
        ],
        *[
            (40, generate_text(7, 50)),
            (40, generate_text(7, 50)),
            (7, passage),
            (None, passage),
        ],
        *[(50, "y" * 101), (51, "x" * 100), (52, "<" + "uvw" * 40 + ">")],
    ]
    assert run_passage_dedup(spark, rows) == to_sorted_tuples(
        brute_force_dedup(rows, 100)
    )


def test_finds_short_periodic_repeats_within_a_single_document(spark):
    rng = random.Random(3)
    patterns = [generate_text(n, 3)[: rng.randrange(4, 20)] for n in range(200)]
    rows = [
        (n, (pattern * 40)[: rng.randrange(90, 150)])
        for n, pattern in enumerate(patterns)
    ]
    assert run_passage_dedup(spark, rows) == to_sorted_tuples(
        brute_force_dedup(rows, 100)
    )


def test_splitting_skewed_anchors_loses_no_matches(spark, uncoalesced):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    assert run_passage_dedup(
        spark, rows, window=14, pieces_per_anchor=2
    ) == to_sorted_tuples(brute_force_dedup(rows, 14))


def test_distinct_texts_with_same_id_are_separate_documents(spark, uncoalesced):
    passage = "".join(map(str, range(100)))
    shared_suffix = generate_text(1, 40)
    rows = [
        (1, passage),
        (2, passage),
        (2, passage),
        (2, "short"),
        (2, None),
        (None, passage),
    ]
    rows += [
        (n % 3 - 1, f"{generate_text(n + 2, 20)} {shared_suffix}") for n in range(30)
    ]
    actual = run_passage_dedup(spark, rows)
    assert (2, [], b"short") in actual and actual.count((2, [(0, 190)], b"")) == 2
    assert actual == to_sorted_tuples(brute_force_dedup(rows, 100))


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []

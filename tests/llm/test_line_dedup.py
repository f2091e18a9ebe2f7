import pytest

from shelfline.llm.line_dedup import (
    LineRule,
    drop_duplicate_lines,
    find_candidate_lines,
)
from tests.llm.corpus import to_sorted_tuples, generate_text, table

FOOTER = "all rights reserved by the café's owners"
RULE = LineRule(min_chars=40, min_documents=3, largest_id_first=True)


@pytest.mark.parametrize(
    "bits_per_key", [16, 0.01], ids=["roomy filter", "saturated filter"]
)
def test_frequent_lines_are_kept_only_in_document_with_largest_id(spark, bits_per_key):
    short_line, rare_line = FOOTER[:-1], FOOTER[::-1]
    unique_lines = "\n".join(generate_text(n, 8) for n in range(20_000))
    cases = [
        (1, f"{FOOTER}\nown\n \t{FOOTER.replace('all', 'ALL')}\r", 3, 2, "own"),
        (2, FOOTER, 1, 1, ""),
        (2, FOOTER, 1, 1, ""),
        (3, f"{unique_lines}\n{FOOTER}\n", 20_002, 1, f"{unique_lines}\n"),
        (9, f"{FOOTER}\n{FOOTER}", 2, 0, f"{FOOTER}\n{FOOTER}"),
        (4, FOOTER.replace("é", "É"), 1, 0, FOOTER.replace("é", "É")),
        (None, FOOTER, 1, 0, FOOTER),
        *[(n, short_line, 1, 0, short_line) for n in (10, 11, 12)],
        *[
            (n, f"{rare_line}\n{rare_line}", 2, 0, f"{rare_line}\n{rare_line}")
            for n in (13, 13, 14)
        ],
        *[(20, None, 1, 0, ""), (21, "", 1, 0, "")],
    ]
    docs_df = table(spark, [case[:2] for case in cases])
    result_df = drop_duplicate_lines(docs_df, RULE, bits_per_key=bits_per_key)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_texts_with_same_id_count_once_and_keep_their_unique_lines(spark):
    rare_line = FOOTER[::-1]
    cases = [
        (1, f"{FOOTER}\nfirst", "first"),
        (1, f"second\n{FOOTER}", "second"),
        (2, FOOTER, ""),
        (3, FOOTER, FOOTER),
        *[
            (n, text, text)
            for n, text in [(4, rare_line), (4, f"third\n{rare_line}"), (5, rare_line)]
        ],
    ]
    result_df = drop_duplicate_lines(table(spark, [case[:2] for case in cases]), RULE)
    assert to_sorted_tuples(result_df.select("id", "text")) == to_sorted_tuples(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_keeps_line_in_document_with_smallest_id_by_default(spark):
    result_df = drop_duplicate_lines(table(spark, [(n, FOOTER) for n in range(5)]))
    assert [row.id for row in result_df.collect() if row.text] == [0]


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    line_expr = "lpad(string(if(id % 10 = 0, id % 10000, id)), 40, '-')"
    texts_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", f"binary({line_expr}) AS text"
    )
    candidate_ids = {
        row.id for row in find_candidate_lines(texts_df, RULE, 16).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 10))
    assert len(candidate_ids) < 2_200


def test_false_positives_stay_low_with_undersized_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("shelfline.operators.bloom.MAX_BLOCKS", 1000)
    line_expr = "lpad(string(if(id % 100 = 0, id % 200000, id)), 40, '-')"
    texts_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "id", f"binary({line_expr}) AS text"
    )
    candidate_ids = {
        row.id for row in find_candidate_lines(texts_df, RULE, 16).collect()
    }
    assert candidate_ids >= set(range(0, 400_000, 100))
    assert len(candidate_ids) < 8_000


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(table(spark, [])).isEmpty()

"""Test that duplicate text is parsed once per group and that group sizes stay bounded."""

import pytest
from pyspark.sql.functions import count_distinct, monotonically_increasing_id, upper

from shelfline.operators import repeats
from shelfline.operators.catalog import CatalogRules
from shelfline.streaming.ingest import stream_card_ingest
from tests.tables import assert_same_rows, card, query_statement


@pytest.mark.parametrize(("rows_per_group", "groups"), [(1_000, 1), (100, 4)])
def test_duplicate_texts_are_parsed_once_per_group(
    spark, monkeypatch, rows_per_group, groups
):
    def parse(grouped_df):
        return grouped_df.withColumns(
            {"loud": upper("text"), "go": monotonically_increasing_id()}
        )

    monkeypatch.setattr(repeats, "ROWS_PER_GROUP", rows_per_group)
    rows = [
        *enumerate(["hot"] * 300 + [None, "", "rare"] * 5),
        (None, "rare"),
        (None, "rare"),
    ]
    df = spark.createDataFrame(rows, "id LONG, text STRING")
    parsed_df = repeats.parse_with_deduplication(df, ["text"], parse)
    expected = [
        dict(id=row_id, text=text, loud=text and text.upper()) for row_id, text in rows
    ]
    assert_same_rows(parsed_df.drop("go"), expected)
    parse_counts = dict(parsed_df.groupBy("text").agg(count_distinct("go")).collect())
    assert parse_counts == {"hot": groups, None: 1, "": 1, "rare": 1}


def test_ingest_parses_unchanged_card_once(spark, data_folder, monkeypatch):
    original_accept = CatalogRules.accept
    parsed_counts = []

    def count_and_accept(rules, cards):
        parsed_counts.append(cards.count())
        return original_accept(rules, cards)

    monkeypatch.setattr(CatalogRules, "accept", count_and_accept)
    cards = [
        card(n, name="Bia 330ml", price_text_a=f"{n % 3}đ", run_id=n) for n in range(60)
    ]
    data_dir = data_folder(raw_cards=cards)
    assert_same_rows(
        stream_card_ingest(spark, data_dir),
        query_statement(data_dir, "stream_card_ingest"),
    )
    assert parsed_counts == [3]

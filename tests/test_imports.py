"""Tests for importing legacy CSV exports and schemaless JSON. Malformed inputs are synthetic."""

import csv
import io
import json
import re
from datetime import date

from shelfline.plans.catalog.imports import old_export_import, records_to_csv
from shelfline.plans.loads.backfill import history_backfill
from shelfline.schemas import CATALOG_COLUMNS
from tests.tables import assert_same_rows, card, read_rows, rows_of, query_statement

HEADER = "name,extra,price,price_after_promotion,crawl_date,source"
PRICE_COLUMNS = ("price", "price_after_promotion")


def reference_records(files):
    for file in files:
        text = (file["csv_text"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for record_no, row in enumerate(rows[1:], 1):
            record = dict(zip(rows[0], row))
            if len(row) != len(rows[0]) or not all(
                re.fullmatch("[0-9]{1,18}", record[name]) for name in PRICE_COLUMNS
            ):
                continue
            try:
                record |= {name: int(record[name]) for name in PRICE_COLUMNS}
                record["crawl_date"] = date.fromisoformat(record["crawl_date"])
            except ValueError:
                continue
            yield {"file_id": file["file_id"], "record_no": record_no} | {
                name: record.get(name, "") for name in CATALOG_COLUMNS
            }


def make_file_rows(*csv_texts):
    return [
        {"file_id": file_id, "file_name": "old.csv", "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]


def test_old_export_import_matches_csv_module(spark, sample_dir):
    expected = list(reference_records(read_rows(sample_dir, "old_exports")))
    assert_same_rows(old_export_import(spark, sample_dir), expected)


def test_invalid_records_are_quarantined_with_record_number(
    spark, data_folder, tmp_path
):
    long_name = 'a""b,' * 20_000
    lines = [
        '" a,""b""\r\n\nc ",x,1,2,2025-02-03,',
        "",
        '5" can,"",000000000000000001,2,2024-02-29,""',
        f'"{long_name}",x,1,2,2025-02-03,s',
        "too,few",
        "a,x,1,2,2025-02-03,s,",
        " ",
        "a,x,1,,2025-02-03,s",
        "a,x,1 2,3,2025-02-03,s",
        f"a,x,{'1' * 19},2,2025-02-03,s",
        "a,x,1,2,2025-02-30,s",
        "a,x,1,2,2025-2-3,s",
        'a,x,1,2,2025-02-03,"open""\nb,x,1,2,2025-02-03,s',
    ]
    header_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}\n" + HEADER.replace(
        "name", '"name"'
    )
    files = make_file_rows(
        "\r\n".join([header_with_bom, *lines]), None, "", HEADER, "name\nno prices"
    )
    valid_df = old_export_import(spark, data_folder(old_exports=files), str(tmp_path))
    assert sorted(
        valid_df.select("record_no", "name", "price", "brand", "source").collect()
    ) == [
        (1, ' a,"b"\r\n\nc ', 1, "", ""),
        (2, '5" can', 1, "", ""),
        (3, long_name.replace('""', '"'), 1, "", "s"),
    ]
    rejected_rows = (
        spark.read.parquet(f"{tmp_path}/rejected_records")
        .orderBy("file_id", "record_no")
        .collect()
    )
    assert [row.record_no for row in rejected_rows] == [*range(4, 13), 1]
    assert [row.reason for row in rejected_rows] == (
        ["field_count"] * 3
        + ["bad_price"] * 3
        + ["bad_date"] * 2
        + ["open_quote", "bad_price"]
    )


def test_backfill_fills_only_dates_without_crawl_data(spark, data_folder, tmp_path):
    files = make_file_rows(
        f"{HEADER}\nBia 330ml,x,9,9,2025-03-02,tamzimart\nBia 330ml,x,9,9,2025-03-03,tamzimart",
        f"{HEADER}\nbia 330ML,x,8,8,2025-03-02,tamzimart\n BIA 330ml,x,7,6,2025-03-02,tamzimart\n"
        "Bia 330ml,x,5,0,2025-03-02,tamzimart\n?,x,5,5,2025-03-02,tamzimart\n"
        "Bia,x,5,5,2025-03-02,tamzi",
    )
    data_dir = data_folder(
        old_exports=files, raw_cards=[card(1, name="Bia 330ml", price_text_a="3đ")]
    )
    (crawled_row,) = query_statement(data_dir, "daily_prices")
    for _ in range(2):
        assert sorted(history_backfill(spark, data_dir, str(tmp_path)).collect()) == [
            (crawled_row["code"], date(2025, 3, 2), "tamzi", "330ML_1", 7, 6, "export"),
            (crawled_row["code"], date(2025, 3, 3), "tamzi", "330ML_1", 3, 3, "crawl"),
        ]
    assert spark.read.parquet(f"{tmp_path}/price_history").count() == 2
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_records")
    assert rejected_df.select("source", "reason").collect() == [
        ("tamzi", "unknown_source")
    ]


def reference_conformed_records(records):
    def reject_constant(constant):
        raise ValueError(constant)

    for record in records:
        try:
            parsed = json.loads(record["payload"] or "", parse_constant=reject_constant)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            values = {
                name: "" if parsed.get(name) is None else parsed[name]
                for name in CATALOG_COLUMNS
            }
            yield {"record_id": record["record_id"]} | {
                name: (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:")
                )
                for name, value in values.items()
            }


def test_records_to_csv_matches_json_module(spark, sample_dir, data_folder, tmp_path):
    payloads = [
        " {} ",
        '{"name": "a", "Name": "b", "name": " c\\n\\u00e9\\"", "url": "x", "url": null}',
        '{"price": 123456789012345678901234567890, "size": 1.5, "packing": -7}',
        '{"note": true, "unit": [1,{"a":"b"}]}',
        '{"extra": {"name": "nested"}, "code": {}}',
        *[
            '{"name": "a"} x',
            '{"name": "a"}]',
            "{},{}",
            '{},{"code":"1"}]',
            "{'name': 'a'}",
            '{"price": NaN}',
        ],
        *[
            '{"name": "a",}',
            '{"price": 01}',
            '{"name": "a',
            '[{"name": "a"}]',
            '"a"',
            "1",
            "null",
            "",
            " ",
            None,
        ],
    ]
    records = [
        {"record_id": -index, "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    records += read_rows(sample_dir, "loose_records")
    expected = sorted(
        reference_conformed_records(records), key=lambda row: row["record_id"]
    )

    assert_same_rows(
        records_to_csv(spark, data_folder(loose_records=records), str(tmp_path)),
        expected,
    )

    csv_texts = [
        part_file.read_bytes().decode("utf-8-sig")
        for part_file in sorted(tmp_path.glob("records_export/*.csv"))
    ]
    written_rows = [
        row
        for text in csv_texts
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert written_rows == [
        {name: row[name] for name in CATALOG_COLUMNS} for row in expected
    ]
    assert len(rows_of(spark.read.parquet(f"{tmp_path}/rejected_payloads"))) == len(
        records
    ) - len(expected)

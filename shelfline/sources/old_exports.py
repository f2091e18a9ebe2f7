"""Parse legacy CSV exports with varying schemas, stored as one file per row.

Spark's CSV reader requires a single schema per read and cannot number records, so records and
fields are split with RFC 4180 regexes instead. A quote is only special at the start of a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from shelfline.schemas import CATALOG_COLUMNS, CATALOG_TYPES

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+{_PLAIN_TEXT}'
_RECORD = rf"(?:\A\x{{FEFF}})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

_REJECT_REASON_EXPR = rf"""
    CASE
        WHEN last_field RLIKE r'\A"{_QUOTED_TEXT}\z' THEN 'open_quote'
        WHEN size(fields) != size(header) THEN 'field_count'
        WHEN NOT price || ' ' || price_after_promotion RLIKE r'\A[0-9]{{1,18}} [0-9]{{1,18}}\z'
            THEN 'bad_price'
        WHEN NOT crawl_date RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'
            OR try_cast(crawl_date AS DATE) IS NULL THEN 'bad_date'
    END
"""


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_records(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV data record, with ``file_id``, ``file_name`` and ``record_no``.

    Valid records have the 16 catalog columns, mapped by header name, and a null ``reason``. Invalid
    records have a rejection ``reason`` and keep their raw text in ``record``.
    """
    lines = array_remove(regexp_extract_all("csv_text", lit(_RECORD), 1), "")
    header = transform(_extract_raw_fields(get("lines", 0)), _unquote)
    return (
        files_df.select("file_id", "file_name", lines.alias("lines"))
        .withColumn("header", header)
        .selectExpr(
            "* EXCEPT (lines)",
            "posexplode(slice(lines, 2, size(lines))) AS (place, record)",
        )
        .withColumn("raw_fields", _extract_raw_fields(col("record")))
        .withColumn("fields", transform("raw_fields", _unquote))
        .selectExpr(
            "*",
            "element_at(raw_fields, -1) AS last_field",
            *[
                f"coalesce(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
                for name in CATALOG_COLUMNS
            ],
        )
        .withColumn("reason", expr(_REJECT_REASON_EXPR))
        .selectExpr(
            "file_id",
            "file_name",
            "place + 1 AS record_no",
            *[
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in CATALOG_TYPES.items()
            ],
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
        )
    )

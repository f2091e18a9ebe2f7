"""Test helpers for building small input tables and comparing results."""

import math
import os
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.schemas import TABLE_SCHEMAS
from shelfline.statements import load_statement

CONFIG_TABLES = ("shops", "shop_selectors", "brand_rules", "term_phrases")
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
_DEFAULT_CRAWL_FIELDS = {
    "run_id": 1,
    "page_no": 1,
    "crawl_date": NOON.date(),
    "fetched_at": NOON,
    "landed_at": NOON,
}


def card(card_id, shop="tamzi", **fields):
    return {
        **_DEFAULT_CRAWL_FIELDS,
        "card_id": card_id,
        "shop": shop,
        "ordinal": 1,
        **fields,
    }


def make_page(page_id, shop, html, **fields):
    return {
        **_DEFAULT_CRAWL_FIELDS,
        "page_id": page_id,
        "shop": shop,
        "page_url": "",
        "html": html,
        **fields,
    }


def make_brand_rule(
    rule_rank, phrase, brand=None, at_start=False, added_on=date(2024, 1, 1)
):
    brand = phrase if brand is None else brand
    return dict(
        rule_rank=rule_rank,
        phrase=phrase,
        brand=brand,
        at_start=at_start,
        added_on=added_on,
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_rows(path, rows, schema_path):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(schema_path)), path)


def write_tables(output_dir, sample_dir, tables):
    for name in TABLE_SCHEMAS:
        default_rows = read_rows(sample_dir, name) if name in CONFIG_TABLES else []
        write_rows(
            output_dir / f"{name}.parquet",
            tables.get(name, default_rows),
            f"{sample_dir}/{name}.parquet",
        )
    return str(output_dir)


class IncrementalCardsDir:
    """Data directory that symlinks source tables, except ``raw_cards``, appended file by file."""

    def __init__(self, source_dir, target_dir):
        self.data_dir = str(target_dir)
        self._like = f"{source_dir}/raw_cards.parquet"
        self._cards = target_dir / "raw_cards.parquet"
        self._cards.mkdir(parents=True)
        for name in TABLE_SCHEMAS.keys() - {"raw_cards"}:
            (target_dir / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")

    def add(self, cards):
        path = self._cards / f"file {len(list(self._cards.iterdir()))}.parquet"
        write_rows(path, cards, self._like)
        return path

    @staticmethod
    def make_unreadable(path):
        """Corrupt the file but preserve its size and mtime, so only re-reading it detects this."""
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def query_statement(data_dir, statement_name, query="SELECT * FROM result"):
    """Run a DuckDB query with the named statement as the ``result`` CTE and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(
            f"WITH result AS ({load_statement(statement_name)}) {query}"
        )
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, map(_as_utc, row))) for row in cursor.fetchall()]


def _as_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def rows_of(df):
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.asDict().items()
        }
        for row in df.collect()
    ]


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""

    def non_float_key(row):
        return repr(
            sorted(
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            )
        )

    actual = result if isinstance(result, list) else rows_of(result)
    assert sorted(map(non_float_key, actual)) == sorted(map(non_float_key, expected))
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)

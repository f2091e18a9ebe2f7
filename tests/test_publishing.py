"""An export is replaced only by a complete one, and late cards republish only the affected dates."""

import csv
import io
import shutil
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from shelfline.plans.loads.restatement import EXPORT_COLUMNS, late_card_restatement
from tests.tables import card, query_statement

MIDNIGHT = datetime(2025, 3, 3, 17, tzinfo=UTC)
FAILING_EXPR = "if(id = 99, raise_error('stopped for the test'), 'new')"


def read_csv_bytes(folder):
    return {path: path.read_bytes() for path in folder.rglob("*.csv")}


def test_restated_exports_match_daily_prices(spark, awkward_dir, tmp_path):
    late_card_restatement(spark, awkward_dir, str(tmp_path))
    actual = defaultdict(list)
    expected = defaultdict(list)
    for path, content in sorted(read_csv_bytes(tmp_path / "exports").items()):
        records = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        actual[path.parent.name] += records
    for row in query_statement(
        awkward_dir, "daily_prices", "SELECT * FROM result ORDER BY code"
    ):
        assert tuple(row) == EXPORT_COLUMNS
        partition_name = f"export_name=closing_prices_{row['crawl_date']:%Y%m%d}"
        expected[partition_name].append(
            {column: str(value) for column, value in row.items()}
        )
    assert actual == expected

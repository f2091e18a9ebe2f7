"""Tests for the catalogue table and the CSV exports, read back with Python's csv module."""

import codecs
import csv
import io
import json
from collections import defaultdict
from datetime import date
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from shelfline.cli import main
from shelfline.jobs import JOBS
from shelfline.plans.catalog import exports as page_exports
from shelfline.plans.catalog.exports import (
    multi_shop_export,
    shop_export,
    read_shop_records,
)
from shelfline.plans.catalog.unified import (
    read_catalog_records,
    daily_csv_export,
    named_table_export,
    unified_catalog,
)
from shelfline.schemas import CATALOG_COLUMNS
from shelfline.sources import tables as input_tables
from shelfline.sources.pages import Layout, cut_pages, read_layouts
from shelfline.sources.tables import fits_broadcast
from tests.plain_html import reference_page_cards
from tests.tables import (
    NOON,
    assert_same_rows,
    card,
    make_page,
    read_rows,
    rows_of,
    query_statement,
)


def read_exports(output_dir, mark=codecs.BOM_UTF8):
    """Return each export's records in file order, checking every part file's BOM and header."""
    exports = defaultdict(list)
    for part_file in sorted(output_dir.glob("*exports/*/*.csv")):
        assert part_file.read_bytes().startswith(mark + b"source,")
        header, *records = csv.reader(
            io.StringIO(part_file.read_bytes().decode("utf-8-sig"), newline="")
        )
        assert header == list(CATALOG_COLUMNS)
        exports[part_file.parent.name.removeprefix("export_name=")] += records
    return dict(exports)


def group_into_exports(rows, prefix, sort_columns):
    exports = defaultdict(list)
    for row in sorted(rows, key=itemgetter(*sort_columns)):
        name = f"{prefix or row['shop']}_beer_prices_{row['crawl_date']:%Y%m%d}"
        exports[name].append([str(row[column]) for column in CATALOG_COLUMNS])
    return dict(exports)


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


@pytest.fixture(scope="module")
def page_catalog(sample_dir, data_folder):
    """Expected catalogue rows for all valid cards on the sample pages, computed without Spark."""
    cards = [
        {**row, "card_id": card_id}
        for card_id, row in enumerate(reference_page_cards(sample_dir))
    ]
    accepted_rows = query_statement(data_folder(raw_cards=cards), "accepted_cards")
    return [
        {**row, "page_id": cards[row["card_id"]]["page_id"]} for row in accepted_rows
    ]


@pytest.mark.parametrize(
    ("job", "shop"),
    [
        ("promo_block_shop_export", "tamzi"),
        ("paged_shop_export", "orvux"),
        ("fallback_price_shop_export", "pelko"),
        ("link_card_shop_export", "hunvi"),
        ("unit_label_shop_export", "celdo"),
    ],
)
def test_single_shop_exports(spark, sample_dir, page_catalog, tmp_path, job, shop):
    expected = [row for row in page_catalog if row["shop"] == shop]
    result = JOBS[job](spark, sample_dir, str(tmp_path))
    assert_same_rows(result, select_columns(expected, result.columns))
    assert read_exports(tmp_path) == group_into_exports(
        expected, shop, ["run_id", "page_no", "page_id", "ordinal"]
    )


def test_rerun_overwrites_only_its_own_exports(spark, tiny_dir, tmp_path):
    for shop in ("pelko", "tamzi", "tamzi"):
        shop_export(spark, tiny_dir, str(tmp_path), shop=shop, byte_order_mark=False)
    records = [
        row
        for shop in ("pelko", "tamzi")
        for row in rows_of(read_shop_records(spark, tiny_dir, shop))
    ]
    assert read_exports(tmp_path, mark=b"") == group_into_exports(
        records, None, ["run_id", "page_no", "page_id", "ordinal"]
    )


def test_cli_accepts_source_list(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "multi_shop_export",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--sources",
            "ORVUX",
            "x",
            "orvux",
        ]
    )
    counts = json.loads((tmp_path / "report.json").read_text())["products_by_shop"]
    assert (
        counts.pop("orvux") == 2 * read_shop_records(spark, tiny_dir, "orvux").count()
    )
    assert set(counts.values()) == {0}
    assert {
        row.shop for row in spark.read.parquet(f"{tmp_path}/unknown_sources").collect()
    } == {"x"}


def test_daily_exports_preserve_crawl_order_across_part_files(
    spark, uncoalesced, awkward_dir, tmp_path
):
    daily_csv_export(spark, awkward_dir, str(tmp_path))
    rows = query_statement(awkward_dir, "accepted_cards")
    sort_columns = ["run_id", "shop_rank", "page_no", "ordinal", "card_id"]
    exports = read_exports(tmp_path)
    assert len(list(tmp_path.glob("exports/*/*.csv"))) > len(exports)
    assert exports == group_into_exports(
        rows, "all", sort_columns
    ) | group_into_exports(rows, None, sort_columns)


@pytest.mark.parametrize(("broadcast_bytes", "scratch_tables"), [(1 << 20, 0), (0, 1)])
def test_daily_exports_write_scratch_table_only_for_large_registry(
    spark,
    uncoalesced,
    no_broadcast,
    awkward_dir,
    tmp_path,
    monkeypatch,
    broadcast_bytes,
    scratch_tables,
):
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def spy_parquet(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(input_tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    daily_csv_export(spark, awkward_dir, str(tmp_path))
    rows = query_statement(awkward_dir, "accepted_cards")
    sort_columns = ["run_id", "shop_rank", "page_no", "ordinal", "card_id"]
    assert read_exports(tmp_path) == group_into_exports(
        rows, "all", sort_columns
    ) | group_into_exports(rows, None, sort_columns)
    assert len(written_paths) == scratch_tables


def test_export_round_trips_arbitrary_text_with_minimal_quoting(
    spark, data_folder, tmp_path
):
    # Synthetic links; this shop exports them verbatim.
    links = [
        " padded ",
        '"',
        '""',
        'a"b',
        "a,b",
        "a\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "null",
        "\0",
        "🍺",
        "x" * 70_000,
    ]
    cards = [card(card_id, href=link) for card_id, link in enumerate(links)]
    result = daily_csv_export(spark, data_folder(raw_cards=cards), str(tmp_path))
    assert sorted(row.url for row in result.collect()) == sorted(links * 2)
    csv_text = b"".join(
        part_file.read_bytes() for part_file in tmp_path.glob("exports/*=all*/*.csv")
    ).decode()
    assert ",0,0,, padded ,,2025-03-03," in csv_text
    assert ',"a,b",' in csv_text


def test_rerun_overwrites_catalog_table(spark, tiny_dir, data_folder, tmp_path):
    unified_catalog(
        spark, data_folder(raw_cards=[card(1), card(2, "pelko")]), str(tmp_path)
    )
    rerun_dir = data_folder(raw_cards=[card(3, name="a")] * 2)
    assert_same_rows(
        unified_catalog(spark, rerun_dir, str(tmp_path)),
        rows_of(read_catalog_records(spark, rerun_dir)),
    )
    assert [path.parts[-2:] for path in tmp_path.glob("catalog/*/*")] == [
        ("crawl_date=2025-03-03", "source=tamzimart")
    ]


def test_rerun_removes_stale_shop_and_date_exports(spark, data_folder, tmp_path):
    cards = [card(1), card(2, "pelko"), card(3, crawl_date=date(2025, 3, 4))]
    daily_csv_export(spark, data_folder(raw_cards=cards), str(tmp_path))
    result = daily_csv_export(spark, data_folder(raw_cards=cards[:1]), str(tmp_path))
    expected_names = ["all_beer_prices_20250303", "tamzi_beer_prices_20250303"]
    assert sorted(row.export_name for row in result.collect()) == expected_names
    assert list(read_exports(tmp_path)) == expected_names


def make_shelf_html(*names):
    """Build synthetic HTML in the tamzi shop's layout, with one card per name."""
    tiles = "".join(
        f"<div class=tile><h3 class=tile_title>{name}</h3></div>" for name in names
    )
    return f"<div class='shelf flex -mx-2'>{tiles}</div>"


def make_crawl_run(run_id, *sources):
    return dict(run_id=run_id, category_id=1, started_at=NOON, sources=list(sources))


def test_empty_pages_are_reported_and_stale_exports_removed(
    spark, data_folder, tmp_path
):
    runs = [make_crawl_run(1, "tamzi", "tamzi")]
    initial_dir = data_folder(
        crawl_runs=runs, landed_pages=[make_page(1, "tamzi", make_shelf_html("a"))]
    )
    multi_shop_export(spark, initial_dir, str(tmp_path))
    pages = [
        make_page(1, "tamzi", None),
        make_page(2, "tamzi", "<p>18+"),
        make_page(3, "tamzi", make_shelf_html()),
    ]
    rerun_dir = data_folder(
        crawl_runs=runs, landed_pages=[*pages, pages[0], make_page(4, "pelko", None)]
    )
    multi_shop_export(spark, rerun_dir, str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["empty_pages"] == {"no_html": 1, "no_container": 1, "no_cards": 1}
    assert read_exports(tmp_path) == {}


def test_named_export_includes_all_dates_and_skips_failed_cards(
    spark, data_folder, tmp_path, monkeypatch
):
    class FailingLayout(Layout):
        def value(self, page, card, name):
            text = Layout.value(self, page, card, name)
            return str(1 / 0) if text == "bad" else text

    pages = [
        make_page(
            1, "tamzi", make_shelf_html("a", "bad", "b"), crawl_date=date(2025, 3, 4)
        ),
        make_page(2, "tamzi", make_shelf_html("c"), run_id=2),
        make_page(3, "tamzi", make_shelf_html(), run_id=2),
    ]
    data_dir = data_folder(
        crawl_runs=[make_crawl_run(1, "tamzi"), make_crawl_run(2, "tamzi")],
        landed_pages=pages,
    )
    layouts = {"tamzi": FailingLayout(**vars(read_layouts(spark, data_dir)["tamzi"]))}
    monkeypatch.setattr(page_exports, "read_layouts", lambda *_: layouts)
    multi_shop_export(spark, data_dir, str(tmp_path), name="week 10")

    assert [row[2] for row in read_exports(tmp_path).pop("week 10")] == ["a", "b", "c"]
    (rejected,) = spark.read.parquet(f"{tmp_path}/rejected_cards").collect()
    assert rejected.ordinal == 2 and rejected.error.startswith("ZeroDivisionError")
    report = json.loads((tmp_path / "report.json").read_text())
    counts = [
        report[f"{metric}_by_shop"]["tamzi"]
        for metric in ("pages", "cards", "products")
    ]
    assert (*counts, report["skipped_cards"]) == (3, 4, 3, 1)


def test_unrequested_pages_are_pruned_when_runs_are_too_large_to_broadcast(
    spark, no_broadcast, data_folder, tmp_path, monkeypatch
):
    runs = [
        make_crawl_run(n * 7919, "tamzi" if n % 100 == 0 else "pelko")
        for n in range(300_000)
    ]
    pages = [
        make_page(n, "tamzi", make_shelf_html("a"), run_id=n * 7919)
        for n in range(2000)
    ]
    data_dir = data_folder(crawl_runs=runs, landed_pages=pages)
    parser_inputs = []

    def spy_extract_cards(pages_df, layouts):
        parser_inputs.append(pages_df)
        return cut_pages(pages_df, layouts)

    monkeypatch.setattr(page_exports, "cut_pages", spy_extract_cards)
    assert not fits_broadcast(spark, data_dir, "crawl_runs")
    assert multi_shop_export(spark, data_dir, str(tmp_path)).count() == 20
    assert parser_inputs[0].count() < 60
    assert (
        "Join" not in parser_inputs[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_named_table_export_preserves_values_and_tags_export_name(spark, awkward_dir):
    tables = {
        "closing_prices": query_statement(awkward_dir, "daily_prices"),
        "cards as seen": read_rows(awkward_dir, "raw_cards"),
    }
    expected = [
        {"export_name": name}
        | {
            column: "" if row.get(column) is None else str(row[column])
            for column in CATALOG_COLUMNS
        }
        for name, rows in tables.items()
        for row in rows
    ]
    assert_same_rows(named_table_export(spark, awkward_dir), expected)

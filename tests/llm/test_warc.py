import struct
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from shelfline.llm.warc import DICTIONARY_FRAME_MAGIC, read_archives, write_archives
from tests.llm.corpus import to_sorted_tuples, generate_text, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)


def round_trip_archives(spark, output_dir, rows, **options):
    write_archives(
        table(spark, rows, PAGES_SCHEMA), str(output_dir), CAPTURED_AT, **options
    )
    return read_archives(spark, str(output_dir))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    # The pages are synthetic test data; one imitates a WARC record header.
    min_dedup_page = "é" * 50
    short_page = "x" * 99
    long_page = generate_text(1, 200_000)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        *[
            (2, min_dedup_page, None),
            (2, min_dedup_page, None),
            (5, min_dedup_page, 2),
            (None, min_dedup_page, 2),
        ],
        *[
            (6, short_page, None),
            (7, short_page, None),
            (8, None, None),
            (9, "", None),
            (0, fake_header, None),
        ],
        *[(11, long_page, 10), (10, long_page, None)],
    ]
    rows = [
        (n, None if n == 8 else "http://a.example/é\r\nX: y", html)
        for n, html, _ in cases
    ]
    expected = []
    for page_id, html, original_id in cases:
        data = (html or "").encode()
        url = "about:blank" if page_id == 8 else "http://a.example/%C3%A9%0D%0AX:%20y"
        record_type, payload = ("revisit", None) if original_id else ("response", data)
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(data),
                sha256(data).hexdigest(),
                payload,
            )
        )
    assert to_sorted_tuples(
        round_trip_archives(spark, tmp_path / "a", rows).drop("archive", "offset")
    ) == to_sorted_tuples(expected)


def test_deduplicating_many_pages_preserves_unique_payloads(
    spark, tmp_path, uncoalesced
):
    # Use enough duplicated payloads for their filter to give false positives on unique ones.
    original_ids = {
        n: 0 if n % 3 == 0 else n - 1 if n % 6 == 2 else n for n in range(9000)
    }
    rows = [
        (n, f"http://a.example/{n}", f"{original_id:0100}")
        for n, original_id in original_ids.items()
    ]
    records = round_trip_archives(
        spark, tmp_path / "a", [*rows, (3, None, "another page of this id")]
    )
    expected = [
        (n, None, html.encode()) if original_ids[n] == n else (n, original_ids[n], None)
        for n, _, html in rows
    ]
    expected.append((3, None, b"another page of this id"))
    assert to_sorted_tuples(
        records.select("id", "refers_to", "payload")
    ) == to_sorted_tuples(expected)


def test_records_decompress_independently_with_archive_dictionary(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", f"{generate_text(0, 200)} {generate_text(n, 20)}")
        for n in range(1, 400)
    ]
    records = round_trip_archives(
        spark, tmp_path / "a", rows, archive_bytes=20_000
    ).collect()
    files = {path.name: path.read_bytes() for path in (tmp_path / "a").glob("part-*")}
    assert len(records) == len(rows) and len({record.archive for record in records}) > 3
    size_without_dictionary = 0
    for record in records:
        content = files[record.archive.rpartition("/")[2]]
        magic, size = struct.unpack_from("<II", content)
        assert magic == DICTIONARY_FRAME_MAGIC
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[record.offset :]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2025-03-01T12:00:00Z\r\n" in decompressed
        assert decompressed.endswith(record.payload + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert sum(map(len, files.values())) < size_without_dictionary / 2


def test_archives_have_standard_extension_and_start_with_warcinfo(spark, tmp_path):
    round_trip_archives(
        spark,
        tmp_path / "a",
        [(n, "u", generate_text(n, 99)) for n in range(60)],
        archive_bytes=4000,
    )
    paths = list((tmp_path / "a").glob("part-*"))
    first_records = set()
    for path in paths:
        content = path.read_bytes()
        start = 8 + struct.unpack_from("<II", content)[1]
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8:start])
        )
        first_records.add(
            zstandard.ZstdDecompressor(dictionary).decompress(content[start:])
        )
    assert all(path.name.endswith(".warc.zst") for path in paths)
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for record in first_records
    )
    assert len(first_records) == len(paths) > 3


def test_truncated_archive_raises_error(spark, tmp_path):
    round_trip_archives(spark, tmp_path / "a", [(1, "u", generate_text(1, 500))])
    content = max(
        (path.read_bytes() for path in (tmp_path / "a").glob("part-*")), key=len
    )
    # Simulate corruption by truncating the archive.
    (tmp_path / "cut").write_bytes(content[:-40])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path / "cut")).collect()


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
def test_archives_empty_or_all_null_input(spark, tmp_path, rows):
    assert round_trip_archives(spark, tmp_path / "a", rows).count() == len(rows)

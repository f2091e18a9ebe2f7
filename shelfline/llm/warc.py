"""Read and write WARC 1.1 archives, compressed per record with a Zstandard dictionary.

An archive starts with a skippable frame containing the dictionary, as specified in the IIPC's
"Zstandard Compression for WARC Files". Each record is a separate frame, which allows random access,
and the dictionary offsets the poor compression ratio of small frames. Each task trains its own
dictionary on its first records.

All I/O goes through Spark's file sources, so any file system that Spark supports works, and output
from failed or duplicate task attempts is never visible.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.batches import (
    SLICE_BYTES,
    Batches,
    column,
    slice_batches,
    text_or_empty,
)
from shelfline.llm.bloom import build_bloom_predicate, bloom_join
from shelfline.operators.aggregates import summarize
from shelfline.session import materialize, temporary_tables
from shelfline.storage import list_directory, move_path

ARCHIVE_SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 112 << 10
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 6

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_TRAINING_BYTES = 4 << 20
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 64 << 10
_READ_BYTES = 1 << 13
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DEFAULT_URI = "about:blank"
_WARCINFO_BODY = b"software: shelfline\r\nformat: WARC File Format 1.1\r\n"
_MAX_CONCURRENT_RENAMES = 32

# Spark's text writer appends a line separator to each row, so use an empty skippable frame for it.
_TRAILER = struct.pack(_FRAME_HEADER_FORMAT, 0x184D2A50, 0)

_RECORD_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>"


def _encode_uri(url: bytes | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else _DEFAULT_URI


def _build_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record(page: dict, date: str) -> bytes:
    """Build a response record, or a headers-only revisit record if the payload is a duplicate."""
    uri = _encode_uri(page["url"])
    digest = page["digest"]
    original = page["first"]
    is_revisit = original is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["id"], _encode_uri(original["url"]), digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def _build_warcinfo_record(date: str, frames: list[bytes]) -> bytes:
    """Build an archive's leading ``warcinfo`` record, with an id derived from ``frames``."""
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(frame)
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(None, "warcinfo", digest.hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(_WARCINFO_BODY),
    }
    return _build_header("WARC/1.1", fields) + _WARCINFO_BODY + _BLANK_LINE


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    samples = [record[:_SAMPLE_BYTES] for record in records]
    dict_size = min(max(sum(map(len, samples)) // 32, 1024), DICTIONARY_BYTES)
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=COMPRESSION_LEVEL
    )


def _take_bytes(chunks: Iterator[bytes], num_bytes: int) -> list[bytes]:
    taken = []
    while num_bytes > 0 and (chunk := next(chunks, None)) is not None:
        taken.append(chunk)
        num_bytes -= len(chunk)
    return taken


def _build_archives(
    date: str, archive_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (_record(page, date) for page in pages)
    if not (training_records := _take_bytes(records, _TRAINING_BYTES)):
        return
    dictionary = _train_dictionary(training_records)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dict_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(training_records, records))
    while archive_frames := _take_bytes(frames, archive_bytes):
        warcinfo_frame = compressor.compress(
            _build_warcinfo_record(date, archive_frames)
        )
        yield pa.record_batch(
            {"archive": [b"".join([dict_frame, warcinfo_frame, *archive_frames])]}
        )


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Replace the text writer's ``.txt`` extension so that WARC tools recognize the files."""

    def rename(name: str) -> None:
        move_path(
            spark,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
        )

    part_files = [
        name for name in list_directory(spark, folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _deduplicate_payloads(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to its ``first`` page, keeping all rows.

    Duplicates are detected by digest. For a payload shared by many pages, only the copy that gets
    written is shuffled, and payloads that the Bloom filter proves unique are not shuffled at all.
    """
    eligible = payloads.where(f"id IS NOT NULL AND size >= {min_revisit_bytes}")
    content_keys = ["hash", "digest"]
    groups = summarize(
        eligible, content_keys, first="min(struct(id, url))", pages="count(*)"
    )
    duplicate_groups = materialize(groups.where("pages > 1").drop("pages"))
    maybe_duplicate = build_bloom_predicate(duplicate_groups, "hash")
    candidates = payloads.where(maybe_duplicate).withColumn(
        "page", concat_ws(" ", "id", "digest")
    )
    resolved = materialize(
        candidates.drop("payload").join(
            duplicate_groups.hint("merge"), content_keys, "left"
        )
    )
    is_response = expr("first IS NULL OR first.id <=> id")
    response_keys = materialize(resolved.where(is_response).select("page").distinct())
    return (
        payloads.where(~maybe_duplicate)
        .unionByName(
            bloom_join(candidates, response_keys, "page"), allowMissingColumns=True
        )
        .unionByName(resolved.where(~is_response), allowMissingColumns=True)
        .drop("hash", "page")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row to a new ``folder``, in archives of about ``archive_bytes`` each.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. Duplicate rows each
    get a record of the same type, and a row with a null id is never the target of a revisit. Null
    HTML becomes an empty payload, a missing URL becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. Files are named ``part-*.warc.zst``, and each starts with
    a ``warcinfo`` record.
    """
    payloads = pages.select(
        column(id_col).cast("long").alias("id"),
        text_or_empty(url_col).cast("binary").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).selectExpr(
        "*",
        "length(payload) AS size",
        "xxhash64(payload) AS hash",
        "sha2(payload, 256) AS digest",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with temporary_tables(pages.sparkSession):
        archives = _deduplicate_payloads(payloads, min_revisit_bytes).mapInArrow(
            partial(_build_archives, date, archive_bytes), "archive BINARY"
        )
        writer = archives.selectExpr("string(archive)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder, compression="none", lineSep=_TRAILER.decode())
    _rename_archive_files(pages.sparkSession, folder)


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic >> 4 == DICTIONARY_FRAME_MAGIC >> 4:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == DICTIONARY_FRAME_MAGIC:
                dict_data = bytes(archive[offset - size : offset])
                if dict_data.startswith(zstandard.FRAME_HEADER):
                    dict_data = zstandard.decompress(dict_data)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            continue
        decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not decoder.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decoder.decompress(chunk))
            end += len(chunk)
        yield offset, b"".join(parts)
        offset = end - len(decoder.unused_data)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_record(fields: dict[str, str], body: bytes) -> dict:
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _read_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in _iter_frames(memoryview(content.as_buffer())):
                fields, body = _split_header(record)
                if fields["warc-type"] == "warcinfo":
                    continue
                rows.append(
                    _parse_record(fields, body) | {"archive": path, "offset": offset}
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_archives``, one row per page. A corrupt record raises an error.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit record,
    whose ``payload`` is null and is stored under the id in ``refers_to``. ``archive`` and
    ``offset`` locate the record's frame.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))

"""Byte-level BPE encoding and decoding with tiktoken, using a vocabulary from a rank file."""

from __future__ import annotations

import base64
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfline.llm.batches import Batches, column, select_id_and_bytes, slice_batches

# Pre-tokenizer for contractions, words, numbers, symbols and whitespace. Merges never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 14
MAX_RANK_FILE_BYTES = 64 << 20

# Safe split points, where a pre-token ends regardless of context: before a run of whitespace, and
# between a letter or digit and a punctuation mark.
_CHUNK_BOUNDARY = re.compile(r"\S(?=[\t-\r ])|[0-9A-Za-z一-龥](?=[!-/:-@、。，])")
_DECODE_BATCH_ROWS = 256

# One placeholder character for each character class in SPLIT_PATTERN.
_CLASS_PLACEHOLDERS = {
    r"\p{L}": "x",
    r"\p{N}": "0",
    r"\s": "\n",
    r"[^\s\p{L}\p{N}]": "#",
}
_PATTERN_LITERALS = set(" '" + string.ascii_lowercase)


@dataclass(frozen=True)
class ByteBpe:
    """BPE tokenizer without special tokens. Encodes text in chunks of about ``chunk_chars``."""

    ranks: dict[bytes, int]
    chunk_chars: int = CHUNK_CHARS

    @classmethod
    def load(cls, path: str, chunk_chars: int = CHUNK_CHARS) -> ByteBpe:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary that every task holds"
            )
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, chunk_chars
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token IDs. Chunking does not affect the result."""
        parts = [np.empty(0, np.int32)]
        for chunk in self._chunks(text):
            if len(chunk) <= 2 * self.chunk_chars:
                parts.append(np.array(self._splitting.encode_ordinary(chunk), np.int32))
            else:
                # tiktoken's regex engine overflows its stack on long runs, so pre-tokenize here.
                pieces = self._matches(chunk)
                parts += [
                    np.array(self._whole.encode_ordinary(piece), np.int32)
                    for piece in pieces
                ]
        return np.concatenate(parts)

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes, which may end in an incomplete UTF-8 sequence."""
        return self._splitting.decode_bytes(token_ids.tolist())

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _CHUNK_BOUNDARY.search(text, start + self.chunk_chars - 1):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize text using tiktoken's Unicode tables, which differ from ``regex``'s."""
        unique_chars = "".join(set(text) - _PATTERN_LITERALS)
        translation = {}
        for placeholder, class_filter in self._sieves.items():
            class_chars = bytes(class_filter.encode_ordinary(unique_chars)).decode()
            translation |= dict.fromkeys(map(ord, class_chars), placeholder)
        matches = regex.finditer(SPLIT_PATTERN, text.translate(translation))
        return [text[match.start() : match.end()] for match in matches]

    @cached_property
    def _sieves(self) -> dict[str, tiktoken.Encoding]:
        """Map each placeholder to an encoding that emits only the bytes of its character class."""
        ranks = {bytes([byte]): byte for byte in range(256)}
        make_filter = partial(
            tiktoken.Encoding, "sieve", mergeable_ranks=ranks, special_tokens={}
        )
        return {
            placeholder: make_filter(pat_str=pattern)
            for pattern, placeholder in _CLASS_PLACEHOLDERS.items()
        }

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _encode_batches(
    shared: Broadcast, round_trip: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(*shared.value)
    for batch in slice_batches(batches, "text"):
        encoded = [
            bpe.encode(text.decode(errors="replace"))
            for text in batch["text"].to_pylist()
        ]
        columns = {
            "id": batch["id"],
            "token_ids": pa.array(encoded, pa.list_(pa.int32())),
        }
        if round_trip:
            columns["decoded"] = [bpe.decode(token_ids) for token_ids in encoded]
        yield pa.record_batch(columns)


def _decode_batches(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(*shared.value)
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            rows = batch.slice(start, _DECODE_BATCH_ROWS)
            token_lists = rows["token_ids"].fill_null([])
            decoded = [
                bpe.decode(ids.values.drop_null().to_numpy()) for ids in token_lists
            ]
            yield pa.record_batch({"id": rows["id"], "decoded": decoded})


def encode_texts(
    docs: DataFrame,
    bpe: ByteBpe,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``id``, ``token_ids`` and, with ``round_trip``, ``decoded``.

    Rows are encoded independently, so null IDs and duplicate rows are preserved. Null or empty text
    yields no tokens, and invalid UTF-8 is replaced with U+FFFD. No shuffle is required. The
    vocabulary is broadcast, so executors do not need a copy of the rank file.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bpe.ranks, bpe.chunk_chars))
    schema = "id BIGINT, token_ids ARRAY<INT>" + (
        ", decoded BINARY" if round_trip else ""
    )
    texts = select_id_and_bytes(docs, id_col, text_col)
    return texts.mapInArrow(partial(_encode_batches, shared, round_trip), schema)


def decode_tokens(
    df: DataFrame, bpe: ByteBpe, id_col: str = "id", tokens_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's tokens, returning ``id`` and the raw bytes as ``decoded``.

    Null arrays and null tokens produce no bytes. An out-of-vocabulary token ID raises an error.
    """
    shared = df.sparkSession.sparkContext.broadcast((bpe.ranks, bpe.chunk_chars))
    tokens = df.select(
        column(id_col).cast("long").alias("id"),
        column(tokens_col).cast("array<int>").alias("token_ids"),
    )
    return tokens.mapInArrow(
        partial(_decode_batches, shared), "id BIGINT, decoded BINARY"
    )

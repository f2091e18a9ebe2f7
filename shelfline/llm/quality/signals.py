"""Text quality signals: length, character categories, word and line statistics, and repetition.

All signals are language-agnostic, vectorised over a batch, and computed on the full text.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import run_start_mask, splitmix64

# Character categories, defined by Unicode category prefixes. Whitespace belongs to none of them.
CHARACTER_CATEGORIES = {
    "upper_case": ("Lu", "Lt"),
    "other_letters": ("Ll", "Lm", "Lo", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "controls": ("C",),
}

# Regular expressions that classify words and lines.
WORD_PATTERNS = {
    "short_words": r"^.{1,3}$",
    "long_words": r"^.{20}",
    "letterless_words": r"^\PL+$",
    "clause_ends": r"\pL[.,;:!?。，]$",
    "links_and_markup": r"://|^www\.|[<>{}|]",
}
LINE_PATTERNS = {
    "finished_lines": r"""[.!?。！？"'”»]$""",
    "trailing_off_lines": r"(\.\.\.|…)$",
    "bullet_lines": r"^[-*•·–]",
    "short_lines": r"^.{1,30}$",
}

# Word n-gram sizes used for the repetition signals.
NGRAM_SIZES = (1, 2, 5)

SIGNALS = (
    "characters",
    *CHARACTER_CATEGORIES,
    "words",
    "word_length",
    *WORD_PATTERNS,
    *(f"{prefix}_{n}_grams" for n in NGRAM_SIZES for prefix in ("repeated", "top")),
    "lines",
    "line_length",
    *LINE_PATTERNS,
    "repeated_lines",
)


@dataclass(frozen=True)
class _TextUnits:
    """The dictionary-encoded words or lines of a batch of texts.

    ``texts`` is the batch size. For each unit, ``owners`` holds the index of its text and
    ``numbers`` its index into the ``distinct`` dictionary.
    """

    texts: int
    owners: np.ndarray
    numbers: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, unit_lists: pa.ListArray) -> _TextUnits:
        units = pc.utf8_trim_whitespace(unit_lists.flatten())
        non_empty = pc.not_equal(units, "")
        encoded = units.filter(non_empty).dictionary_encode()
        text_indices = unit_lists.value_parent_indices().filter(non_empty)
        return cls(
            len(unit_lists),
            text_indices.to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.owners, np.arange(self.texts + 1)))

    def mean(self, per_distinct_values: pa.Array) -> np.ndarray:
        values = per_distinct_values.to_numpy(zero_copy_only=False)[self.numbers]
        return np.bincount(self.owners, values, self.texts) / np.maximum(
            self.counts(), 1
        )

    def shares(self, patterns: dict[str, str]) -> dict[str, np.ndarray]:
        return {
            name: self.mean(pc.match_substring_regex(self.distinct, pattern))
            for name, pattern in patterns.items()
        }

    def repeats(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fractions of n-grams that repeat any earlier one and the most frequent one."""
        num_ngrams = max(len(self.owners) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(n):
            hashes = splitmix64(
                hashes
                + self.numbers[offset : offset + num_ngrams].astype(np.uint64)
                + 1
            )
        same_text = self.owners[:num_ngrams] == self.owners[n - 1 :]
        # Pack the text index into the high bits so that a single sort groups by text and n-gram.
        shift = 64 - self.texts.bit_length()
        text_indices = self.owners[:num_ngrams][same_text].astype(np.uint64)
        keys = np.sort(text_indices << shift | hashes[same_text] >> 64 - shift)
        group_starts = np.flatnonzero(run_start_mask(keys))
        repeat_counts = np.diff(group_starts, append=len(keys)) - 1
        group_text_indices = (keys[group_starts] >> shift).astype(int)
        max_repeats = np.zeros(self.texts, np.int64)
        np.maximum.at(max_repeats, group_text_indices, repeat_counts)
        total = np.maximum(self.counts() - n + 1, 1)
        return (
            np.bincount(group_text_indices, repeat_counts, self.texts) / total,
            max_repeats / total,
        )


def _classify_character(character: str) -> int:
    category = "" if character.isspace() else unicodedata.category(character)
    matches = map(category.startswith, CHARACTER_CATEGORIES.values())
    return next(
        (index for index, is_match in enumerate(matches) if is_match),
        len(CHARACTER_CATEGORIES),
    )


def _character_signals(texts: list[str]) -> dict[str, np.ndarray]:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    frequencies = np.bincount(code_points)
    category_lookup = np.zeros(len(frequencies), np.uint8)
    category_lookup[frequencies > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(frequencies)
    ]
    lengths = np.array([len(text) for text in texts])
    num_categories = len(CHARACTER_CATEGORIES) + 1
    flat_indices = np.repeat(np.arange(len(texts)) * num_categories, lengths)
    flat_indices += category_lookup[code_points]
    counts = np.bincount(flat_indices, minlength=len(texts) * num_categories).reshape(
        -1, num_categories
    )
    return {
        "characters": lengths,
        **dict(zip(CHARACTER_CATEGORIES, counts.T / np.maximum(lengths, 1))),
    }


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per UTF-8 encoded text. An empty text yields all zeros."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    strings = pa.array(decoded, pa.large_string())
    words = _TextUnits.of(pc.utf8_split_whitespace(pc.utf8_lower(strings)))
    lines = _TextUnits.of(pc.split_pattern(strings, "\n"))
    signals = {
        **_character_signals(decoded),
        "words": words.counts(),
        "word_length": words.mean(pc.utf8_length(words.distinct)),
        **words.shares(WORD_PATTERNS),
        "lines": lines.counts(),
        "line_length": lines.mean(pc.utf8_length(lines.distinct)),
        **lines.shares(LINE_PATTERNS),
        "repeated_lines": lines.repeats(1)[0],
    }
    for n in NGRAM_SIZES:
        signals[f"repeated_{n}_grams"], signals[f"top_{n}_grams"] = words.repeats(n)
    return np.column_stack([signals[name] for name in SIGNALS])

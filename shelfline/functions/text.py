"""Text helpers that handle Unicode whitespace and accents."""

from __future__ import annotations

import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    translate,
    trim,
    try_divide,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Regex fragments. Possessive quantifiers prevent backtracking, keeping matching linear on long text.
OPTIONAL_SPACE_PATTERN = r"\p{IsWhite_Space}*+"
NUMBER_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+"

# Basic Latin through Latin Extended-B, and Latin Extended Additional: all letters based on a-z.
_LATIN_BLOCKS = (range(0x250), range(0x1E00, 0x1F00))


def _build_latin_folding_map() -> dict[str, str]:
    """Map each lowercase Latin character to its ASCII base letter or digit, or else to a space."""
    folding_map = {}
    for char in map(chr, itertools.chain(*_LATIN_BLOCKS)):
        base = unicodedata.normalize("NFD", char)[0]
        if char == char.lower():
            folding_map[char] = base if base.isascii() and base.isalnum() else " "
    return folding_map


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def trimmed(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes the empty string."""
    return null_to_empty(btrim(text, lit(WHITE_SPACE)))


def normalize_text(lowered: Column) -> Column:
    """Normalize lowercased text to accent-free ``a-z0-9`` words separated by single spaces.

    Letters that do not decompose, such as 'đ' and 'ß', are treated as separators. Product codes
    hash this output, so it must never change. A lookup table handles most names; the slower regexes
    run only if combining marks, other scripts or consecutive separators remain.
    """
    folding_map = _build_latin_folding_map()
    folded = translate(lowered, "".join(folding_map), "".join(folding_map.values()))
    is_normalized = octet_length(folded) == length(replace(folded, lit("  ")))
    cleaned = regexp_replace(regexp_replace(folded, r"\p{Mn}+", ""), "[^a-z0-9]+", " ")
    return trim(when(is_normalized, folded).otherwise(cleaned))


def strip_accents(text: Column) -> Column:
    """Lowercase the text, strip accents, map 'đ' to 'd' and collapse whitespace."""
    folding_map = {
        char: base for char, base in _build_latin_folding_map().items() if base != " "
    } | {"đ": "d"}
    folded = translate(lower(text), "".join(folding_map), "".join(folding_map.values()))
    return regexp_replace(
        regexp_replace(folded, r"\p{Mn}+", ""), r"\p{IsWhite_Space}+", " "
    )


def escape_regex(text: str) -> str:
    """Escape the text so that it matches literally in a regular expression."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def alphabetic_words(normalized_text: Column) -> Column:
    """Return the distinct letter-only words of a normalized text, in order of appearance."""
    return array_distinct(regexp_extract_all(normalized_text, lit(r"\b[a-z]++\b"), 0))


def trigrams(normalized_text: Column) -> Column:
    """Return the distinct character trigrams of a normalized text, including spaces."""
    return array_distinct(regexp_extract_all(normalized_text, lit("(?=(...))"), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct items; 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )

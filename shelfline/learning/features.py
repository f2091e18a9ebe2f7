"""Lenient product name parsers for feature extraction.

The catalogue's own parsing rules are frozen because product codes depend on them. These parsers
also handle litres, decimals, non-standard pack sizes and the letter 'đ'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    upper,
    when,
)

from shelfline.functions.prices import PERCENTAGE_PATTERN
from shelfline.functions.text import OPTIONAL_SPACE_PATTERN, normalize_text

_VOLUME_PATTERN = f"(?<![0-9])([0-9]{{1,5}}(?:[.,][0-9]{{1,3}})?){OPTIONAL_SPACE_PATTERN}(ml|cl|lít|l)(?!\\p{{L}})"
_ITEM_COUNT_PATTERNS = (
    r"\b([0-9]{1,2}) ?(?:lon|chai|x)(?![a-z])",
    r"\b(?:thung|loc|hop|x) ?([0-9]{1,2})\b",
    r"\b([0-9]{1,2})\z",
)


def fold_name(name: Column) -> Column:
    """Normalize a name to lowercase ASCII, mapping 'đ' to 'd' and 'ß' to 'ss'."""
    return normalize_text(replace(lower(upper(name)), lit("đ"), lit("d")))


def strip_measurements(name: Column) -> Column:
    """Remove volumes and alcohol percentages from a name, then apply :func:`fold_name`.

    Their numbers could otherwise be mistaken for item counts.
    """
    return fold_name(
        regexp_replace(lower(name), f"{_VOLUME_PATTERN}|{PERCENTAGE_PATTERN}", " ")
    )


def item_millilitres(name: Column) -> Column:
    """Extract the volume of one item in millilitres; null if the name has none."""
    number, unit = (
        regexp_extract(lower(name), _VOLUME_PATTERN, group) for group in (1, 2)
    )
    factor = when(unit == "ml", 1).when(unit == "cl", 10).otherwise(1000)
    volume = concat(lit("0"), translate(number, ",", ".")).cast("double") * factor
    return nullif(F.round(volume), lit(0))


def item_count(stripped_name: Column) -> Column:
    """Extract the pack size from the output of :func:`strip_measurements`; defaults to 1."""
    candidates = [
        nullif(regexp_extract(stripped_name, pattern, 1), lit(""))
        for pattern in _ITEM_COUNT_PATTERNS
    ]
    return greatest(coalesce(*candidates).cast("int"), lit(1))

"""Parse capacity, pack size and unit from product names, and build product keys from them.

The parsers expect a lowercased name, so the conversion only has to happen once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    btrim,
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha1,
    substr,
    substring,
    upper,
    when,
)

from shelfline.functions.text import (
    OPTIONAL_SPACE_PATTERN,
    NUMBER_PATTERN,
    alphabetic_words,
    trimmed,
)

# Pack sizes that shops actually sell. Any other number in a name is not treated as a pack size.
ALLOWED_PACK_SIZES = ("1", "4", "6", "12", "20", "24")

# Vietnamese words for a single item (can, bottle) and for a pack (carton, pack, box).
CONTAINER_WORDS = ("lon", "chai")
PACK_WORDS = ("thùng", "lốc", "hop", "hộp")

# Stop words, in normalized form, that describe how a drink is sold rather than identify it.
PACKAGING_WORDS = ("bia", "thung", "loc", "hop", "lon", "chai", "x")

# Selling units, highest priority first.
UNITS = ("Thùng", "Lon", "Chai")

MAX_CAPACITY_NUMBER = 99_999


def _first_match(text: Column, pattern: str, group: int = 0) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _null_unless_contains(text: Column, words: tuple[str, ...]) -> Column:
    """Return the text if it contains any of the words, else null.

    This prefilter is much cheaper than evaluating a regex that fails to match.
    """
    return when(reduce(or_, map(text.contains, words)), text)


def _number_before(text: Column, *words: str) -> Column:
    return _first_match(
        _null_unless_contains(text, words),
        f"{NUMBER_PATTERN}(?={OPTIONAL_SPACE_PATTERN}(?:{'|'.join(words)}))",
    )


def _number_after(text: Column, *words: str) -> Column:
    return _first_match(
        _null_unless_contains(text, words),
        f"(?:{'|'.join(words)}){OPTIONAL_SPACE_PATTERN}({NUMBER_PATTERN})",
        1,
    )


def capacity(lowered: Column) -> Column:
    """Extract the first capacity in ml ('330ml'), falling back to cl ('33cl'); empty if none."""
    candidates = [
        concat(_number_before(lowered, unit), lit(unit)) for unit in ("ml", "cl")
    ]
    return coalesce(*candidates, lit(""))


def millilitres(capacity_text: Column) -> Column:
    """Convert a capacity string to millilitres; null if it is empty, zero or out of range."""
    number = concat(lit("0"), btrim(capacity_text, lit("mcl"))).try_cast("long")
    factor = when(capacity_text.endswith("cl"), 10).otherwise(1)
    return when(number.between(1, MAX_CAPACITY_NUMBER), number * factor)


def volume_ml(capacity_text: Column, packing: Column) -> Column:
    """Return the total pack volume in millilitres; null if the capacity is missing or invalid."""
    return millilitres(capacity_text) * packing.cast("long")


def pack_count(lowered: Column) -> Column:
    """Extract the most likely pack size as a string of digits; empty if there is none.

    In order of precedence: a number before a container word, a number after a pack word, then any
    other number that is not a capacity.
    """
    return coalesce(
        _number_before(lowered, *CONTAINER_WORDS),
        _number_after(lowered, *PACK_WORDS),
        regexp_extract(
            lowered, f"{NUMBER_PATTERN}(?!{OPTIONAL_SPACE_PATTERN}[mc]l)", 0
        ),
    )


def allowed_packing(count: Column) -> Column:
    """Return the pack count if it is in ``ALLOWED_PACK_SIZES``, else '1'."""
    return when(count.isin(*ALLOWED_PACK_SIZES), count).otherwise("1")


def unit_in_name(lowered: Column) -> Column:
    """Return the highest-priority selling unit found anywhere in the name; empty if none."""
    return coalesce(
        *[when(lowered.contains(unit.lower()), unit) for unit in UNITS], lit("")
    )


def unit_in_label(label: Column) -> Column:
    """Extract the unit from a label like 'Bán theo: Thùng'.

    The unit is the text after the first colon, or the whole label if there is no colon.
    """
    return trimmed(substr(label, instr(label, ":") + 1))


def product_words(normalized_name: Column) -> Column:
    """Return the distinct alphabetic words of a normalized name, excluding packaging words."""
    return array_except(alphabetic_words(normalized_name), lit(list(PACKAGING_WORDS)))


def product_key(brand: Column, capacity_text: Column, packing: Column) -> Column:
    """Build the cross-shop join key, like 'SÓCĐỎM_330ML_24', omitting missing parts."""
    parts = (replace(brand, lit(" ")), capacity_text, packing)
    return upper(concat_ws("_", *[nullif(part, lit("")) for part in parts]))


def product_code(prefix: Column, key: Column, normalized_name: Column) -> Column:
    """Build a listing's code from the shop prefix, the product key and a short hash of the name."""
    return concat_ws("_", prefix, key, substring(sha1(normalized_name), 1, 8))

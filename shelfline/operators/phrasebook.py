"""Classify clauses and extract their numeric values using ranked phrase templates.

A phrase is literal text with slots, like ``mua {buy} tặng {free}``. It matches whole words of a
clause, ignoring case and accents. Among the matching phrases, the first with a kind determines the
clause's kind, and the first with a given slot supplies that slot's value.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from shelfline.functions.text import escape_regex, strip_accents
from shelfline.session import collect_bounded

MAX_PHRASES = 10_000

_COUNT_FORMAT = ("(?!0++(?![0-9]))[0-9]{1,3}", "")
_MONEY_FORMAT = ("[0-9]{1,12}|[0-9]{1,3}(?:[.,][0-9]{3}){1,3}", " ?(?:d|₫|vnd|k)")

# Regex patterns for each slot's number and its unit suffix.
SLOT_FORMATS = {
    "buy": _COUNT_FORMAT,
    "free": _COUNT_FORMAT,
    "quota": _COUNT_FORMAT,
    "percentage": ("[0-9]{1,3}(?:[.,][0-9]{1,2})?", " ?%"),
    "amount": _MONEY_FORMAT,
    "spend": _MONEY_FORMAT,
}


def _build_phrase_pattern(phrase: Row, captured: str | None = None) -> str:
    """Build the regex for a phrase, with a capture group around the ``captured`` slot.

    A slot must match an entire number: no digit may be adjacent, even across a dot or comma.
    """
    pattern, *tokens = re.split(r"\{(\w+)\}", phrase.text)
    pattern = escape_regex(pattern)
    for slot, literal in zip(tokens[::2], tokens[1::2]):
        number_pattern, unit_pattern = SLOT_FORMATS[slot]
        slot_pattern = (
            f"(?<![0-9])(?<![0-9][.,])(?:{number_pattern})(?![.,]?[0-9]){unit_pattern}"
        )
        pattern += (
            f"({slot_pattern})" if slot == captured else slot_pattern
        ) + escape_regex(literal)
    return "(?<![a-z0-9])" + pattern + (r"\z" if phrase.at_end else "(?![a-z0-9])")


class PhraseMatcher:
    """Match clauses against the ``term_phrases`` table.

    Clauses must already be trimmed and normalized with :func:`strip_accents`.
    """

    def __init__(self, phrases: DataFrame):
        text = trim(strip_accents(col("phrase"))).alias("text")
        normalized = phrases.select("phrase_rank", text, "at_end", "kind")
        self._phrases = sorted(collect_bounded(normalized, MAX_PHRASES, "phrases"))

    def kind(self, clause: Column) -> Column:
        """Return the clause's kind, or null if no matching phrase has one."""
        by_kind = groupby(
            (phrase for phrase in self._phrases if phrase.kind),
            key=lambda phrase: phrase.kind,
        )
        cases = [
            when(clause.rlike("|".join(map(_build_phrase_pattern, group))), kind)
            for kind, group in by_kind
        ]
        return coalesce(*cases, lit(None).cast("string"))

    def number(self, clause: Column, slot: str) -> Column:
        """Extract a slot's value as a percentage, count or whole VND; null if nothing matches."""
        patterns = [
            _build_phrase_pattern(phrase, slot)
            for phrase in self._phrases
            if f"{{{slot}}}" in phrase.text
        ]
        first_match = (
            r"(?s)\A(?:" + "".join(f".*?{pattern}|" for pattern in patterns) + ").*"
        )
        group_refs = "".join(f"${i + 1}" for i in range(len(patterns)))
        raw_value = regexp_replace(clause, first_match, group_refs)
        if slot == "percentage":
            return translate(raw_value, ", %", ".").try_cast("double")
        digits = regexp_replace(raw_value, "[^0-9]", "").try_cast("long")
        return digits * when(raw_value.endswith("k"), 1000).otherwise(1)

"""Match product names against the ranked brand dictionary."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    position,
    regexp_extract_all,
    when,
)

from shelfline.functions.text import escape_regex, null_to_empty
from shelfline.session import collect_bounded

MAX_RULES = 1_000_000

# Never occurs in lowercased text, so prepending it to a name lets a phrase anchor to the start.
_START_MARKER = "A"
_PHRASES_PER_SLOT = 2
_ENTRY_TYPE = (
    "STRUCT<phrase: STRING, outcome: STRUCT<rule_rank: BIGINT, brand: STRING>>"
)


def _build_trie_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches the longest of the sorted phrases at a given position.

    The regex is structured as a trie, so matching cost depends on phrase length, not phrase count.
    """
    prefix = commonprefix(phrases)
    suffixes = [phrase[len(prefix) :] for phrase in phrases]
    by_first_char = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    branches = [
        (char, _build_trie_pattern(list(group))) for char, group in by_first_char
    ]
    alternation = (
        _build_alternation(branches) + ("" if all(suffixes) else "?")
        if branches
        else ""
    )
    return escape_regex(prefix) + alternation


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    """Build a regex alternation from (first character, pattern) pairs.

    Java tries alternatives sequentially, so long lists are grouped by character range.
    """
    if len(branches) <= 8:
        return f"(?:{'|'.join(pattern for _, pattern in branches)})"
    chunk_size = math.isqrt(len(branches))
    chunks = (
        branches[start : start + chunk_size]
        for start in range(0, len(branches), chunk_size)
    )
    guarded_patterns = (
        f"(?=[{escape_regex(chunk[0][0])}-{escape_regex(chunk[-1][0])}]){_build_alternation(chunk)}"
        for chunk in chunks
    )
    return f"(?:{'|'.join(guarded_patterns)})"


class BrandDictionary:
    """Rules that map phrases in a lowercased name to brands; the lowest rank takes precedence."""

    def __init__(self, rules: DataFrame):
        self._rules = rules.selectExpr(
            "rule_rank", "brand", "lower(phrase) AS phrase", "at_start"
        )

    def winning_rule(self, text_col: str) -> str:
        """Return a SQL expression for the best rule matching a lowercased text, or null if none.

        A regex finds the longest phrase at each position. A constant hash table then maps it to the
        best rule among that phrase and its prefixes; Spark's built-in maps use a linear search.
        """
        pattern, lookup_expr = self._search
        matches_expr = f"regexp_extract_all(concat('{_START_MARKER}', {text_col}), r'{pattern}', 1)"
        return f"array_min(transform({matches_expr}, {lookup_expr}))"

    @cached_property
    def _search(self) -> tuple[str, str]:
        rules: dict[str, tuple[int, str]] = {}
        for rule in sorted(collect_bounded(self._rules, MAX_RULES, "brand rules")):
            is_anchored = rule.at_start or not rule.phrase
            rules.setdefault(
                _START_MARKER * is_anchored + rule.phrase, (rule.rule_rank, rule.brand)
            )
        buckets: list[list[dict]] = [
            [] for _ in range(len(rules) // _PHRASES_PER_SLOT + 1)
        ]
        for phrase in rules:
            prefixes = (phrase[: end + 1] for end in range(len(phrase)))
            rank, brand = min(rules[prefix] for prefix in prefixes if prefix in rules)
            entry = {"phrase": phrase, "outcome": {"rule_rank": rank, "brand": brand}}
            buckets[zlib.crc32(phrase.encode()) % len(buckets)].append(entry)
        # Escape quotes, which end a SQL literal, and dollar signs, which can start a variable.
        table_json = json.dumps(buckets).replace("'", r"\u0027").replace("$", r"\u0024")
        # Avoid map types: Spark would never treat two such expressions as equal and reuse one.
        table_expr = f"from_json(r'{table_json}', 'ARRAY<ARRAY<{_ENTRY_TYPE}>>')"
        bucket_expr = f"get({table_expr}, int(crc32(binary(phrase)) % {len(buckets)}))"
        lookup_expr = f"phrase -> get(filter({bucket_expr}, entry -> entry.phrase = phrase), 0).outcome"
        return f"(?=({_build_trie_pattern(sorted(rules))}))", lookup_expr

    def tag(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``brand`` (empty if unmatched) and ``rule_rank`` for the lowercased ``text_col``."""
        tagged = df.withColumn("_rule", expr(self.winning_rule(text_col)))
        return tagged.withColumns(
            {
                "brand": null_to_empty(col("_rule.brand")),
                "rule_rank": col("_rule.rule_rank"),
            }
        ).drop("_rule")

    def matches(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per input row and matching rule, with ``rule_rank`` and ``brand`` added.

        A phrase's join key is its longest prefix of 1, 2, 4, 8... characters. Each text is exploded
        into its substrings of the few lengths in use, which makes the search an equi-join.
        """
        rules = self._rules.withColumn(
            "_opening",
            expr("left(phrase, shiftleft(1, length(bin(length(phrase))) - 1))"),
        )
        prefix_lengths = [
            row[0] for row in rules.select(F.length("_opening")).distinct().collect()
        ]
        substrings = [
            regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in prefix_lengths or [1]
        ]
        match_pos = position("phrase", text_col)
        return (
            df.withColumn("_opening", explode(array_distinct(concat(*substrings))))
            .join(rules, "_opening")
            .where(when(col("at_start"), match_pos == 1).otherwise(match_pos > 0))
            .drop("_opening", "phrase", "at_start")
        )

"""Judging URLs by rules and a blocklist through Bloom filter cascades of built-in functions.

After Larisch et al., "CRLite" (IEEE S&P 2017). The first filter holds the listed keys, the second
the corpus's other keys that pass the first, the third the listed keys that pass the second, and so
on until none is mistaken. For every key of that corpus the cascade is exact, so judging a URL is a
projection: no join, no shuffle, and a few bytes of memory per listed key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from shelfline.llm.batches import column, text_or_empty
from shelfline.operators.aggregates import summarize
from shelfline.operators.bloom import BITS_PER_KEY, BloomFilterSpec
from shelfline.session import materialize, temporary_tables

MAX_CASCADE_BYTES = 128 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# No host or path holds this sign, so it sets the blocklist's keys apart from the rules'.
_DOMAIN_MARKER = "#"


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership for the keys of a known universe."""

    levels: Sequence[tuple[BloomFilterSpec, bytes]]

    @classmethod
    def build(
        cls,
        listed: DataFrame,
        universe: DataFrame,
        size: int,
        bits_per_key: float = BITS_PER_KEY,
    ) -> BloomCascade:
        """From the stored ``listed`` keys and one scan of a ``universe`` of roughly ``size`` keys.

        Both have a column ``key``. The first level grows with the root of the universe, which keeps
        its false positives, and so all later levels, small.
        """
        levels: list[tuple[BloomFilterSpec, bytes]] = []
        encoded, others = listed, universe
        while count := encoded.count():
            room = count if levels else max(count, math.sqrt(count * size))
            shape = BloomFilterSpec.for_keys(room, bits_per_key, seed=len(levels))
            if (
                shape.blocks * 8 + sum(len(bitmap) for _, bitmap in levels)
                > MAX_CASCADE_BYTES
            ):
                raise ValueError(
                    "the list is too long for one cascade; apply it in parts"
                )
            bitmap = bytes(
                shape.bitmap(shape.cells(encoded, col("key"))).first().bitmap
            )
            mistaken = others.where(shape.holds(lit(bitmap), col("key"))).select("key")
            if not levels:
                mistaken = mistaken.distinct().exceptAll(listed.select("key"))
            levels.append((shape, bitmap))
            encoded, others = materialize(mistaken), encoded
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: each level overrules the one before it."""
        held = lit(False)
        for shape, bitmap in reversed(self.levels):
            held = shape.holds(lit(bitmap), key) & ~held
        return held


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _build_lookup_keys(entries: DataFrame) -> Column:
    """All keys of the entries' forms that fit ``host`` and ``path``, deepest domain first."""
    depth, lengths = entries.selectExpr(
        "nvl(max(size(split(host, '[.]'))), 1)", "collect_set(length(path))"
    ).first()
    host, path = col("host"), col("path")
    domains = array_distinct(
        array(*(substring_index(host, ".", -labels) for labels in range(depth, 0, -1)))
    )
    endings = array_distinct(
        array(
            lit(_DOMAIN_MARKER),
            *(substring(path, 1, length) for length in sorted(lengths)),
        )
    )
    return flatten(
        transform(
            domains, lambda domain: transform(endings, lambda end: concat(domain, end))
        )
    )


def _longest_key(keys: Column) -> Column:
    def longer(best: Column, key: Column) -> Column:
        return when(F.length(best) >= F.length(key), best).otherwise(key)

    return aggregate(keys, lit(None).cast("string"), longer)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """For every row: its ``id``, ``host``, ``path``, winning ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``, allow or block. A rule fits its host and all
    subdomains if the URL's path starts with its own. The longest wins, then that with the longer
    host, and a rule given with both verdicts blocks. Where none fits, a URL is blocked if its host
    lies in a ``domain`` of ``blocklist``. Entries without a host are ignored.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Each row stands
    alone, so null ids and repeated rows are judged like any others. The cascade is exact only for
    the URLs it was built from, so ``pages`` must not change before the result has been read.
    """
    url = text_or_empty(url_col)
    parsed = pages.select(
        column(id_col).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rooted = regexp_replace(text_or_empty("path"), "^(?=[^/])", "/").alias("path")
    entries = (
        rules.select(_ascii_lower(col("host")).alias("host"), rooted, "verdict")
        .union(blocklist.select(_ascii_lower(col("domain")), lit(None), lit("block")))
        .where("host != ''")
    )
    keyed = entries.selectExpr(
        f"host || nvl(path, '{_DOMAIN_MARKER}') AS key", "verdict"
    )

    keys = _build_lookup_keys(entries)
    universe = parsed.select(explode(keys).alias("key"))
    with temporary_tables(pages.sparkSession):
        listed = materialize(
            summarize(keyed, ["key"], blocks="any(verdict <=> 'block')")
        )
        blocking = listed.where("blocks")
        is_listed = BloomCascade.build(listed, universe, pages.count(), bits_per_key)
        is_blocking = BloomCascade.build(blocking, listed, listed.count(), bits_per_key)

    fitting, rule = col("fitting"), col("rule")
    blocked = when(rule.isNull(), F.size(fitting) > 0).otherwise(
        is_blocking.holds(rule)
    )
    return (
        parsed.withColumn("fitting", F.filter(keys, lambda key: is_listed.holds(key)))
        .withColumn(
            "rule",
            _longest_key(F.filter(fitting, lambda key: ~key.endswith(_DOMAIN_MARKER))),
        )
        .withColumn("verdict", when(blocked, "block").otherwise("allow"))
        .drop("fitting")
    )

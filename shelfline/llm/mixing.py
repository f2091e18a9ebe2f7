"""Mixing sources to target weights, with built-in functions only.

Each source's documents are laid end to end in a seeded order and cut into blocks of a fixed number
of tokens, here words. The output is a sequence of shards of slots. How many slots of a shard go to
each source is a multinomial draw, conditioned on every source getting its exact quota overall. A
source's slots, counted in output order, pass through a permutation of its block numbers, a new one
for each epoch, and are joined with the blocks by that number. Only sizes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfline.llm.batches import column, text_or_empty
from shelfline.operators.aggregates import summarize
from shelfline.session import materialize, materialize_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ORDER_RANGE_BITS = 10
_SHUFFLE_ROUNDS = 48
_TICKETS_PER_ROW = (1 << 20, 256)
_POSITION_COLUMNS = ("shard", "slot", "place")


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``share`` times the corpus's tokens, and no source over ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the share must not be negative, and all counts must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A mix as three tables, and the input that they describe.

    ``documents`` has ``document``, which is an ``id`` with a ``hash`` of the content, ``source``
    and ``size``. ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``.
    ``segments`` says that ``length`` tokens of a ``document``, from its token ``start`` on, stand
    at ``place`` in block ``slot`` of ``shard``, in a certain ``epoch``. ``rows`` holds each input
    ``row`` with its ``document`` and ``text``.
    """

    documents: DataFrame
    sources: DataFrame
    segments: DataFrame
    rows: DataFrame

    def taken(self) -> DataFrame:
        """Each document with its source's figures and its tokens ``taken``, repeats counted."""
        taken = summarize(self.segments, ["document"], taken="sum(length)")
        figures = ("size", "source_size", "target", "nvl(taken, 0) AS taken")
        return (
            self.documents.join(self.sources.drop("source"), "source_key")
            .join(taken, "document", "left")
            .selectExpr("document.id", *figures, "source")
        )

    def blocks(self) -> DataFrame:
        """The ``tokens`` of each ``shard`` and ``slot``. Only a source's last blocks are short."""
        parts = "collect_list(struct(shard, slot, place, start, length))"
        texts = self.rows.select("document", "text").dropDuplicates(["document"])
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        placed = (
            summarize(self.segments, ["document"], parts=parts)
            .join(texts, "document")
            .select("parts", words)
            .selectExpr("words", "inline(parts)")
            .selectExpr(
                "shard", "slot", "place", "slice(words, start + 1, length) AS words"
            )
        )
        tokens = "flatten(sort_array(collect_list(struct(place, words))).words)"
        return summarize(placed, ["shard", "slot"], tokens=tokens)

    def whole_documents(self) -> DataFrame:
        """The mix rounded to whole input rows: each stands wherever its middle token is taken.

        The rows are sorted by shard and slot, so the sources alternate and a document's repeats
        lie apart. Files written from them hold that order when read by their names.
        """
        middles = self.segments.where("size div 2 BETWEEN start AND start + length - 1")
        places = materialize(middles.select("document", *_POSITION_COLUMNS))
        placed = self.rows.select("document", "row").join(
            places.hint("merge"), "document"
        )
        return placed.orderBy(*_POSITION_COLUMNS).select("row.*")


def cyclic_weights(*weights: float) -> Column:
    """These weights in turn, for the sources in code point order with null last."""
    return get(array(*map(lit, weights)), col("source_no") % len(weights))


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """A weight for each named source, and none for the others."""
    given = (
        when(col("source").eqNullSafe(name), each) for name, each in weights.items()
    )
    return coalesce(*given, lit(0))


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of ``0..size-1``, chosen by ``key``, sends ``index``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012), which suits any
    size.
    """

    def swap_or_not(place: Column, turn: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, turn), size) - place, size)
        swaps = xxhash64(*key, turn, greatest(place, partner)) < 0
        return when(swaps, partner).otherwise(place)

    turns = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(turns, index.cast("long"), swap_or_not)


def _compute_source_targets(
    documents: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Each source's target, and the ``slots`` that it fills. The windows see one row per source.

    Sources reach their cap in the order of cap per weight. Supposing that the first few have, the
    others share the rest at some rate per weight; the highest such rate is the true one.
    """
    block = settings.block_tokens
    capped = "(sum(cap) OVER (ORDER BY try_divide(cap, weight), source_no) - cap)"
    sharing = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, source_no DESC)"
    budget = f"sum(source_size) OVER () * double({settings.share})"
    return (
        summarize(documents, ["source_key", "source"], source_size="sum(size)")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no"
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .selectExpr(
            "*", f"if(weight > 0, source_size * {settings.max_epochs}, 0) AS cap"
        )
        .selectExpr("*", f"try_divide({budget} - {capped}, {sharing}) AS rate")
        .selectExpr("*", "least(double(cap), weight * max(rate) OVER ()) AS target")
        .selectExpr(
            "*",
            "bigint(round(target)) AS quota",
            f"ceil(source_size / {block}) AS blocks",
        )
        .selectExpr(
            "* EXCEPT (cap, rate)",
            "if(quota = 0, 0, (quota div source_size) * blocks"
            f" + ceil(quota % source_size / {block})) AS slots",
        )
        .selectExpr(
            "*",
            "sum(slots) OVER (ORDER BY source_no) - slots AS first_ticket",
            "sum(slots) OVER () AS all_slots",
        )
    )


def _with_offsets(rows: DataFrame, part: str, order: str) -> DataFrame:
    """Add ``offset``, the ``size`` of the source's earlier rows, without a window over a source."""
    totals = summarize(rows, ["source_key", part], total="sum(size)").selectExpr(
        "source_key",
        part,
        f"sum(total) OVER (PARTITION BY source_key ORDER BY {part}) - total AS offset",
    )
    within = f"sum(size) OVER (PARTITION BY source_key, {part} ORDER BY {order}) - size"
    # Numbers in order compress so well that a large table of them would pass for one to broadcast.
    placed = rows.join(totals.hint("merge"), ["source_key", part])
    return placed.withColumn("offset", expr(f"offset + {within}"))


def _pack_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """The parts of each document in each ``block`` of its source."""
    block = settings.block_tokens
    ordered = (
        documents.where("size > 0")
        .select("source_key", "document", "size")
        .selectExpr("*", f"xxhash64({settings.seed}, document) AS lot")
        .selectExpr("*", f"shiftright(lot, {64 - _ORDER_RANGE_BITS}) AS lot_range")
    )
    blocks = f"explode(sequence(offset div {block}, (offset + size - 1) div {block})) AS block"
    return (
        _with_offsets(ordered, "lot_range", "lot, document")
        .selectExpr("source_key", "document", "size", "offset", blocks)
        .selectExpr(
            "* EXCEPT (offset)",
            f"greatest(offset - block * {block}, 0) AS place",
            f"greatest(block * {block} - offset, 0) AS start",
        )
    )


def _generate_tickets(sources: DataFrame, cores: int) -> DataFrame:
    """A row per ``ticket`` of each source, unfolded in steps so that no row or task holds all."""
    runs = sources.where("slots > 0").selectExpr("*", "0L AS ticket", "slots AS stop")
    for step in _TICKETS_PER_ROW:
        runs = (
            runs.withColumn(
                "ticket", expr(f"explode(sequence(ticket, stop - 1, {step}))")
            )
            .withColumn("stop", expr(f"least(ticket + {step}, stop)"))
            .repartition(cores, "source_key", "ticket")
        )
    return runs.withColumn("ticket", expr("explode(sequence(ticket, stop - 1))"))


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """For each output slot: the source and ``block`` that fill it, with up to ``room`` tokens.

    Every source puts a ticket per slot into one urn, and each shard draws its slots from there. A
    source's short block ends each epoch, and its last slot is cut to its quota.
    """
    block = settings.block_tokens
    shard = settings.shard_blocks
    seed = lit(settings.seed)
    cores = sources.sparkSession.sparkContext.defaultParallelism
    slots = (
        _generate_tickets(sources, cores)
        .withColumn(
            "turn", permute_index(expr("first_ticket + ticket"), col("all_slots"), seed)
        )
        .selectExpr(
            *("source_key", "source_size", "quota", "blocks", "1 AS size"),
            *(f"turn div {shard} AS shard", f"turn % {shard} AS slot"),
        )
    )
    index = expr("offset % blocks")
    full_blocks = expr(f"source_size div {block}")
    shuffled = permute_index(index, full_blocks, seed, col("source_key"), col("epoch"))
    quota_left = expr("quota - epoch * source_size") - index * block
    return (
        _with_offsets(materialize(slots), "shard", "slot")
        .repartition(cores, "shard", "slot")
        .withColumn("epoch", expr("offset div blocks"))
        .withColumn("block", when(index < full_blocks, shuffled).otherwise(index))
        .withColumn("room", least(lit(block), quota_left))
        .select("source_key", "block", "shard", "slot", "epoch", "room")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix that gives each source its target to the nearest token, the same in every run.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``; see
    ``named_weights``. What a capped source cannot give is shared among the others by weight. Null
    is a source like any other. Nothing is taken of a text without words. Rows that agree in id,
    text and source are one document. All others count on their own, even if they share an id or
    have none.
    """
    text = text_or_empty(text_col)
    source = column(source_col).cast("string")
    content = xxhash64(text, source).alias("hash")
    rows = docs.select(
        struct(column(id_col).cast("long").alias("id"), content).alias("document"),
        text.alias("text"),
        source.alias("source"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    once = rows.select("document", size, "source").distinct()
    documents = materialize(
        once.selectExpr("*", "nvl('=' || source, '') AS source_key")
    )
    sources = materialize(_compute_source_targets(documents, weight, settings))
    drawn = materialize_result(
        docs.sparkSession, lambda: _assign_slots(sources, settings)
    )
    segments = (
        _pack_documents(documents, settings)
        .join(drawn.hint("merge"), ["source_key", "block"])
        .withColumn("length", expr("least(size - start, room - place)"))
        .where("length > 0")
        .select(
            "shard", "slot", "place", "epoch", "document", "size", "start", "length"
        )
    )
    return Mix(documents, sources, segments, rows)

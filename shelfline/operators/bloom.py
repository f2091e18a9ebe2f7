"""Blocked Bloom filters built from native Spark functions, to prefilter a table without a shuffle.

Each key sets a few bits in one 64-bit block, so a lookup reads the bitmap once. Bitmaps are capped
at ``MAX_BLOCKS``. An overloaded filter has a higher false positive rate, but never returns a false
negative.

When only some cells (bit positions) are needed, such as those set twice, they can be computed in a
*sharded* filter of any size, which stays distributed, and then be merged into a single bitmap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    col,
    conv,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

BITS_PER_KEY = 16
NUM_HASHES = 4
MAX_BLOCKS = 1 << 23

# Number of bits in each page produced by Spark's bitmap aggregate.
_PAGE_BITS = 32_768


@dataclass(frozen=True)
class BloomFilterSpec:
    """The size and hash seed needed to build and probe a Bloom filter's bitmap."""

    blocks: int
    seed: int = 0

    @classmethod
    def for_keys(
        cls, num_keys: float, bits_per_key: float = BITS_PER_KEY, seed: int = 0
    ) -> BloomFilterSpec:
        """Return a spec sized for ``num_keys`` keys, capped at 64 MB."""
        return cls(
            min(max(math.ceil(num_keys * bits_per_key / 64), 1), MAX_BLOCKS), seed
        )

    def sharded(
        self, num_keys: float, bits_per_key: float = BITS_PER_KEY
    ) -> BloomFilterSpec:
        """Return a spec that splits the hashes of ``num_keys`` keys across shards of this size.

        Collisions grow with the square of the load factor. A filter that is n times too small
        therefore gets n**2 shards, which together have no more colliding cells than a correctly
        sized filter. Empty cells cost nothing. The hash can address 2**40 blocks.
        """
        overload_factor = max(math.ceil(num_keys * bits_per_key / 64 / self.blocks), 1)
        num_shards = min(overload_factor**2, (1 << 64 - 6 * NUM_HASHES) // self.blocks)
        return BloomFilterSpec(self.blocks * num_shards, self.seed)

    def cells(self, df: DataFrame, key: Column) -> DataFrame:
        """Return one ``cell`` row for each bit position set by each input row's key."""
        hashed = df.select(self._hash(key).alias("hash"))
        block, bits = self._place(col("hash"))
        # Bitmap positions start at the first byte, while a block is read as big-endian.
        cells = array(*(block * 64 + bit.bitwiseXOR(56) for bit in bits))
        return hashed.select(explode(array_distinct(cells)).alias("cell"))

    def bitmap(self, cells: DataFrame) -> DataFrame:
        """Return a single row whose ``bitmap`` has the given cells set, merged across shards."""
        cells = cells.selectExpr(f"cell % {self.blocks * 64} AS cell")
        all_pages = cells.sparkSession.range(
            0, math.ceil(self.blocks * 64 / _PAGE_BITS), 1, 1
        )
        pages = (
            cells.selectExpr(
                f"cell div {_PAGE_BITS} AS page", f"cell % {_PAGE_BITS} AS bit"
            )
            .union(all_pages.selectExpr("id", "NULL"))
            .groupBy("page")
            .agg(bitmap_construct_agg("bit").alias("bits"))
        )
        concat_expr = "listagg(bits) WITHIN GROUP (ORDER BY page)"
        return pages.selectExpr(
            f"substring({concat_expr}, 1, {self.blocks * 8}) AS bitmap"
        )

    def holds(self, bitmap: Column, key: Column) -> Column:
        """Return whether all of the key's bits are set in the bitmap."""
        block, bits = self._place(self._hash(key))
        block_bytes = substring(bitmap, (block * 8 + 1).cast("int"), lit(8))
        unset_bits = bitwise_not(conv(F.hex(block_bytes), 16, -10).cast("long"))
        masks = (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits)
        return unset_bits.bitwiseAND(reduce(lambda a, b: a.bitwiseOR(b), masks)) == 0

    def may_be_among(self, keys: DataFrame, key: Column) -> Column:
        """Return a predicate for whether ``key`` occurs in ``keys``, allowing false positives."""
        return self.holds(self.bitmap(self.cells(keys, key)).scalar(), key)

    def _hash(self, key: Column) -> Column:
        return xxhash64(lit(self.seed), key)

    def _place(self, key_hash: Column) -> tuple[Column, list[Column]]:
        bits = [
            shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(NUM_HASHES)
        ]
        return shiftrightunsigned(key_hash, 6 * NUM_HASHES) % self.blocks, bits

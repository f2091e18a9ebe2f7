"""Approximate nearest-neighbour search for listing names across shops, using character trigrams.

Implements an LSH forest (Bawa et al., WWW 2005). Each tree sorts all listings by a MinHash
signature of their trigrams; more similar names share a longer signature prefix. Within a tree, the
listing from another shop with the longest common prefix is the closest such row above or below.
Fixed LSH buckets would be skewed by wording common to all names and have quadratic cost per
bucket; sorting splits them to whatever depth is needed and keeps the comparison count linear.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, col, desc, lag, struct, when, xxhash64

from shelfline.functions.text import jaccard, trigrams
from shelfline.operators.aggregates import get_latest_per_key
from shelfline.operators.reductions import read_current_listings
from shelfline.session import checkpoint, materialize

MIN_SIMILARITY = 0.6
TREE_DEPTH = 24

_COMPARISON_SCHEMA = (
    "code STRING, match_code STRING, similarity DOUBLE, "
    "shop STRING, normalized_name STRING, tree INT, place BIGINT, side BIGINT"
)


def choose_num_trees(num_listings: int) -> int:
    """Scale the tree count logarithmically, since more listings yield more spurious neighbours."""
    return max(16, math.ceil(1.5 * math.log2(num_listings + 1)))


def _hash32(values: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each value, using the MurmurHash3 finalizer constants."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)


def _trigram_sets(names: pa.Array) -> pa.ListArray:
    """Return the distinct trigrams of each normalized name, encoded as 24-bit integers."""
    chars = np.frombuffer("\0".join(names.to_pylist()).encode(), np.uint8).astype(
        np.int64
    )
    first = chars[:-2]
    second = chars[1:-1]
    third = chars[2:]
    packed = np.cumsum(first == 0) << 24 | first << 16 | second << 8 | third
    ordered = np.sort(packed[first * second * third > 0])
    distinct = ordered[np.diff(ordered, prepend=-1) > 0]
    offsets = np.searchsorted(distinct >> 24, np.arange(len(names) + 1))
    return pa.ListArray.from_arrays(offsets, (distinct & 0xFFFFFF).astype(np.uint32))


def _jaccard_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the element-wise Jaccard similarity of two arrays of trigram sets."""
    packed = [
        side.value_parent_indices().to_numpy() << 24 | side.flatten().to_numpy()
        for side in (left, right)
    ]
    merged = np.sort(np.concatenate(packed))
    overlap = np.bincount(merged[1:][np.diff(merged) == 0] >> 24, minlength=len(left))
    return overlap / (
        left.value_lengths().to_numpy() + right.value_lengths().to_numpy() - overlap
    )


def _tree_keys(num_trees: int) -> Column:
    """Build a name's sort key for each tree: the tree index followed by one byte per MinHash."""

    def compute_keys(names: pa.Array) -> pa.Array:
        sets = _trigram_sets(names)
        hashes, inverse = np.unique(
            _hash32(sets.flatten().to_numpy()), return_inverse=True
        )
        starts = sets.offsets.to_numpy()[:-1].astype(np.intp)
        keys = np.empty((len(names), num_trees, 1 + TREE_DEPTH), np.uint8)
        keys[:, :, 0] = np.arange(num_trees)
        for seed, (tree, depth) in enumerate(np.ndindex(num_trees, TREE_DEPTH)):
            keys[:, tree, 1 + depth] = np.minimum.reduceat(
                _hash32(hashes + seed)[inverse], starts
            )
        flat_keys = pa.array(
            keys.view(f"V{1 + TREE_DEPTH}").ravel().tolist(), pa.binary()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(names) + 1) * num_trees, flat_keys
        )

    return arrow_udf(compute_keys, "array<binary>")("normalized_name")


def _compare_within_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each listing in a sorted chunk with the closest other-shop listing on either side.

    Listings in the first or last same-shop run need a neighbour outside the chunk. They are emitted
    with the search direction (``side``) and the ``place`` of the boundary row. Side 0 marks the
    candidate neighbours for other chunks: at each end, the boundary row and the closest row from a
    different shop.
    """
    shop_ids = chunk["shop"].dictionary_encode().indices.to_numpy()
    bounds = np.flatnonzero(np.diff(shop_ids, prepend=-1, append=-1))
    row_idx = np.arange(len(shop_ids))
    last = len(shop_ids) - 1
    above, below = (
        np.repeat(idx, np.diff(bounds)) for idx in (bounds[:-1] - 1, bounds[1:])
    )
    # Adjacent rows would produce the same pair twice, so only the upper row emits it.
    above_mask = (above >= 0) & (above < row_idx - 1)
    below_mask = below <= last
    left = np.append(above[above_mask], row_idx[below_mask])
    right = np.append(row_idx[above_mask], below[below_mask])
    sets = _trigram_sets(chunk["normalized_name"])
    similarity = _jaccard_similarities(sets.take(left), sets.take(right))
    pairs = {"code": chunk["code"].take(left), "match_code": chunk["code"].take(right)}
    tables = [
        pa.table(pairs | {"similarity": similarity}).filter(
            similarity >= MIN_SIMILARITY
        )
    ]

    candidates = np.unique(np.clip([0, bounds[1], bounds[-2] - 1, last], 0, last))
    head = row_idx[above < 0]
    tail = row_idx[below > last]
    for side, indices, place_idx in (
        (0, candidates, candidates),
        (-1, head, 0),
        (1, tail, last),
    ):
        boundary_rows = pa.table(chunk.take(indices).drop_columns("place"))
        places = chunk["place"].take(np.broadcast_to(place_idx, len(indices)).copy())
        sides = pa.array(np.full(len(indices), side))
        tables.append(
            boundary_rows.append_column("place", places).append_column("side", sides)
        )
    return (
        pa.concat_tables(tables, promote_options="default")
        .combine_chunks()
        .to_batches()[0]
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = np.flatnonzero(
            np.diff(batch["tree"].to_numpy(), prepend=-1, append=-1)
        )
        for start, end in pairwise(bounds):
            yield _compare_within_chunk(batch.slice(start, end - start))


def _compare_across_chunks(comparisons: DataFrame) -> DataFrame:
    """Score the pairs whose neighbour lies in another chunk, at any distance.

    The windows process at most four rows per chunk, and each join key covers at most one chunk.
    """

    def nearest_from_other_shop(sort_order: Column) -> Column:
        window = Window.partitionBy("tree").orderBy(sort_order)
        previous = lag(struct("shop", "code", "normalized_name")).over(window)
        return F.last(when(previous.shop != col("shop"), previous), True).over(window)

    neighbours = comparisons.where("side = 0").select(
        "place",
        nearest_from_other_shop(asc("place")).alias("above"),
        nearest_from_other_shop(desc("place")).alias("below"),
    )
    left = trigrams(col("normalized_name"))
    right = trigrams(col("match.normalized_name"))
    return (
        comparisons.where("side != 0")
        .join(neighbours, "place")
        .selectExpr("code", "normalized_name", "if(side < 0, above, below) AS match")
        .where("match IS NOT NULL")
        .distinct()
        .select(
            "code",
            col("match.code").alias("match_code"),
            left.alias("a"),
            right.alias("b"),
        )
        .select("code", "match_code", jaccard(col("a"), col("b")).alias("similarity"))
    )


def find_nearest_listings(listings: DataFrame) -> DataFrame:
    """Return the best match found in another shop for each listing, with its exact similarity."""
    eligible = checkpoint(listings.where("length(normalized_name) >= 3"))
    keyed = checkpoint(
        eligible.withColumn("keys", _tree_keys(choose_num_trees(eligible.count())))
    )
    comparisons = materialize(
        keyed.selectExpr(
            "code", "shop", "normalized_name", "posexplode(keys) AS (tree, key)"
        )
        .orderBy("key", xxhash64("code"))
        .selectExpr("* EXCEPT (key)", "monotonically_increasing_id() AS place")
        .mapInArrow(_compare_neighbours, _COMPARISON_SCHEMA)
    )
    cols = ["code", "match_code", "similarity"]
    pairs = (
        comparisons.where("side IS NULL")
        .select(cols)
        .union(_compare_across_chunks(comparisons))
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, code, match_code, match_code, code) AS (own, match_code)",
        "similarity",
    )
    best = get_latest_per_key(
        symmetric_pairs, ["own"], ["similarity", "match_code"], cols[1:]
    )
    return best.where(col("similarity") >= MIN_SIMILARITY).toDF(*cols)


def approx_nearest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's closest name in another shop, despite misspellings and unparsed sizes."""
    return find_nearest_listings(
        read_current_listings(spark, data_dir, "shop", "normalized_name")
    )

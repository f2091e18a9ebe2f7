"""Word shingling, MinHash signatures and Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfline.llm.batches import run_start_mask, splitmix64

NUM_PERMUTATIONS = 128
MINHASH_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 1024
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = (splitmix64(np.arange(1, NUM_PERMUTATIONS + 1)) | 1).astype(np.uint32)


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, deduplicated 64-bit hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A non-empty text with fewer
    than ``words_per_shingle`` words yields a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = min(words_per_shingle, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = (
            shingles * _WORD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return shingles[run_start_mask(shingles)]


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return 16 bits of the minimum hash under each of ``NUM_PERMUTATIONS`` permutations."""
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        permuted = (
            _PERMUTATIONS[:, None] * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
        )
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
    return (min_hashes >> 1).astype(MINHASH_DTYPE).tobytes()


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether the exact Jaccard similarity of two sets is at least ``threshold``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size > 0 and intersection_size >= threshold * (
        len(left) + len(right) - intersection_size
    )

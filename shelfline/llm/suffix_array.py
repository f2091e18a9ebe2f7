"""Blockwise suffix sorting within a single task, one bucket at a time.

Follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the
suffixes that start at a residue of a difference cover are ranked in advance. Any two suffixes reach
such residues at a common offset within one period, so a tie of any length is resolved by a single
rank comparison, and the full suffix array never has to be in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 32

# Every residue modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

SUFFIXES_PER_BUCKET = 1 << 16
WORD_BYTES = 8

_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_OFFSET_TO_COVER = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_IN_COVER[0]) - 1


class _PartialOrder:
    """Items sorted up to ties; ``opens`` marks the start of each group of equal items."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items.copy()
        self.opens = np.arange(len(items)) == 0
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def tied_items(self) -> np.ndarray:
        return self.items[self.tied]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied item: the middle item of its group."""
        group_starts = np.flatnonzero(self.opens[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(
            self.items[self.tied[group_starts + group_sizes // 2]], group_sizes
        )

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys``, which has one value per tied item."""
        is_group_start = self.opens[self.tied]
        by_key = np.argsort(keys)
        by_group = np.sort(
            np.cumsum(is_group_start)[by_key] << 32 | np.arange(len(keys))
        )
        order = by_key[by_group & 0xFFFFFFFF]
        self.items[self.tied], keys = self.items[self.tied[order]], keys[order]
        is_group_start[1:] |= keys[1:] != keys[:-1]
        self.opens[self.tied] = is_group_start
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    """Sorts the suffixes of a byte string lexicographically."""

    def __init__(self, data: np.ndarray) -> None:
        num_periods = len(data) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD + WORD_BYTES, np.uint8)
        padded[: len(data)] = data
        self._words = np.ndarray(len(padded) - WORD_BYTES, "<u8", padded, strides=(1,))
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(num_periods) * PERIOD, DIFFERENCE_COVER).ravel()
        )

    def buckets(
        self, starts: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in buckets, range-partitioned by leading word."""
        leading_words = self._word(starts)
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(
            np.sort(leading_words[::stride])[
                bucket_size // stride :: bucket_size // stride
            ]
        )
        bucket_ids = np.searchsorted(splitters, leading_words, "right").astype(np.int32)
        del leading_words
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := starts[bucket_ids == bucket_id]):
                yield self._sort(bucket)

    def differs_from_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first ``length`` bytes differ from the previous one's."""
        matching = np.arange(1, len(suffixes))
        for offset in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
            words = self._words[offset:]
            matching = matching[
                words[suffixes[matching]] == words[suffixes[matching - 1]]
            ]
        differs = np.ones(len(suffixes), bool)
        differs[matching] = False
        return differs

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap(inplace=True)

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for offset in range(0, PERIOD, WORD_BYTES):
            order.refine(self._word(order.tied_items() + offset))
        return order

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        This works because a sample position plus a multiple of the period is also in the sample.
        """
        order = self._by_first_period(sample)
        ranks = np.empty(len(sample), np.int32)
        changed, depth = np.arange(len(sample)), PERIOD
        while len(changed):
            group_start = np.maximum.accumulate(changed * order.opens[changed])
            ranks[_sample_index(order.items[changed])] = group_start
            changed = order.tied
            next_index = _sample_index(order.tied_items() + depth)
            order.refine(
                np.where(
                    next_index < len(sample),
                    ranks.take(next_index, mode="clip"),
                    -next_index,
                )
            )
            depth *= 2
        return ranks

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all ties at once by sample rank."""
        order = self._by_first_period(positions)
        while len(order.tied):
            tied, pivots = order.tied_items(), order.pivots()
            offsets = _OFFSET_TO_COVER[tied % PERIOD, pivots % PERIOD]
            tied_ranks, pivot_ranks = (
                self._ranks[_sample_index(starts + offsets)]
                for starts in (tied, pivots)
            )
            order.refine(np.sign(tied_ranks - pivot_ranks))
        return order.items


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )

"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting").

The suffixes at the cover positions, 7 in every 32, are ranked first. For any two suffixes, some shift below 32 moves
both onto cover positions, so two suffixes with the same 32-byte prefix are ordered by a single rank comparison,
however long their common prefix is. The suffix array can then be built one independently sorted bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from emberline.llm.arrays import run_start_mask
from emberline.llm.texts import BYTE_MASKS, TextBatch

PERIOD = 32
# Every residue modulo 32 is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_IN_COVER_AFTER_SHIFT = _IN_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COVER_SHIFT = (
    _IN_COVER_AFTER_SHIFT[:, None, :] & _IN_COVER_AFTER_SHIFT[None, :, :]
).argmax(axis=2)
_SAMPLES_PER_BUCKET = 64


class _PartialOrder:
    """Suffixes in sorted groups. ``heads`` marks each group's start, and ``tied`` lists the unresolved indices."""

    def __init__(self, positions: np.ndarray) -> None:
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self.heads = self.tied == 0

    def free_bits(self) -> int:
        return 64 - (int(np.count_nonzero(self.heads[self.tied])) - 1).bit_length()

    def split(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort and split each tied group by ``keys``, which has one key per tied index."""
        group_ids = np.cumsum(self.heads[self.tied], dtype=np.uint64) - np.uint64(1)
        composite_keys = group_ids << np.uint64(key_bits % 64) | keys.astype(
            np.uint64, copy=False
        )
        order = np.argsort(composite_keys)
        heads = run_start_mask(composite_keys[order])
        self.positions[self.tied] = self.positions[self.tied][order]
        self.heads[self.tied] = heads
        self.tied = self.tied[~(heads & np.append(heads[1:], True))]


class SuffixSorter:
    """Sorts suffixes of the concatenated bytes of ``texts``."""

    def __init__(self, texts: TextBatch) -> None:
        self._octets = texts.octets
        self._size = len(texts.data)
        self._random = np.random.default_rng(0)
        sample = np.add.outer(
            np.arange(0, self._size + 1, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.uint32)
        self._rank_by_doubling(self._by_prefix(sample[sample < self._size]))

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first 32 bytes, then break all ties with a vectorized quicksort on sample ranks."""
        order = self._by_prefix(positions)
        while len(order.tied):
            tied_positions = order.positions[order.tied]
            group_starts = np.flatnonzero(order.heads[order.tied])
            group_sizes = np.diff(group_starts, append=len(tied_positions))
            pivots = np.repeat(
                tied_positions[group_starts + self._random.integers(group_sizes)],
                group_sizes,
            )
            order.split(np.sign(self._rank_difference(tied_positions, pivots)) + 1, 2)
        return order.positions

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 17
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``bucket_size`` suffixes."""
        num_buckets = -(-len(positions) // bucket_size)
        sample = self.sort(
            np.unique(self._random.choice(positions, num_buckets * _SAMPLES_PER_BUCKET))
        )
        splitters = sample[
            np.arange(1, num_buckets) * len(sample) // max(num_buckets, 1)
        ]
        bucket_ids = np.zeros(len(positions), np.min_scalar_type(num_buckets))
        for start in range(0, len(positions), bucket_size):
            bucket_ids[start : start + bucket_size] = self._locate(
                positions[start : start + bucket_size], splitters
            )
        for bucket in range(num_buckets):
            yield self.sort(positions[bucket_ids == bucket])

    def repeats(
        self, positions: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield runs of two or more suffixes that share a ``length``-byte prefix, as positions and run start indices.

        Every position must have at least ``length`` bytes remaining. A run that continues into the next bucket is
        yielded with that bucket.
        """
        carryover = positions[:0]
        for bucket in self.buckets(positions):
            suffixes = np.concatenate([carryover, bucket])
            is_run_start = np.ones(len(suffixes), bool)
            is_run_start[1:] = ~self._agree(suffixes[:-1], suffixes[1:], length)
            last_run_start = np.flatnonzero(is_run_start).max(initial=0)
            repeat_indices = np.flatnonzero(
                ~(is_run_start[:last_run_start] & is_run_start[1 : last_run_start + 1])
            )
            yield suffixes[repeat_indices], np.flatnonzero(is_run_start[repeat_indices])
            carryover = suffixes[last_run_start:]
        if len(carryover) > 1:
            yield carryover, np.zeros(1, np.int64)

    def _bytes_at(self, positions: np.ndarray, width: int = 8) -> np.ndarray:
        """Read ``width`` bytes at each position as a big-endian integer, which preserves lexicographic order."""
        return self._octets[positions].byteswap() >> np.uint64(64 - 8 * width)

    def _by_prefix(self, positions: np.ndarray) -> _PartialOrder:
        order, depth = _PartialOrder(positions), 0
        while len(order.tied) and depth < PERIOD:
            width = min(order.free_bits() // 8, PERIOD - depth)
            order.split(
                self._bytes_at(order.positions[order.tied] + depth, width), 8 * width
            )
            depth += width
        return order

    def _rank_by_doubling(self, order: _PartialOrder) -> None:
        """Rank the sampled suffixes by prefix doubling, which works because the sample repeats every period."""
        changed = np.arange(len(order.positions))
        prefix_length = PERIOD
        while len(changed):
            group_starts = np.maximum.accumulate(
                np.where(order.heads[changed], changed, 0)
            )
            self._ranks[_sample_index(order.positions[changed])] = group_starts
            changed = order.tied
            order.split(
                self._rank_after(order.positions[changed], prefix_length),
                (2 * self._size).bit_length(),
            )
            prefix_length *= 2

    def _rank_after(self, positions: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        """Return the rank of the sampled suffix ``shift`` bytes ahead.

        Suffixes that end before that position sort first, shortest first.
        """
        shifted = positions + shift
        in_bounds = shifted < self._size
        ranks = self._ranks[_sample_index(shifted * in_bounds)].astype(np.int64)
        return np.where(in_bounds, self._size + ranks, self._size - 1 - positions)

    def _rank_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share a 32-byte prefix. The sign of the result gives their order."""
        shift = _COVER_SHIFT[left & PERIOD - 1, right & PERIOD - 1]
        return self._rank_after(left, shift) - self._rank_after(right, shift)

    def _is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_less = self._rank_difference(left, right) < 0
        for depth in reversed(range(0, PERIOD, 8)):
            left_bytes = self._bytes_at(left + depth)
            right_bytes = self._bytes_at(right + depth)
            is_less = np.where(
                left_bytes == right_bytes, is_less, left_bytes < right_bytes
            )
        return is_less

    def _locate(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the splitters that sort at or before each suffix. The first eight bytes resolve nearly all cases."""
        splitter_prefixes = self._bytes_at(splitters)
        prefixes = self._bytes_at(positions)
        low = np.searchsorted(splitter_prefixes, prefixes, "left")
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            middle = (low[unresolved] + high[unresolved]) // 2
            is_less = self._is_less(positions[unresolved], splitters[middle])
            high[unresolved[is_less]] = middle[is_less]
            low[unresolved[~is_less]] = middle[~is_less] + 1
        return low

    def _agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffix pairs that share a ``length``-byte prefix.

        Compares back to front, because suffixes that are adjacent in sort order are most likely to differ at the end.
        """
        candidates = np.arange(len(left))
        for depth in reversed(range(0, length, 8)):
            difference = (
                self._octets[left[candidates] + depth]
                ^ self._octets[right[candidates] + depth]
            )
            candidates = candidates[
                difference & BYTE_MASKS[min(length - depth, 8)] == 0
            ]
        is_equal = np.zeros(len(left), bool)
        is_equal[candidates] = True
        return is_equal


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & PERIOD - 1]
    )

"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins").

Similar sets have similar sizes and differ in few elements. Sizes are bucketed into bands at powers of two, and a pair
is compared in the band of its smaller set. Each band splits the hash domain into partitions of three cells each. A set
has one signature per partition and pair of cells: a hash of the set's elements in those cells.

One differing element in a partition changes two of its three signatures, and it takes a second to change the last. The
threshold therefore bounds the number of mismatched signatures. Under a global ordering, a similar pair shares at least
one signature within a prefix one longer than that bound (prefix filtering).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from emberline.llm import arrays
from emberline.llm.texts import TextBatch, slice_by_bytes

_NUM_CELLS = 3
_CELL_SUBSETS = tuple(combinations(range(_NUM_CELLS), _NUM_CELLS - 1))


def build_shingle_sets(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with their offsets.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with too few words forms a single shingle.
    """
    sets, sizes = [], []
    for batch_slice in slice_by_bytes(texts.lengths, 1 << 19):
        lowered = texts[batch_slice].ascii_lower()
        words = lowered.words(lowered.not_blank())
        counts = np.diff(words.offsets)
        counts = np.maximum(counts - shingle_words + 1, counts > 0)
        shingles = words.grams(shingle_words)[arrays.ranges(words.offsets[:-1], counts)]
        values, offsets = arrays.unique_per_row(
            shingles, arrays.lengths_to_offsets(counts)
        )
        sets.append(values)
        sizes.append(np.diff(offsets))
    return np.concatenate(sets), arrays.lengths_to_offsets(np.concatenate(sizes))


@dataclass(frozen=True)
class Signatures:
    """The signatures of a batch of sets. An *entry* is one set in one size band, and maps to a slice of ``keys``."""

    keys: np.ndarray
    entry_offsets: np.ndarray
    entry_rows: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> Signatures:
        numerator, denominator = threshold.as_integer_ratio()
        set_sizes = np.diff(offsets)
        min_band = _size_band(-(-set_sizes * numerator // denominator))
        set_band = _size_band(set_sizes)
        num_bands = (set_band - min_band + 1) * (set_sizes > 0)
        rows = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(num_bands))
        bands = arrays.ranges(min_band, num_bands)
        sizes, band_limits = set_sizes[rows], 1 << bands

        # Just over half as many partitions as differences would suffice. The extra lets a set skip frequent signatures.
        num_partitions = (
            band_limits * (denominator - numerator) // numerator * 3 // 4 + 2
        )
        max_match_size = np.where(
            bands == set_band[rows], sizes * denominator // numerator, band_limits
        )
        max_differences = (
            (sizes + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        max_mismatches = max_differences + np.minimum(max_differences, num_partitions)

        elements = values[arrays.ranges(offsets[rows], sizes)]
        cell_offsets = arrays.lengths_to_offsets(_NUM_CELLS * num_partitions)
        cells = np.repeat(cell_offsets[:-1], sizes) + arrays.hash_to_bucket(
            elements, np.repeat(_NUM_CELLS * num_partitions, sizes)
        )
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_sums, cells, elements)
        keys = np.column_stack(
            [
                sum(cell_sums[cell::_NUM_CELLS] for cell in subset)
                for subset in _CELL_SUBSETS
            ]
        ).ravel()
        key_counts = len(_CELL_SUBSETS) * num_partitions
        keys += arrays.ranges(bands << 48, key_counts).view(np.uint64)
        return cls(
            arrays.mix64(keys),
            arrays.lengths_to_offsets(key_counts),
            rows,
            max_mismatches + 1,
        )

    def rows(self) -> np.ndarray:
        """Return the index of the set that each key belongs to."""
        return np.repeat(self.entry_rows, np.diff(self.entry_offsets))

    def to_join_on(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the join keys: each entry's ``needed`` rarest keys, minus those unique to it."""
        entries = arrays.offsets_to_row_indices(self.entry_offsets)
        still_needed = self.needed - arrays.row_sums(counts <= 1, self.entry_offsets)
        indices = np.flatnonzero((counts > 1) & (still_needed > 0)[entries])
        indices = indices[
            np.lexsort((self.keys[indices], counts[indices], entries[indices]))
        ]
        ranks = arrays.ranges(0, np.bincount(entries[indices]))
        return indices[ranks < still_needed[entries[indices]]]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)

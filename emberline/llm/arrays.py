"""NumPy utilities for row batches. Variable-length rows are stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal ranges of the 64-bit space, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. Sums of hashes wrap around on overflow."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_run_start)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def group_minimum(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    minimums = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def iter_group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(label, indices)`` for each distinct label, with labels and indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(labels[order]))
    return zip(labels[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class HashIndex:
    """Lookup index over a sorted hash array. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``queries`` and their corresponding positions in the index."""
        candidates = np.flatnonzero(
            self._present[(queries >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. The column must not contain nulls."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def _num_byte_planes(dtype: DTypeLike) -> int:
    """Return the number of byte planes. Integers are byte-shuffled because their similar high bytes compress well."""
    return np.dtype(dtype).itemsize if np.issubdtype(dtype, np.integer) else 1


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one compressed payload, which is far cheaper to shuffle than one row per element."""
    sizes = np.array([array.nbytes for array in arrays], np.uint32)
    buffers = [
        array.ravel()
        .view(np.uint8)
        .reshape(-1, _num_byte_planes(array.dtype))
        .T.ravel()
        for array in arrays
    ]
    return sizes.tobytes() + pa.compress(b"".join(buffers), "zstd", asbytes=True)


def unpack_arrays(payload: bytes, *dtypes: DTypeLike) -> list[np.ndarray]:
    offsets = lengths_to_offsets(
        np.frombuffer(payload, np.uint32, len(dtypes))
    ).tolist()
    data = np.frombuffer(
        pa.decompress(memoryview(payload)[4 * len(dtypes) :], offsets[-1], "zstd"),
        np.uint8,
    )
    segments = zip(offsets, offsets[1:], dtypes)
    return [
        data[start:end].reshape(_num_byte_planes(dtype), -1).T.ravel().view(dtype)
        for start, end, dtype in segments
    ]

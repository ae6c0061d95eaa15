"""Batches of texts stored as a single byte array, with 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import compute as pc

from emberline.llm.arrays import mix64, lengths_to_offsets, ranges, row_sums

# Entry n keeps the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_PADDING_BYTES = 64
_IS_WORD_BYTE = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


@dataclass(frozen=True)
class TextBatch:
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ascii_lower(self) -> TextBatch:
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def column(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _padded(self) -> np.ndarray:
        return np.concatenate([self.data, np.zeros(_PADDING_BYTES, np.uint8)])

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes at each position as a little-endian integer. Bytes just past the end read as zero."""
        return np.ndarray(len(self._padded) - 7, "<u8", self._padded, strides=(1,))

    def excerpts(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a matrix with one row of ``width`` bytes per start position."""
        return sliding_window_view(self._padded, width)[starts]

    def not_blank(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self, word_mask: np.ndarray, cuts: np.ndarray | None = None) -> WordSpans:
        """Return the runs of bytes selected by ``word_mask``, split at text boundaries and before each of ``cuts``."""
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=is_continuation[1:-1])
        is_continuation[self.offsets] = False
        if cuts is not None:
            is_continuation[cuts] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        last_positions = np.flatnonzero(word_mask & ~is_continuation[1:])
        return WordSpans(
            self,
            starts,
            last_positions + 1 - starts,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``texts``. Text ``i`` has the words at indices ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all of its bytes."""
        octets = self.texts.octets
        hashes = mix64(
            octets[self.starts] & BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * ranges(1, tail_counts)
        tail_chunks = (
            octets[self.starts[word_indices] + byte_offsets]
            & BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += row_sums(
            mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return mix64(hashes)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def span(self, first_word: int, count: int) -> tuple[int, int]:
        """Return the start and end byte offsets, within their text, of ``count`` words starting at ``first_word``."""
        text_start = self.texts.offsets[
            np.searchsorted(self.offsets, first_word, "right") - 1
        ]
        last_word = first_word + count - 1
        return int(self.starts[first_word] - text_start), int(
            self.starts[last_word] + self.lengths[last_word] - text_start
        )

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        multipliers = mix64(np.arange(size)) | np.uint64(1)
        total = self.hashes * multipliers[0]
        for step in range(1, size):
            total[:-step] += (
                self.hashes[step:] * multipliers[step] * (self.remaining[:-step] > step)
            )
        return mix64(total)


def split_normalized_words(column: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, so that case, whitespace and punctuation are ignored.

    Non-ASCII characters count as letters, except for Latin-1 symbols and general and CJK punctuation.
    """
    texts = TextBatch.of(pc.utf8_lower(column))
    word_mask = np.frombuffer(bytearray(texts.data).translate(_IS_WORD_BYTE), bool)
    lead_positions = np.flatnonzero((texts.data == 0xC2) | (texts.data | 1 == 0xE3))
    prefixes = texts.octets[lead_positions] & BYTE_MASKS[2]
    symbol_lengths = np.select(
        [
            texts.data[lead_positions] == 0xC2,
            np.isin(prefixes, [0x80E2, 0x81E2, 0x80E3]),
        ],
        [2, 3],
    )
    word_mask[ranges(lead_positions, symbol_lengths)] = False
    return texts.words(word_mask)


def slice_by_bytes(lengths: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_bytes``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_text_column(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a text column into slices small enough for their derived arrays to fit in the CPU cache."""
    return slice_by_bytes(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)

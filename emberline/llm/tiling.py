"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over arrays of word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    text_start: int
    pattern_start: int
    length: int


class _HashedSequence:
    """A word sequence with a mask of the words already marked as part of a tile.

    The Karp-Rabin hash of any window is the scaled difference of two prefix sums.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers, self._inverses = (
            np.cumprod(np.full(len(words), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words * powers)]
        )

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all ``length``-word windows that contain no marked words."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._running[starts + length] - self._running[starts])
            * self._inverses[starts],
        )


def greedy_string_tiling(
    text: np.ndarray, pattern: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match as a tile, until no match of at least ``min_length`` words remains.

    Ties are broken by earliest start in the pattern, then in the text. Tiles never overlap and may appear in any
    order, so a passage is detected even if its parts have been reordered.
    """
    sequences, tiles = (_HashedSequence(text), _HashedSequence(pattern)), []
    max_length = min(len(text), len(pattern))
    while length := _longest_match_length(*sequences, min_length, max_length):
        tiles += _mark_matches(*sequences, length)
        max_length = min(length - 1, len(pattern) - sum(tile.length for tile in tiles))
    return tiles


def _longest_match_length(
    text: _HashedSequence, pattern: _HashedSequence, low: int, high: int
) -> int:
    """Binary search for the length of the longest unmarked match, returning 0 if there is none.

    Tries ``high`` first, because full copies are the common case.
    """
    best_length, length = 0, high
    while low <= high:
        if np.isin(
            pattern.unmarked(length)[1], text.unmarked(length)[1], kind="sort"
        ).any():
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best_length


def _mark_matches(
    text: _HashedSequence, pattern: _HashedSequence, length: int
) -> list[Tile]:
    """Mark non-overlapping matches of ``length`` words and return them as tiles.

    Each text position is tried at most once, so words repeated in both sequences do not cause quadratic work.
    """
    (text_starts, text_hashes), (pattern_starts, pattern_hashes) = text.unmarked(
        length
    ), pattern.unmarked(length)
    starts_by_hash: dict[int, list[int]] = {}
    for index in np.flatnonzero(np.isin(text_hashes, pattern_hashes, kind="sort"))[
        ::-1
    ]:
        starts_by_hash.setdefault(int(text_hashes[index]), []).append(
            int(text_starts[index])
        )
    tiles = []
    for pattern_start, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        pattern_slice = slice(pattern_start, pattern_start + length)
        while (
            starts_by_hash.get(window_hash) and not pattern.marked[pattern_slice].any()
        ):
            text_start = starts_by_hash[window_hash].pop()
            text_slice = slice(text_start, text_start + length)
            if not text.marked[text_slice].any() and np.array_equal(
                text.words[text_slice], pattern.words[pattern_slice]
            ):
                text.marked[text_slice] = pattern.marked[pattern_slice] = True
                tiles.append(Tile(text_start, pattern_start, length))
    return tiles

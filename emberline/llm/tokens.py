"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from tokenizers import Tokenizer

from emberline.llm import arrays
from emberline.llm.texts import TextBatch

_MEMO_WORDS = 1_500_000
_WORDS_PER_CALL = 200
# Inserted between words that are encoded in one call, so that their ids can be split apart afterwards.
_SEPARATOR = "`"
# Per-word caching is enabled only if these texts produce the same ids when encoded whole and word by word.
_PROBES = (
    "It's a Test, isn't it?  Yes.\tNo!!\r\n'll don't. DON'T 3.14, x1y;z: <|endoftext|> A<|startoftext|>b. ",
    " ÉCOLE ΟΔΟΣ İß é ́a b c 漢字。😀 a` ` a.,b a...'s",
)


class TokenEncoder:
    """Encodes texts without adding special tokens.

    A tokenizer that drops whitespace and never merges across it gives a word the same ids regardless of context. For
    such tokenizers, each distinct word is encoded once and cached, which is many times faster. The cache is cleared
    when it is full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._whole([_SEPARATOR])[0]
        self._forget()
        self.by_word = len(self._separator) == 1 and all(
            map(
                np.array_equal,
                self._word_by_word(pa.array(_PROBES)),
                self._whole(list(_PROBES)),
            )
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return (
            self._word_by_word(column)
            if self.by_word
            else self._whole(column.to_pylist())
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.lengths_to_offsets(list(map(len, ids)))

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _word_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBatch.of(column)
        word_mask = texts.not_blank()
        # Split before a period or comma that follows a letter, which greatly reduces the number of distinct words.
        punct_positions = (
            np.flatnonzero((texts.data[1:] == ord(".")) | (texts.data[1:] == ord(",")))
            + 1
        )
        prev_chars = texts.data[punct_positions - 1] | 0x20
        words = texts.words(
            word_mask,
            cuts=punct_positions[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))],
        )
        encoded = (
            TextBatch(texts.data[word_mask], arrays.lengths_to_offsets(words.lengths))
            .column()
            .dictionary_encode()
        )
        cache_indices = self._places(encoded.dictionary)
        cached_ids = pa.LargeListArray.from_arrays(self._offsets, self._ids)
        ids, offsets = arrays.flatten(
            cached_ids.take(cache_indices).take(encoded.indices)
        )
        return ids, offsets[words.offsets]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if len(self._words) > _MEMO_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded_batches = [
            self._each(
                new_words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded_batches)])
        self._offsets = arrays.lengths_to_offsets(
            np.concatenate(
                [np.diff(self._offsets), *(counts for _, counts in encoded_batches)]
            )
        )
        return cache_indices[:-1]

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word.

        Uses a single tokenizer call, falling back to one call per word if any word produces the separator's id.
        """
        ids = self._whole([f" {_SEPARATOR} ".join([*words, ""])])[0]
        separator_positions = np.flatnonzero(ids == self._separator[0])
        if len(separator_positions) == len(words):
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        ids, offsets = self._whole(words)
        return ids, np.diff(offsets)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already provides the parallelism.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(definition)

"""Exact substring deduplication with suffix arrays: remove passages that already appear in an earlier document.

A *window* is the ``min_bytes`` bytes starting at a position. Its *anchor* is a substring of about half that length,
selected by content alone, so equal windows have equal anchors. Adjacent windows that share an anchor form a *segment*.

1. Count anchors across the corpus. A suffix whose anchor appears in no other document cannot start a duplicate.
2. Deduplicate the remaining segments within each block and hash-partition them into suffix buckets by anchor. Windows
   with a hot anchor are partitioned individually by their full content, so a line found in every document does not
   skew a bucket.
3. Sort each bucket's suffixes blockwise with a difference cover. Equal windows are then adjacent, and all except those
   with the smallest id are reported back to their blocks.
4. In each block, merge the reported windows into spans and remove them.

Segments overlap, and a larger corpus has more anchors that are shared by chance, so the segments can total several
times the corpus size. Steps 2 and 3 therefore run in *passes*, each over a subset of the anchors. A pass shuffles
roughly the size of the corpus, and its files are released before the next pass starts.

Hashes are used only for partitioning. Windows are compared for equality byte by byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from emberline.llm import arrays
from emberline.llm.blocks import Block, BlockedCorpus, decode_key_counts
from emberline.llm.frames import checkpoint_to_storage
from emberline.llm.parcels import (
    MESSAGE_SCHEMA,
    MESSAGE_DDL,
    ShuffleRouter,
    build_records,
    deserialize_records,
    serialize_records,
)
from emberline.llm.suffix_array import SuffixSorter
from emberline.llm.texts import BYTE_MASKS, TextBatch

# Cap the windows per segment so that a single 32-bit mask can flag the duplicates.
_MAX_WINDOWS = 32
# Positions within a scanned range must fit in 16 bits.
_SCAN_BYTES = (1 << 16) - _MAX_WINDOWS
_SEGMENT_BATCH_SIZE = 1 << 17
# The ``segment`` field identifies a segment by the start position, within its block, of the copy that was emitted.
_COPY_REF_DTYPE = np.dtype(
    [("to", "i8"), ("start", "i8"), ("segment", "i4"), ("mask", "u4")]
)
_MATCH_DTYPE = np.dtype([("to", "i8"), ("segment", "i4"), ("mask", "u4")])
_RESULT_DDL = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    crowded: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte spans, end exclusive),
    ``kept`` (the remaining bytes) and ``text`` (``kept`` as a string, with U+FFFD where a removal split a character).

    Substrings are matched against the original input and never cross document boundaries. Duplicates within a document
    or between rows with the same id are retained. Null ids sort last. Nothing is removed from null, empty or short
    texts. ``block_bytes`` and ``crowded``, the count at which an anchor is treated as a hot key and spread across
    buckets, affect performance but not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")

    def extract_anchor_keys(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        segments = _Segments.of(texts, min_bytes)
        return _anchor_hashes(texts, segments.anchors, min_bytes), segments.rows

    corpus = BlockedCorpus(docs, block_bytes)
    chunk_bytes = corpus.annotate(
        corpus.count_keys(extract_anchor_keys),
        partial(_pack_shared_segments, min_bytes, crowded),
    )
    num_passes = max(
        math.ceil(chunk_bytes * corpus.route.hops / max(corpus.n_bytes, block_bytes)), 1
    )

    def run_pass(turn: int) -> DataFrame:
        emit_fn = partial(
            _emit_segments, min_bytes, corpus.route, corpus.buckets, turn, num_passes
        )
        messages_df = corpus.scan(emit_fn, MESSAGE_DDL)
        return checkpoint_to_storage(
            corpus.ask_buckets(
                messages_df,
                _chunk_dtype(min_bytes),
                partial(_find_bucket_duplicates, min_bytes),
                _MATCH_DTYPE,
            )
        )

    matches_df = reduce(DataFrame.union, map(run_pass, range(num_passes)))
    result = corpus.deliver(
        matches_df, partial(_remove_repeated_spans, min_bytes), _RESULT_DDL
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _num_anchor_candidates(length: int) -> int:
    """Return the number of candidate anchor positions in a window, which is also the maximum windows per segment."""
    return min(length // 2 + 1, _MAX_WINDOWS)


def _chunk_dtype(length: int) -> np.dtype:
    source_fields = [("block", "i8"), ("id", "i8"), ("segment", "i4"), ("shift", "u1")]
    return np.dtype(
        [
            ("to", "i8"),
            *source_fields,
            ("content", f"V{length + _num_anchor_candidates(length)}"),
        ]
    )


@dataclass(frozen=True)
class _Segments:
    """Parallel arrays of each segment's start position, window count, anchor position and document row."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, length: int) -> _Segments:
        num_candidates = _num_anchor_candidates(length)
        anchor_bytes = length - num_candidates + 1
        num_windows = max(len(texts.data) - length + 1, 0)
        starts, anchors = _minimizers(
            texts, num_windows, num_candidates, min(anchor_bytes, 8)
        )
        rows = np.searchsorted(texts.offsets, anchors, "right") - 1
        ends = np.minimum(
            np.append(starts, num_windows)[1:], texts.offsets[rows + 1] - length + 1
        )
        starts = np.maximum(starts, texts.offsets[rows])
        non_empty = np.flatnonzero(ends > starts)
        return cls(
            starts[non_empty],
            (ends - starts)[non_empty],
            anchors[non_empty],
            rows[non_empty],
        )

    def take(self, selection: np.ndarray) -> _Segments:
        return _Segments(
            self.starts[selection],
            self.windows[selection],
            self.anchors[selection],
            self.rows[selection],
        )


def _minimizers(
    texts: TextBatch, num_windows: int, num_candidates: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each window's minimizer: the leftmost candidate position whose ``width`` bytes have the smallest hash.

    The candidates are the window's first ``num_candidates`` positions. Returns the windows at which the minimizer
    changes, and the new minimizer position for each.
    """
    starts = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for scan_start in range(0, num_windows, _SCAN_BYTES):
        hashes = (
            texts.octets[
                scan_start : min(scan_start + _SCAN_BYTES, num_windows)
                + num_candidates
                - 1
            ]
            & BYTE_MASKS[width]
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        min_keys = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        covered = 1
        while step := min(covered, num_candidates - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        changes = np.flatnonzero(arrays.run_start_mask(min_keys))
        starts.append(scan_start + changes)
        positions.append(scan_start + (min_keys[changes] & 0xFFFF).astype(np.int64))
    return np.concatenate(starts), np.concatenate(positions)


def _hash_substrings(texts: TextBatch, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = arrays.mix64(
            hashes ^ texts.octets[starts + offset] & BYTE_MASKS[min(length - offset, 8)]
        )
    return hashes


def _anchor_hashes(texts: TextBatch, anchors: np.ndarray, length: int) -> np.ndarray:
    return _hash_substrings(texts, anchors, length - _num_anchor_candidates(length) + 1)


def _full_window_mask(window_counts: np.ndarray) -> np.ndarray:
    return ((1 << window_counts.astype(np.int64)) - 1).astype(np.uint32)


def _pack_shared_segments(
    length: int, crowded: int, block: Block, tallies: pa.Table
) -> tuple[bytes, int]:
    """Pack the segments whose anchors also appear in other documents, and estimate their chunks' total byte size."""
    texts = block.texts
    segments = _Segments.of(block.texts, length)
    counts = decode_key_counts(_anchor_hashes(texts, segments.anchors, length), tallies)
    shared = segments.take(counts > 1)
    is_hot = counts[counts > 1] >= crowded
    sizes = np.where(is_hot, shared.windows * length, shared.windows + length - 1)
    chunk_bytes = 0
    for batch_start in range(0, len(sizes), _SEGMENT_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
        _, first_indices = _factorize(
            _encode_chunks(texts, shared.starts[batch], shared.windows[batch], length)
        )
        chunk_bytes += int(sizes[batch][first_indices].sum())
    gaps = np.diff(shared.starts + shared.windows, prepend=0) - shared.windows
    anchor_offsets = shared.anchors - shared.starts
    return (
        arrays.pack(
            gaps,
            shared.windows.astype(np.uint8),
            anchor_offsets.astype(np.uint8),
            is_hot,
        ),
        chunk_bytes,
    )


def _unpack_shared_segments(
    texts: TextBatch, listed: bytes
) -> tuple[_Segments, np.ndarray]:
    """Return the segments packed by ``_pack_shared_segments`` and a mask of those with a hot anchor."""
    gaps, window_counts, anchor_offsets, is_hot = arrays.unpack_arrays(
        listed, np.int64, np.uint8, np.uint8, bool
    )
    starts = np.cumsum(gaps + window_counts) - window_counts
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    return (
        _Segments(
            starts, window_counts.astype(np.int64), starts + anchor_offsets, rows
        ),
        is_hot,
    )


def _emit_segments(
    length: int,
    route: ShuffleRouter,
    buckets: int,
    turn: int,
    passes: int,
    block: Block,
    listed: bytes,
) -> pa.Table:
    """Emit each distinct segment in pass ``turn`` to its bucket, tagged with the smallest local id that contains it.

    Other copies of the segment are recorded as references addressed to this block.
    """
    texts = block.texts
    segments, hot_mask = _unpack_shared_segments(texts, listed)
    hashes = _anchor_hashes(texts, segments.anchors, length)
    pass_indices = np.flatnonzero(hashes % passes == turn)
    messages = [MESSAGE_SCHEMA.empty_table()]
    for batch_start in range(0, len(pass_indices), _SEGMENT_BATCH_SIZE):
        batch_indices = pass_indices[batch_start : batch_start + _SEGMENT_BATCH_SIZE]
        batch = segments.take(batch_indices)
        codes, first_indices = _factorize(
            _encode_chunks(texts, batch.starts, batch.windows, length)
        )
        ids = block.ids[batch.rows]
        emitted_starts = batch.starts[first_indices][codes]
        min_ids = arrays.group_minimum(ids, codes, len(first_indices))
        local_masks = _full_window_mask(batch.windows) * (ids > min_ids[codes])
        destinations = np.full(len(batch_indices), block.own_station)
        copy_refs = build_records(
            _COPY_REF_DTYPE,
            destinations,
            start=batch.starts,
            segment=emitted_starts,
            mask=local_masks,
        )
        copy_refs = copy_refs[(batch.starts != emitted_starts) | (local_masks > 0)]
        messages.append(serialize_records(copy_refs, copy_refs["to"]))

        # A chunk is either a whole segment or a single window of a segment with a hot anchor.
        batch = batch.take(first_indices)
        is_hot = hot_mask[batch_indices[first_indices]]
        chunk_counts = np.where(is_hot, batch.windows, 1)
        segment_indices = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(chunk_counts)
        )
        shifts = arrays.ranges(0, chunk_counts)
        is_hot_chunk = is_hot[segment_indices]
        starts = batch.starts[segment_indices] + shifts
        keys = hashes[batch_indices[first_indices]][segment_indices]
        keys[is_hot_chunk] = _hash_substrings(texts, starts[is_hot_chunk], length)
        content = _encode_chunks(
            texts,
            starts,
            np.where(is_hot_chunk, 1, batch.windows[segment_indices]),
            length,
        )
        source_fields = {
            "block": block.number,
            "id": min_ids[segment_indices],
            "segment": batch.starts[segment_indices],
            "shift": shifts,
        }
        records = build_records(
            _chunk_dtype(length),
            arrays.hash_to_bucket(keys, buckets),
            **source_fields,
            content=content,
        )
        messages.append(route.send(records, block.number))
    return pa.concat_tables(messages)


def _content_byte_mask(window_counts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the bytes in each encoded chunk that hold text."""
    return np.arange(
        length + _num_anchor_candidates(length), dtype=np.int32
    ) < window_counts.astype(np.int32)[:, None] + (length - 1)


def _encode_chunks(
    texts: TextBatch, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> np.ndarray:
    """Encode chunks as fixed-width values: the text bytes, zero padding, and the window count in the last byte."""
    matrix = texts.excerpts(starts, length + _num_anchor_candidates(length))
    matrix *= _content_byte_mask(window_counts, length)
    matrix[:, -1] = window_counts
    return matrix.view(f"V{matrix.shape[1]}").ravel()


def _factorize(contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary code and the index of each distinct value's first occurrence."""
    values = pa.Array.from_buffers(
        pa.binary(contents.itemsize),
        len(contents),
        [None, pa.py_buffer(contents.ravel())],
    )
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return codes, arrays.group_minimum(
        np.arange(len(codes)), codes, len(encoded.dictionary)
    )


def _find_bucket_duplicates(length: int, pieces: np.ndarray) -> np.ndarray:
    """Return a match for each chunk with duplicates, addressed to its block, with a mask of the duplicate windows.

    Mask bits are relative to the start of the chunk's segment.
    """
    codes, first_indices = _factorize(pieces["content"])
    matrix = (
        pieces["content"][first_indices].view(np.uint8).reshape(len(first_indices), -1)
    )
    window_counts = matrix[:, -1].astype(np.int64)
    texts = TextBatch(
        matrix[_content_byte_mask(window_counts, length)],
        arrays.lengths_to_offsets(window_counts + length - 1),
    )
    min_ids = arrays.group_minimum(pieces["id"], codes, len(first_indices))
    duplicate_masks = _repeated_window_masks(texts, min_ids, length)
    masks = (
        np.where(
            pieces["id"] > min_ids[codes],
            _full_window_mask(window_counts)[codes],
            duplicate_masks[codes],
        )
        << pieces["shift"]
    )
    matched = np.flatnonzero(masks)
    return build_records(
        _MATCH_DTYPE,
        pieces["block"][matched],
        segment=pieces["segment"][matched],
        mask=masks[matched],
    )


def _repeated_window_masks(
    pieces: TextBatch, ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per chunk of the windows that also occur in a chunk with a smaller id."""
    masks = np.zeros(len(pieces), np.uint32)
    positions = arrays.ranges(pieces.offsets[:-1], pieces.lengths - length + 1)
    for suffixes, run_starts in SuffixSorter(pieces).repeats(positions, length):
        chunk_indices = np.searchsorted(pieces.offsets, suffixes, "right") - 1
        is_duplicate = ids[chunk_indices] > np.repeat(
            np.minimum.reduceat(ids[chunk_indices], run_starts),
            np.diff(run_starts, append=len(chunk_indices)),
        )
        np.add.at(
            masks,
            chunk_indices[is_duplicate],
            (1 << (suffixes - pieces.offsets[chunk_indices])[is_duplicate]).astype(
                np.uint32
            ),
        )
    return masks


def _repeat_start_mask(size: int, parcels: pa.Table) -> np.ndarray:
    """Return a mask of the positions in a block at which a duplicate window starts."""
    is_copy_ref = parcels["station"].to_numpy() < 0
    copy_refs = deserialize_records(parcels.filter(is_copy_ref), _COPY_REF_DTYPE)
    matches = deserialize_records(parcels.filter(~is_copy_ref), _MATCH_DTYPE)
    masks = np.zeros(size, np.uint32)
    is_duplicate_start = np.zeros(size, bool)
    np.add.at(masks, matches["segment"], matches["mask"])
    masks[copy_refs["start"]] = copy_refs["mask"] | masks[copy_refs["segment"]]
    starts = np.flatnonzero(masks)
    masks = masks[starts]
    for window in range(_MAX_WINDOWS):
        is_duplicate_start[starts[masks >> window & 1 == 1] + window] = True
    return is_duplicate_start


def _remove_repeated_spans(length: int, block: Block, parcels: pa.Table) -> pa.Table:
    texts = block.texts
    edges = np.flatnonzero(
        np.diff(
            _repeat_start_mask(len(texts.data), parcels), prepend=False, append=False
        )
    )
    # Single-byte windows can be duplicates on both sides of a document boundary, so split runs at those boundaries.
    crossed_boundaries = np.unique(
        texts.offsets[np.searchsorted(edges, texts.offsets) % 2 == 1]
    )
    edges = np.sort(
        np.concatenate([edges, *[np.setdiff1d(crossed_boundaries, edges)] * 2])
    )
    starts = edges[0::2]
    ends = edges[1::2] + length - 1
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    group_starts = np.flatnonzero(
        arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    )
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    rows = rows[group_starts]

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = TextBatch(
        texts.data[keep_mask],
        arrays.lengths_to_offsets(
            texts.lengths - arrays.row_sums(ends - starts, span_offsets)
        ),
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    removed = arrays.to_list_array(spans, span_offsets)
    return pa.table(
        {
            "doc_id": block.id_column(),
            "n_bytes": texts.lengths,
            "removed": removed,
            "kept": deduplicated.column(),
        }
    )

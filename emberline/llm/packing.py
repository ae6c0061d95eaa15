"""Pack tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Chunks of equal length are interchangeable, so bin packing is planned on the length histogram. The plan is the same as
packing every chunk on a single machine, but its size depends only on the capacity. Spark then ranks the chunks within
each length and joins them to their placements.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from emberline.llm import arrays
from emberline.llm.frames import apply_text_udf, checkpoint_to_storage
from emberline.llm.texts import TextBatch
from emberline.llm.tokens import encoder_for
from emberline.session import get_shuffle_partitions, unique_name

TOKEN_ID_BYTES = 4

_TEXT_BATCH_BYTES = 2 << 20
# Bounds on the target size of a salt bucket (lane). Chunks of one length are ranked per bucket, each by one task.
_SMALLEST_LANE, _LARGEST_LANE = 64, 1 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one chunk containing ``end_id``. Every input row is a
    separate document, even if its id is null or duplicated. The vocabulary is read from a local file and broadcast, so
    executors do not need the file.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_chunks(column: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(tokenizer_json.value).encode(column)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * arrays.ranges(0, counts)
        chunks = TextBatch(
            ids.astype("<u4", copy=False).view(np.uint8),
            TOKEN_ID_BYTES * np.append(starts, len(ids)),
        )
        return arrays.to_list_array(chunks.column(), arrays.lengths_to_offsets(counts))

    chunks_df = docs.select(
        "doc_id",
        apply_text_udf(docs, encode_chunks, "array<binary>", _TEXT_BATCH_BYTES).alias(
            "pieces"
        ),
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / TOKEN_ID_BYTES).cast("long")
    exploded_df = chunks_df.select("doc_id", posexplode("pieces").alias("piece", "ids"))
    return exploded_df.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


class Placement(NamedTuple):
    """Assigns ``count`` chunks of one length, from rank ``first``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


class PackingPlan:
    """Bin-packs chunks, given as a count per length, into ``sequences`` sequences.

    At most two chunks above a third of the capacity fit in a sequence, so these are paired first: the longest with the
    longest that still fits beside it. The rest are packed best-fit decreasing.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        if any(length is None or not 0 < length <= capacity for length in counts):
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = dict(counts)
        # Maps each gap size to the ranges of sequences with that much free space, as (first sequence, count).
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._gap_sizes: list[int] = []
        self._match(sorted(length for length in counts if 3 * length > capacity))
        for length in sorted(
            (length for length in counts if 3 * length <= capacity), reverse=True
        ):
            self._best_fit(length)

    def _match(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                lengths, self._capacity - longest, hi=num_candidates
            )
            bin_lengths = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            count = min(
                self._left[length] // bin_lengths.count(length)
                for length in bin_lengths
            )
            first_sequence = self._open(count)
            for length, offset in zip(bin_lengths, (0, longest)):
                self._place(length, first_sequence, count, 1, offset)
            self._leave_gap(self._capacity - sum(bin_lengths), first_sequence, count)
            for length in set(bin_lengths):
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]

    def _best_fit(self, length: int) -> None:
        """Place all chunks of ``length``. A best-fit gap stays the best fit until full, so it is filled in one step."""
        while remaining := self._left[length]:
            gap_idx = bisect_left(self._gap_sizes, length)
            gap = (
                self._gap_sizes[gap_idx]
                if gap_idx < len(self._gap_sizes)
                else self._capacity
            )
            per_sequence = min(gap // length, remaining)
            if gap == self._capacity:
                first_sequence = self._open(remaining // per_sequence)
                available = remaining // per_sequence
            else:
                first_sequence, available = self._gaps[gap].pop()
                if not self._gaps[gap]:
                    del self._gap_sizes[gap_idx]
            used = min(available, remaining // per_sequence)
            self._place(
                length, first_sequence, used, per_sequence, self._capacity - gap
            )
            self._leave_gap(gap - per_sequence * length, first_sequence, used)
            self._leave_gap(gap, first_sequence + used, available - used)

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        offset: int,
    ) -> None:
        placed = self._counts[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                placed,
                num_sequences * per_sequence,
                per_sequence,
                first_sequence,
                offset,
            )
        )
        self._left[length] -= num_sequences * per_sequence

    def _leave_gap(self, gap: int, first_sequence: int, count: int) -> None:
        if gap and count:
            if not self._gaps[gap]:
                insort(self._gap_sizes, gap)
            self._gaps[gap].append((first_sequence, count))


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` (zero-based) and ``offset`` (contiguous from 0) to rows with a ``length``.

    Every row is placed once, including duplicates, and the assignment of equal-length chunks depends on their input
    position. Rows whose length is null or outside 1 to ``capacity`` get nulls. All columns are checkpointed and
    shuffled once, so drop ``ids`` first if only the layout is needed.
    """
    spark = chunks.sparkSession
    row_col, size_col, salt_col, base_col, rank_col, plan_col = map(
        unique_name, ("row", "size", "lane", "before", "rank", "plan")
    )
    valid_length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    df = checkpoint_to_storage(
        chunks.withColumns(
            {row_col: monotonically_increasing_id(), size_col: valid_length}
        )
    )
    counts = dict(df.groupBy(size_col).count().collect())
    placements = PackingPlan(
        {length: count for length, count in counts.items() if length}, capacity
    ).placements

    # The three broadcast tables have one row per length, per salt bucket of up to a million chunks, and per placement.
    bucket_size = min(
        max(
            sum(counts.values()) // (4 * get_shuffle_partitions(spark)), _SMALLEST_LANE
        ),
        _LARGEST_LANE,
    )
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in counts.items()
    ]
    df = df.join(broadcast(_table(df, bucket_counts, [size_col, salt_col])), size_col)
    df = df.withColumn(salt_col, pmod(xxhash64(row_col), salt_col))
    running_total = F.sum("count").over(Window.partitionBy(size_col).orderBy(salt_col))
    base_ranks_df = (
        df.groupBy(size_col, salt_col)
        .count()
        .select(size_col, salt_col, (running_total - col("count")).alias(base_col))
    )
    local_rank = (
        row_number().over(Window.partitionBy(size_col, salt_col).orderBy(row_col)) - 1
    )
    ranked_df = df.withColumn(rank_col, local_rank).join(
        broadcast(base_ranks_df), [size_col, salt_col]
    )

    placements_df = _table(df, placements, list(Placement._fields)).select(
        struct("*").alias(plan_col)
    )
    placement = col(plan_col)
    position = col(base_col) + col(rank_col) - placement["first"]
    join_condition = (
        (col(size_col) == placement["length"])
        & (position >= 0)
        & (position < placement["count"])
    )
    new_cols = {
        "sequence_id": placement["sequence"]
        + call_function("div", position, placement["each"]),
        "offset": placement["offset"]
        + position % placement["each"] * placement["length"],
    }
    packed_df = ranked_df.join(
        broadcast(placements_df), join_condition, "left"
    ).withColumns(new_cols)
    return packed_df.drop(row_col, size_col, salt_col, base_col, rank_col, plan_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences_df.select("sequence_id", ids.alias("ids"), *metadata_cols)


def _table(
    df: DataFrame, rows: list[tuple[int, ...]], column_names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return df.sparkSession.createDataFrame(pa.table(list(columns), column_names))

"""Corpus storage in compressed document blocks, with corpus-wide counting of hashed keys.

Duplicate detection generates a key for every few bytes of text, and almost all keys are unique. Emitting one row per
key would shuffle many times the size of the corpus. Instead, each block sends its distinct keys in batched messages, at
about four bytes per key, and receives counts only for shared keys. Text positions are never shuffled, because each
block recomputes its keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from emberline.llm.arrays import pack, run_start_mask, hash_to_bucket, unpack_arrays
from emberline.llm.frames import release_memory, checkpoint_to_storage
from emberline.llm.parcels import (
    MESSAGE_DDL,
    ShuffleRouter,
    build_records,
    apply_per_destination,
    deserialize_records,
)
from emberline.llm.texts import TextBatch, slice_by_bytes
from emberline.session import (
    configure_text_processing,
    get_shared_root,
    get_shuffle_partitions,
)
from emberline.storage import ScratchFolder

ROW_BITS = 16
BLOCK_BITS = 37
_MAX_BLOCKS_PER_TASK = 1 << 14
# Counts are quantized on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 8
_KEY_DTYPE = np.dtype(
    [("to", "i8"), ("block", "i8"), ("place", "u4"), ("tag", "u4"), ("count", "u1")]
)
_COUNT_DTYPE = np.dtype([("to", "i8"), ("place", "u4"), ("level", "u1")])


@dataclass(frozen=True)
class Block:
    """A batch of complete documents. Null ids are stored as the maximum int64 value."""

    number: int
    ids: np.ndarray
    id_is_null: np.ndarray
    texts: TextBatch

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, row: int) -> Block:
        ids, offsets, id_is_null, data = unpack_arrays(
            batch["payload"][row].as_py(), np.int64, np.int64, bool, np.uint8
        )
        return cls(
            batch["block"][row].as_py(), ids, id_is_null, TextBatch(data, offsets)
        )

    @property
    def own_station(self) -> int:
        """The block's loopback address. Messages sent here are delivered unchanged alongside the bucket responses."""
        return -1 - self.number

    def id_column(self) -> pa.Array:
        return pa.array(self.ids, mask=self.id_is_null)


KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


class BlockedCorpus:
    """``doc_id`` and ``text`` split into blocks in read order, so that skewed ids or texts cannot inflate a block."""

    def __init__(self, docs: DataFrame, block_bytes: int) -> None:
        configure_text_processing(docs.sparkSession)
        text_df = docs.select(
            col("doc_id").cast("long"), col("text").cast("string").cast("binary")
        )
        blocks = text_df.mapInArrow(
            partial(_split_into_blocks, block_bytes),
            "block long, n_bytes long, payload binary",
        )
        self._folder = ScratchFolder(get_shared_root(docs.sparkSession), "blocks")
        self._blocks = checkpoint_to_storage(blocks, self._folder.path)
        self.n_bytes = self._blocks.agg(F.sum("n_bytes")).first()[0] or 0
        # Size buckets so that each receives about as much data as one full block emits.
        self.buckets = max(
            math.ceil(self.n_bytes / block_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        self.route = ShuffleRouter.among(self.buckets)

    def count_keys(self, keys_of: KeyExtractor) -> DataFrame:
        """Count keys across the corpus and return the messages for ``decode_key_counts``.

        ``keys_of`` returns a block's key hashes and the row index of each.
        """
        key_messages = self._blocks.mapInArrow(
            partial(_emit_keys, keys_of, self.route, self.buckets), MESSAGE_DDL
        )
        return self.ask_buckets(
            key_messages, _KEY_DTYPE, _count_shared_keys, _COUNT_DTYPE
        )

    def ask_buckets(
        self,
        requests: DataFrame,
        in_dtype: np.dtype,
        handler: Callable[[np.ndarray], np.ndarray],
        out_dtype: np.dtype,
    ) -> DataFrame:
        """Apply ``handler`` to each bucket's request records and route the responses back to their blocks."""
        router = self.route
        shuffled = router.carry(requests, in_dtype)
        return router.carry(
            apply_per_destination(
                shuffled,
                in_dtype,
                lambda records, bucket: router.send(handler(records), bucket),
            ),
            out_dtype,
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to its ``number`` or ``own_station`` and apply ``func``."""

        def process_block(block_table: pa.Table, block_messages: pa.Table) -> pa.Table:
            result = func(Block.read(block_table, 0), block_messages)
            release_memory()
            return result

        keyed_messages = messages.withColumn(
            "block", greatest("station", -1 - col("station"))
        )
        blocks = self._blocks.select("block", "payload")
        return (
            blocks.groupBy("block")
            .cogroup(keyed_messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def annotate(
        self, messages: DataFrame, func: Callable[[Block, pa.Table], tuple[bytes, int]]
    ) -> int:
        """Store each block with the annotation ``func`` computes from its messages, so ``scan`` needs no shuffle.

        ``func`` also returns a weight, and this method returns the sum of those weights. The blocks are rewritten to a
        new directory, so any DataFrames derived from them must be materialized first.
        """

        def annotate_block(block: Block, block_messages: pa.Table) -> pa.Table:
            annotation, weight = func(block, block_messages)
            payload = pack(
                block.ids, block.texts.offsets, block.id_is_null, block.texts.data
            )
            return pa.table(
                {
                    "block": [block.number],
                    "payload": [payload],
                    "remark": [annotation],
                    "weight": [weight],
                }
            )

        messages_dir, blocks_dir = (
            ScratchFolder(get_shared_root(messages.sparkSession), label)
            for label in ("parcels", "blocks")
        )
        # Checkpoint the messages to release their shuffle files before the blocks are copied.
        checkpointed = checkpoint_to_storage(messages, messages_dir.path)
        schema = "block long, payload binary, remark binary, weight long"
        blocks = checkpoint_to_storage(
            self.deliver(checkpointed, annotate_block, schema), blocks_dir.path
        )
        messages_dir.remove()
        self.discard()
        self._folder, self._blocks = blocks_dir, blocks
        return blocks.agg(F.sum("weight")).first()[0] or 0

    def scan(self, func: Callable[[Block, bytes], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and the annotation stored by ``annotate``."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from func(
                        Block.read(batch, row), batch["remark"][row].as_py()
                    ).to_batches()
            release_memory()

        return self._blocks.mapInArrow(scan_partition, schema)

    def discard(self) -> None:
        """Delete the stored blocks. Call this only after all derived DataFrames have been materialized."""
        self._folder.remove()


def decode_key_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return the approximate corpus-wide count of each of a block's keys.

    A key has the same count in every block, and the count exceeds 1 whenever at least two documents contain the key.
    """
    responses = deserialize_records(messages, _COUNT_DTYPE)
    levels = np.zeros(len(keys), np.uint8)
    levels[responses["place"]] = responses["level"]
    return np.exp2(np.arange(256) / _STEPS_PER_DOUBLING)[
        levels[np.unique(keys, return_inverse=True)[1]]
    ]


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows by byte size. A minimum size per row ensures that a block's row indices fit in ``ROW_BITS``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        row_sizes = np.maximum(
            TextBatch.of(batch.column(1)).lengths, (block_bytes >> ROW_BITS) + 1
        )
        for row_slice in slice_by_bytes(row_sizes, block_bytes // 8):
            if pending and pending_bytes + row_sizes[row_slice].sum() > block_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[row_slice])
            pending_bytes += row_sizes[row_slice].sum()
    if pending:
        yield pa.Table.from_batches(pending)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() * _MAX_BLOCKS_PER_TASK
    for index, table in enumerate(_rebatch_by_size(batches, block_bytes)):
        if index == _MAX_BLOCKS_PER_TASK:
            raise ValueError(
                f"One input partition fills over {_MAX_BLOCKS_PER_TASK} blocks; repartition the documents"
            )
        ids = table.column(0)
        texts = TextBatch.of(table.column(1))
        filled_ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        payload = pack(filled_ids, texts.offsets, ids.is_null().to_numpy(), texts.data)
        yield pa.record_batch(
            {
                "block": [first_block_id + index],
                "n_bytes": [len(texts.data)],
                "payload": [payload],
            }
        )
    release_memory()


def _emit_keys(
    keys_of: KeyExtractor,
    route: ShuffleRouter,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each block's distinct keys to their hash buckets.

    A key's high bits select the bucket and its low bits identify it there. A collision on both can only overcount.
    """
    for block in (
        Block.read(batch, row) for batch in batches for row in range(len(batch))
    ):
        keys, row_indices = keys_of(block.texts)
        order = np.argsort(keys)
        keys = keys[order]
        row_indices = row_indices[order]
        run_starts = np.flatnonzero(run_start_mask(keys))
        in_single_doc = np.minimum.reduceat(
            row_indices, run_starts
        ) == np.maximum.reduceat(row_indices, run_starts)
        counts = np.where(
            in_single_doc, 1, np.minimum(np.diff(run_starts, append=len(keys)), 255)
        )
        distinct_keys = keys[run_starts]
        fields = {
            "block": block.number,
            "place": np.arange(len(distinct_keys)),
            "tag": distinct_keys,
            "count": counts,
        }
        yield from route.send(
            build_records(_KEY_DTYPE, hash_to_bucket(distinct_keys, buckets), **fields),
            block.number,
        ).to_batches()
    release_memory()


def _count_shared_keys(keys: np.ndarray) -> np.ndarray:
    group_ids = np.unique(keys["tag"], return_inverse=True)[1]
    totals = np.bincount(group_ids, keys["count"])[group_ids]
    shared_indices = np.flatnonzero(totals > 1)
    levels = np.minimum(
        np.ceil(_STEPS_PER_DOUBLING * np.log2(totals[shared_indices])), 255
    )
    return build_records(
        _COUNT_DTYPE,
        keys["block"][shared_indices],
        place=keys["place"][shared_indices],
        level=levels,
    )

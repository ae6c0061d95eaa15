"""Shuffle large numbers of small records by batching them into a few compressed rows.

A task serialises its records for each destination (the ``station`` column) into one *message*. With a million senders
and destinations, each message would hold a single record, so a task addresses at most ``FAN_OUT`` destinations. Beyond
that, records are routed through several shuffles and regrouped at each hop, which keeps the message size independent
of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.llm.arrays import iter_group_indices, mix64, pack, unpack_arrays

FAN_OUT = 512
MESSAGE_SCHEMA = pa.schema({"station": pa.int64(), "payload": pa.binary()})
MESSAGE_DDL = "station long, payload binary"


def serialize_records(records: np.ndarray, destinations: np.ndarray) -> pa.Table:
    """Serialise a structured array into one message per destination, given each record's destination."""
    groups = {
        destination: records.take(indices)
        for destination, indices in iter_group_indices(destinations)
    }
    payloads = [
        pack(*(group[name] for name in records.dtype.names))
        for group in groups.values()
    ]
    return pa.table([list(groups), payloads], schema=MESSAGE_SCHEMA)


def deserialize_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    batches = [
        unpack_arrays(payload.as_py(), *(dtype[name] for name in dtype.names))
        for payload in messages["payload"]
    ]
    records = np.empty(sum(len(batch[0]) for batch in batches), dtype)
    for name, field_arrays in zip(dtype.names, zip(*batches)):
        np.concatenate(field_arrays, out=records[name])
    return records


def build_records(
    dtype: np.dtype, to: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    records = np.empty(len(to), dtype)
    for name, values in {"to": to, **fields}.items():
        records[name] = values
    return records


def apply_per_destination(
    messages: DataFrame, dtype: np.dtype, func: Callable[[np.ndarray, int], pa.Table]
) -> DataFrame:
    """Call ``func`` with each destination's records and id. Messages with a negative id pass through unchanged."""

    def process_group(group: pa.Table) -> pa.Table:
        destination = group["station"][0].as_py()
        return (
            group
            if destination < 0
            else func(deserialize_records(group, dtype), destination)
        )

    return messages.groupBy("station").applyInArrow(process_group, MESSAGE_DDL)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to the destination in their ``to`` field. Each hop resolves one more digit of its hash."""

    base: int
    hops: int

    @classmethod
    def among(cls, num_destinations: int) -> ShuffleRouter:
        hops = max(math.ceil(math.log(num_destinations, FAN_OUT)), 1)
        return cls(math.ceil(num_destinations ** (1 / hops)), hops)

    def send(self, records: np.ndarray, sender: int) -> pa.Table:
        """Serialise ``records`` into messages for the first hop."""
        return self._forward(1, records, self._digits(np.array([sender]))[0])

    def carry(self, messages: DataFrame, dtype: np.dtype) -> DataFrame:
        """Run the remaining hops and return messages addressed to their final destinations."""
        for hop in range(2, self.hops + 1):
            messages = apply_per_destination(
                messages, dtype, partial(self._forward, hop)
            )
        return messages

    def _digits(self, destinations: np.ndarray) -> np.ndarray:
        return (mix64(destinations) % self.base**self.hops).astype(np.int64)

    def _forward(self, hop: int, records: np.ndarray, source: int) -> pa.Table:
        if hop == self.hops:
            return serialize_records(records, records["to"])
        modulus = self.base**hop
        return serialize_records(
            records, source // modulus * modulus + self._digits(records["to"]) % modulus
        )

"""Run user-defined table functions (UDTFs) and grouped map functions on DataFrames.

A *handler* is a class that implements Spark's Python UDTF interface: ``eval`` yields tuples for each input row, and
the optional ``terminate`` yields final tuples after a group's last row.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from emberline.session import ship_library

GroupFunction = Callable[[pa.Table], pa.Table]
StreamedGroupFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ROWS_PER_BATCH = 1000
_MAX_OPEN_HANDLERS = 10_000


def register_table_function(
    spark: SparkSession, name: str, handler: type, return_schema: str
) -> None:
    """Register a handler as a SQL UDTF: ``SELECT * FROM name('a literal')`` or ``FROM t, LATERAL name(t.column)``."""
    ship_library(spark)
    spark.udtf.register(name, udtf(handler, returnType=return_schema))


def apply_table_function(
    df: DataFrame,
    handler: type,
    input_cols: Sequence[str],
    return_schema: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    keep: Sequence[str] = (),
    merge: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run a handler over ``df``, returning the ``partition_by``, ``keep``, ``return_schema`` and ``closing`` columns.

    ``closing`` flags the rows emitted by ``terminate``, whose ``keep`` columns are null.

    By default, one handler instance processes an entire group, sorted by ``order_by``, and is terminated once. Rows
    are streamed, but each group runs in a single task. If ``eval`` does not depend on earlier rows, avoid that
    bottleneck by passing ``merge``, which maps each additive ``terminate`` column to an aggregate. Each task then
    processes its own part of a group, in one pass for the ``eval`` rows and another for the ``terminate`` rows, and
    only the latter are shuffled and merged.
    """
    ship_library(df.sparkSession)
    if merge and order_by:
        raise ValueError("The shares of an ordered group cannot be merged")
    if not (merge or partition_by) and (order_by or hasattr(handler, "terminate")):
        raise ValueError(
            "One handler cannot take a whole table; name the groups, or how closing rows merge"
        )
    passthrough_cols = [*partition_by, *keep]
    result_schema = StructType.fromDDL(return_schema)
    schema = StructType(
        [
            *df.select(*passthrough_cols).schema,
            *result_schema,
            StructField("closing", BooleanType()),
        ]
    ).toNullable()
    runner = _HandlerRunner(
        handler, input_cols, partition_by, keep, to_arrow_schema(schema)
    )
    if partition_by and not merge:
        df = df.repartition(*partition_by).sortWithinPartitions(
            *partition_by, *order_by
        )
    input_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    if not merge:
        return input_df.mapInArrow(runner.over, schema)

    eval_df = input_df.mapInArrow(
        replace(runner, max_open=_MAX_OPEN_HANDLERS, gives_closing=False).over, schema
    )
    partials_df = input_df.mapInArrow(
        replace(runner, max_open=_MAX_OPEN_HANDLERS, gives_rows=False).over, schema
    )
    merged_df = partials_df.groupBy(*partials_df.drop(*merge).columns).agg(
        *[agg.alias(name) for name, agg in merge.items()]
    )
    return eval_df.unionByName(merged_df)


@dataclass(frozen=True)
class _HandlerRunner:
    """Runs per-group handlers over one partition, terminating all open handlers when a new group would exceed ``max_open``."""

    handler: type
    arguments: Sequence[str]
    keys: Sequence[str]
    keep: Sequence[str]
    schema: pa.Schema
    max_open: int = 1
    gives_rows: bool = True
    gives_closing: bool = True

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handlers = {}
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from self._feed(batch.slice(start, _ROWS_PER_BATCH), handlers)
        yield self._to_batch(self._close(handlers))

    def _feed(
        self, batch: pa.RecordBatch, handlers: dict[tuple, Any]
    ) -> Iterator[pa.RecordBatch]:
        # Generators are lazy, so unneeded eval output must still be consumed; a zero-length deque discards it.
        outputs = [] if self.gives_rows else deque(maxlen=0)
        offsets = [0]
        terminate_rows = []
        for row in zip(
            *(batch[name].to_pylist() for name in (*self.keys, *self.arguments))
        ):
            key = row[: len(self.keys)]
            args = row[len(self.keys) :]
            if key not in handlers:
                if len(handlers) >= self.max_open:
                    terminate_rows += self._close(handlers)
                handlers[key] = self.handler()
            outputs += handlers[key].eval(*args) or ()
            offsets.append(len(outputs))

        if outputs:
            source_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            passthrough_arrays = [
                batch[name].take(source_indices) for name in (*self.keys, *self.keep)
            ]
            result_arrays = pa.array(
                outputs, pa.struct(list(self.schema)[len(passthrough_arrays) : -1])
            ).flatten()
            yield pa.record_batch(
                [*passthrough_arrays, *result_arrays, pa.repeat(False, len(outputs))],
                schema=self.schema,
            )
        if terminate_rows:
            yield self._to_batch(terminate_rows)

    def _close(self, handlers: dict[tuple, Any]) -> list[tuple]:
        rows = []
        while handlers:
            key, handler = handlers.popitem()
            outputs = getattr(handler, "terminate", tuple)() or ()
            rows += [
                (*key, *[None] * len(self.keep), *output, True) for output in outputs
            ]
        return rows if self.gives_closing else []

    def _to_batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(self.schema)))


def wrap_pandas_function(func: Callable[[pd.DataFrame], pd.DataFrame]) -> GroupFunction:
    """Adapt a pandas group function to Arrow tables. Arrow-backed dtypes preserve nulls and 64-bit integer IDs."""

    def wrapper(group: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(
            func(group.to_pandas(types_mapper=pd.ArrowDtype)), preserve_index=False
        )

    return wrapper


def apply_to_groups(
    df: DataFrame,
    by: Sequence[str],
    func: GroupFunction | StreamedGroupFunction,
    return_schema: str,
) -> DataFrame:
    """Apply ``func`` to every group regardless of size, including groups with null keys.

    A function that takes a ``pa.Table`` needs the entire group in memory. One annotated to take and return an
    ``Iterator[pa.RecordBatch]`` receives it in batches. Either way, each group runs in a single task, so
    ``quantiles.with_group_median`` is faster for computing medians of very large groups.
    """
    ship_library(df.sparkSession)
    return df.groupBy(*by).applyInArrow(func, return_schema)

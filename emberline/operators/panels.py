"""Pairwise correlations between the daily time series within each group of a panel.

A self-join on date would shuffle one row per pair and day. Instead, each series is packed into a single row, whose
size is bounded by the number of calendar days, and each group's series are hashed into blocks. A task loads a pair of
blocks (a tile) as a matrix and compares them, so large groups are spread across many tasks and only result rows are
emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from emberline.functions.columns import all_not_null
from emberline.operators import window_math
from emberline.operators.joins import join_materialized, lookup_join
from emberline.session import materialize, ship_library, get_shuffle_partitions

# Takes two matrices (one row per pair, one column per day, NaN for missing values) and the array of days.
# Returns the pair index of each result row, and the result columns.
PairFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, window_math.Arrays]
]

_CELLS_PER_CALL = 2**19
_PAIRS_PER_CALL = 128


@dataclass(frozen=True)
class Panel:
    """Column names of a long-format table with at most one ``value`` per ``group``, ``member`` and ``day``."""

    group: str
    member: str
    day: str
    value: str

    def series(self, df: DataFrame) -> DataFrame:
        """Materialize one row per group and member, with its ``_days`` and ``_values`` arrays."""
        points = collect_list(
            struct(
                col(self.day).alias("day"),
                col(self.value).cast("double").alias("value"),
            )
        )
        return materialize(
            df.where(all_not_null(self.group, self.member, self.day, self.value))
            .groupBy(self.group, self.member)
            .agg(points["day"].alias("_days"), points["value"].alias("_values"))
        )

    def pack(self, df: DataFrame, block_size: int) -> DataFrame:
        """Return the ``series`` with each row's block id (``_block``) and its group's block count (``_blocks``)."""
        series = self.series(df)
        block_counts = series.groupBy(self.group).agg(
            ceil(count("*") / block_size).alias("_blocks")
        )
        joined = lookup_join(series, block_counts, [self.group])
        return joined.withColumn("_block", pmod(xxhash64(self.member), "_blocks"))


def to_matrix(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack series into their sorted days and a value matrix with one row per series and NaN for missing values."""
    day_lists = packed["_days"].combine_chunks()
    days, column_idx = np.unique(
        day_lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )
    matrix = np.full((len(packed), len(days)), np.nan)
    matrix[pc.list_parent_indices(day_lists).to_numpy(), column_idx] = pc.list_flatten(
        packed["_values"]
    ).to_numpy()
    return days, matrix


def apply_to_all_pairs(
    df: DataFrame,
    panel: Panel,
    func: PairFunction,
    result_ddl: str,
    *,
    with_self: bool,
    block_size: int = 64,
) -> DataFrame:
    """Apply a symmetric ``func`` to every pair of series in each group, identified by ``member`` and ``comp``.

    Each pair is computed once and emitted in both orders.
    """
    ship_library(df.sparkSession)
    members = panel.pack(df, block_size).withColumn(
        "_other", explode(sequence(lit(0), col("_blocks") - 1))
    )
    tiles = members.withColumns(
        {"_low": least("_block", "_other"), "_high": greatest("_block", "_other")}
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        days, matrix = to_matrix(tile)
        left_idx, right_idx = np.triu_indices(len(tile), 0 if with_self else 1)
        in_this_tile = (
            tile["_block"].to_numpy()[left_idx] == tile["_other"].to_numpy()[right_idx]
        )
        left_idx = left_idx[in_this_tile]
        right_idx = right_idx[in_this_tile]
        chunk_size = max(1, _CELLS_PER_CALL // len(days))
        for start in range(0, len(left_idx), chunk_size):
            left_chunk = left_idx[start : start + chunk_size]
            right_chunk = right_idx[start : start + chunk_size]
            pair_idx, results = func(matrix[left_chunk], matrix[right_chunk], days)
            keys = tile.select([panel.group, panel.member]).take(left_chunk[pair_idx])
            output = keys.append_column(
                "comp", tile[panel.member].take(right_chunk[pair_idx])
            )
            for name, values in results.items():
                output = output.append_column(name, pa.array(values, from_pandas=True))
            yield from output.to_batches()

    result_schema = StructType.fromDDL(result_ddl)
    member_field = df.schema[panel.member]
    schema = StructType(
        [
            df.schema[panel.group],
            member_field,
            StructField("comp", member_field.dataType),
            *result_schema,
        ]
    )
    tile_keys = [panel.group, "_low", "_high"]
    # An explicit partition count stops Spark from coalescing tiles because their input is small.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_keys
    )
    pair_results = repartitioned.groupBy(*tile_keys).applyInArrow(process_tile, schema)

    pair_columns = [panel.member, "comp"]
    orderings = array(
        *[
            struct(col(a).alias(panel.member), col(b).alias("comp"))
            for a, b in (pair_columns, pair_columns[::-1])
        ]
    )
    mirrored = pair_results.select(
        panel.group,
        posexplode(orderings).alias("_order", "_pair"),
        *result_schema.names,
    )
    deduplicated = mirrored.where(
        (col("_order") == 0) | (col("_pair")[panel.member] != col("_pair.comp"))
    )
    return deduplicated.select(panel.group, "_pair.*", *result_schema.names)


def apply_to_pairs(
    df: DataFrame, panel: Panel, func: PairFunction, result_ddl: str, pairs: DataFrame
) -> DataFrame:
    """Like ``apply_to_all_pairs``, but only for the (group, member, ``comp``) rows listed in ``pairs``."""
    ship_library(df.sparkSession)
    key_columns = [panel.group, panel.member, "comp"]
    series = panel.series(df)
    comp_series = series.toDF(panel.group, "comp", "_other_days", "_other_values")
    joined = join_materialized(
        pairs.select(*key_columns).distinct(), [series], key_columns[:2], "inner"
    )
    joined = join_materialized(joined, [comp_series], [panel.group, "comp"], "inner")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_CALL):
                chunk = batch.slice(start, _PAIRS_PER_CALL)
                stacked = {
                    name: pa.chunked_array([chunk[name], chunk[f"_other{name}"]])
                    for name in ("_days", "_values")
                }
                days, matrix = to_matrix(pa.table(stacked))
                pair_idx, results = func(*np.split(matrix, 2), days)
                result_arrays = [
                    pa.array(values, from_pandas=True) for values in results.values()
                ]
                yield pa.record_batch(
                    [*chunk.select(key_columns).take(pair_idx).columns, *result_arrays],
                    [*key_columns, *results],
                )

    return joined.mapInArrow(
        process_batches,
        StructType(
            [*joined.select(*key_columns).schema, *StructType.fromDDL(result_ddl)]
        ),
    )


def member_correlations(
    df: DataFrame, panel: Panel, block_size: int = 64, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute ``day_count`` and ``correlation`` over the overlapping days of each member pair, including self-pairs.

    Pairs with no overlap are omitted. The output is quadratic in group size; pass ``pairs`` to compare only those.
    """

    def correlate(
        x: np.ndarray, y: np.ndarray, days: np.ndarray
    ) -> tuple[np.ndarray, window_math.Arrays]:
        overlap = ~(np.isnan(x) | np.isnan(y))
        counts = overlap.sum(axis=1, keepdims=True)
        first_day = overlap.argmax(axis=1, keepdims=True)

        def demean(values: np.ndarray) -> np.ndarray:
            shifted = np.where(
                overlap, values - np.take_along_axis(values, first_day, axis=1), 0
            )
            return (
                shifted - shifted.sum(axis=1, keepdims=True) / np.maximum(counts, 1)
            ) * overlap

        pair_idx = np.flatnonzero(counts)
        return pair_idx, {
            "day_count": counts[pair_idx, 0],
            "correlation": window_math.cosine_similarity(demean(x), demean(y))[
                pair_idx
            ],
        }

    result_ddl = "day_count bigint, correlation double"
    if pairs is not None:
        return apply_to_pairs(df, panel, correlate, result_ddl, pairs)
    return apply_to_all_pairs(
        df, panel, correlate, result_ddl, with_self=True, block_size=block_size
    )


def rolling_member_correlations(
    df: DataFrame,
    panel: Panel,
    window_size: int,
    block_size: int = 64,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rolling_corr``, where defined, over the last ``window_size`` overlapping days of ``pairs`` or all pairs."""

    def correlate(
        x: np.ndarray, y: np.ndarray, days: np.ndarray
    ) -> tuple[np.ndarray, window_math.Arrays]:
        overlap = ~(np.isnan(x) | np.isnan(y))
        pair_idx, day_idx = np.nonzero(overlap)
        # Overlapping days are concatenated across pairs, so a window is only full once its own pair has enough days.
        window_ends = np.flatnonzero(overlap.cumsum(axis=1)[overlap] >= window_size)
        values = np.empty(0)
        if len(window_ends):
            corr_func = window_math.correlation("x", "y")
            values = window_math.apply_over_windows(
                {"x": x[overlap], "y": y[overlap]}, window_ends, window_size, corr_func
            )["rolling_corr"]
        is_defined = ~np.isnan(values)
        return pair_idx[window_ends[is_defined]], {
            panel.day: days[day_idx[window_ends[is_defined]]],
            "rolling_corr": values[is_defined],
        }

    result_ddl = f"{panel.day} date, rolling_corr double"
    if pairs is not None:
        return apply_to_pairs(df, panel, correlate, result_ddl, pairs)
    return apply_to_all_pairs(
        df, panel, correlate, result_ddl, with_self=False, block_size=block_size
    )

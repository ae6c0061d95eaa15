"""Skew-aware and range joins that Spark would otherwise run as nested loop joins or in a single straggler task.

Each is implemented as an equi-join, and a side is broadcast only when its measured size is small enough.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import chain
from urllib.parse import unquote

from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from emberline import storage
from emberline.functions.columns import all_not_null, as_column
from emberline.session import materialize, get_shuffle_partitions, unique_name

# Broadcast a lookup if its decoded size is within this multiple of Spark's file-size-based broadcast threshold.
_DECODED_SIZE_FACTOR = 4
_VALUE_BYTES = 8
# Salt keys that make up at least this fraction of the sample. Adaptive query execution (AQE) handles milder skew.
_HOT_KEY_THRESHOLD = 0.01
_KEY_SAMPLE_FRACTION = 0.05
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Materialize a lazily evaluated lookup, such as an aggregate, and join it with ``join_materialized``."""
    return join_materialized(df, [materialize(lookup)], on, how, condition)


def join_materialized(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large, possibly skewed DataFrame to Parquet-backed lookups with few rows per key.

    If all lookups are small, they are broadcast and ``df`` is not shuffled. Otherwise hot keys are salted across all
    partitions, and only the lookup rows for those keys are replicated. A stream cannot be sampled in advance, so its
    hot keys are detected from ``history``, a table of earlier rows. Without it, no keys are treated as hot.
    """
    joined_df = df
    join_keys = list(on)
    salt_col = unique_name("salt")
    if all(map(is_small, lookups)):
        lookups = [broadcast(lookup) for lookup in lookups]
    else:
        joined_df, lookups = _salt_hot_keys(
            df, lookups, on, salt_col, history if df.isStreaming else df
        )
        join_keys.append(salt_col)
    key_aliases = {key: unique_name("matched") for key in join_keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        conditions.append(condition)
    for lookup in lookups:
        joined_df = joined_df.join(
            lookup.withColumnsRenamed(key_aliases), conditions, how
        ).drop(*key_aliases.values())
    return joined_df.drop(salt_col)


def is_small(table: DataFrame) -> bool:
    """Return whether a Parquet table is small enough to broadcast.

    Spark's own estimate uses file size, which is misleading for encoded data. Footer metadata is enough in most cases.
    When dictionary encoding hides the string lengths, the values are scanned and measured.
    """
    threshold = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    limit_bytes = _DECODED_SIZE_FACTOR * int(number) * 1024 ** " kmgtp".index(unit)
    files = table.inputFiles()
    min_bytes = 0
    max_bytes = 0
    for chunk in chain.from_iterable(map(_read_column_chunk_metadata, files)):
        # Upper bound: with dictionary encoding, every value could be as large as the whole column chunk.
        max_expansion = chunk.num_values if chunk.physical_type == "BYTE_ARRAY" else 1
        min_bytes += _VALUE_BYTES * chunk.num_values + chunk.total_uncompressed_size
        max_bytes += (
            _VALUE_BYTES * chunk.num_values
            + chunk.total_uncompressed_size * max_expansion
        )
        if min_bytes > limit_bytes:
            return False
    if max_bytes > limit_bytes:
        row_bytes = sum(
            (
                _estimate_value_bytes(as_column(field.name), field.dataType)
                for field in table.schema
            ),
            lit(0),
        )
        max_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return bool(files) and max_bytes <= limit_bytes


def _read_column_chunk_metadata(parquet_url: str) -> list[parquet.ColumnChunkMetaData]:
    footer = storage.read_parquet_footer(unquote(parquet_url))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    return [
        row_group.column(index)
        for row_group in row_groups
        for index in range(row_group.num_columns)
    ]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    payload_bytes = lit(0).cast("bigint")
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        value, data_type = map_entries(value), ArrayType(entry_type)
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_bytes,
        )
    elif isinstance(data_type, (StringType, BinaryType, VariantType)):
        payload_bytes = octet_length(value.cast("string")).cast("bigint")
    return coalesce(payload_bytes, lit(0)) + _VALUE_BYTES


def _salt_hot_keys(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    salt_col: str,
    reference_df: DataFrame | None,
) -> tuple[DataFrame, list[DataFrame]]:
    """Add ``salt_col`` to both sides of the join, detecting hot keys from a sample of ``reference_df``.

    The salt is derived from each row's values and partition ID, so it is deterministic across task retries.
    """
    key_hash = xxhash64(*[col(name).try_cast(df.schema[name].dataType) for name in on])
    is_hot = lit(False)
    if reference_df is not None:
        sample_df = reference_df.select(key_hash.alias("key")).sample(
            _KEY_SAMPLE_FRACTION, seed=0
        )
        is_hot = key_hash.isin(
            sample_df.freqItems(["key"], _HOT_KEY_THRESHOLD).first()[0]
        )
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hash_cols = [
        as_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    row_salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    replicated_lookups = [
        lookup.withColumn(salt_col, all_salts).hint("merge") for lookup in lookups
    ]
    return df.withColumn(salt_col, row_salt), replicated_lookups


def suffix_duplicate_columns(
    left: DataFrame, right: DataFrame, suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``suffixes`` to column names present in both DataFrames, except those starting with an underscore."""
    common_cols = [
        name
        for name in left.columns
        if name in right.columns and not name.startswith("_")
    ]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in common_cols}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in common_cols}),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 512
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Such keys have a small input but a huge output, so AQE does not detect the skew. Their rows are salted into blocks
    of about ``tile_rows`` on each side, and each pair of blocks (a tile) gets its own join key.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    keys_df = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    # Cap the block count at the partition count, since more blocks would only add replication.
    block_counts = keys_df.groupBy(*on).agg(
        least(ceil(count_if("_is_left") / tile_rows), lit(num_partitions)).alias(
            "_left_blocks"
        ),
        least(ceil(count_if(~col("_is_left")) / tile_rows), lit(num_partitions)).alias(
            "_right_blocks"
        ),
    )
    hot_keys_df = materialize(
        block_counts.filter(col("_left_blocks") * col("_right_blocks") > 1)
    )
    tile_keys = [*on, "_left_block", "_right_block"]

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            coalesce(f"_{side}_blocks", lit(1)) for side in (this_side, other_side)
        )
        salted_df = join_materialized(df, [hot_keys_df], on).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_blocks).alias(f"_{this_side}_block"),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(
                f"_{other_side}_block"
            ),
        )
        # An explicit partition count stops AQE from coalescing tiles because of their small input size.
        return salted_df.repartition(num_partitions, *tile_keys)

    joined_df = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), tile_keys
    )
    return joined_df.drop("_left_block", "_right_block")


def radius_join(
    left: DataFrame,
    right: DataFrame,
    left_coords: tuple[str, str],
    right_coords: tuple[str, str],
    radius: float,
) -> DataFrame:
    """Return all pairs with Euclidean ``distance`` strictly below ``radius``. The sides must not share column names.

    Points are bucketed into grid cells as wide as the radius. Each left point is replicated to its 3x3 neighbourhood
    of cells, so pass the smaller side as ``left``. Rows with a null coordinate never match.
    """
    if radius <= 0:
        raise ValueError("The radius must be above 0")
    coord_fields = [left.schema[name] for name in left_coords] + [
        right.schema[name] for name in right_coords
    ]
    is_integral = all(
        isinstance(field.dataType, IntegralType) for field in coord_fields
    )

    def to_cell(name: str) -> Column:
        if is_integral:
            cell_size = math.ceil(radius)
            return call_function(
                "div", col(name) - pmod(name, cell_size), lit(cell_size)
            )
        return floor(col(name) / radius)

    cell_cols = ["_cell_x", "_cell_y"]
    left_points = left.filter(all_not_null(*left_coords))
    right_points = right.filter(all_not_null(*right_coords))
    for cell_col, left_col, right_col in zip(cell_cols, left_coords, right_coords):
        left_points = left_points.withColumn(
            cell_col, explode(sequence(to_cell(left_col) - 1, to_cell(left_col) + 1))
        )
        right_points = right_points.withColumn(cell_col, to_cell(right_col))

    dx, dy = (
        (col(a) - col(b)).cast("double") for a, b in zip(left_coords, right_coords)
    )
    pairs = (
        tiled_join(left_points, right_points, cell_cols)
        .drop(*cell_cols)
        .withColumn("distance", sqrt(dx * dx + dy * dy))
    )
    return pairs.filter(col("distance") < radius)


def _with_time_bucket(events: DataFrame, time_col: str, length: int) -> DataFrame:
    return events.withColumns(
        {
            "_time": col(time_col).cast("bigint"),
            "_period": floor(col(time_col) / length),
        }
    )


def _explode_time_buckets(
    intervals: DataFrame, start_col: str, length: int
) -> DataFrame:
    """Explode each interval into the one or two time buckets of size ``length`` that it overlaps."""
    start_time = col(start_col).cast("bigint")
    buckets = sequence(
        floor(start_time / length), floor((start_time + (length - 1)) / length)
    )
    return intervals.withColumn("_start", start_time).withColumn(
        "_period", explode(buckets)
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    length: int,
    suffixes: tuple[str, str] = ("_event", "_interval"),
) -> DataFrame:
    """Join events to intervals on ``key`` where ``start_col <= time_col < start_col + length``, using integer times.

    A time bucket is added to the join key, so each event is compared only with nearby intervals. Column names present
    on both sides get the ``suffixes``.
    """
    left = _with_time_bucket(events, time_col, length).withColumn("_key", col(key))
    right = _explode_time_buckets(intervals, start_col, length).withColumn(
        "_key", col(key)
    )
    left, right = suffix_duplicate_columns(left, right, suffixes)
    in_interval = (col("_time") - col("_start")).between(0, length - 1)
    return lookup_join(left, right, ["_key", "_period"], "inner", in_interval).drop(
        "_key", "_period", "_time", "_start"
    )


def flag_events_in_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    length: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether each event falls in any interval, as in ``interval_join``.

    Intervals that start in a time bucket cover a suffix of it, and those from the previous bucket cover a prefix. Any
    number of intervals therefore reduces to two bounds per key and bucket, and the join never duplicates events.
    """
    starts_in_bucket = floor(col("_start") / length) == col("_period")
    coverage_df = (
        _explode_time_buckets(intervals, start_col, length)
        .groupBy(key, "_period")
        .agg(
            F.min(when(starts_in_bucket, col("_start"))).alias("_covered_from"),
            F.max(when(~starts_in_bucket, col("_start") + length)).alias(
                "_covered_before"
            ),
        )
    )
    joined_df = lookup_join(
        _with_time_bucket(events, time_col, length), coverage_df, [key, "_period"]
    )
    is_covered = (col("_time") >= col("_covered_from")) | (
        col("_time") < col("_covered_before")
    )
    return joined_df.select(
        *events.columns, is_covered.eqNullSafe(True).alias(output_col)
    )

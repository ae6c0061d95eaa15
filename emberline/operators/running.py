"""Window functions that stay parallel for heavily skewed groups and for unpartitioned windows.

A native window sorts each group in a single task. This module splits the sort order into roughly equal ranges at
sampled boundaries and evaluates the window within each range. The few groups that span a boundary get one partial
aggregate per range, which propagates counts, totals and adjacent values across ranges. The result is exact, and the
rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from emberline.functions.columns import as_column, expand_struct_once
from emberline.session import get_shuffle_partitions

MAX_RANGES = 2**15
_RANGES_PER_PARTITION = 8
_MIN_RANGE_ROWS = 500
_SAMPLES_PER_RANGE = 8

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into per-range and cross-range steps."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the current row's range only."""
    summary: Column
    """The partial aggregate of one group's rows in one range."""
    across: Callable[[Column, WindowSpec], Column] | None
    """Computes the value carried in from the group's other ranges, using their ordered partial aggregates.

    None if the partial aggregates are lists, which are too large for a window. Each range then receives the
    concatenated lists of the preceding ranges.
    """
    combine: Callable[[Column, Column], Column]
    """Merges the carried value (null if the group is not split across ranges) with the within-range value."""


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried + own, carried, own)


def _cumulative_measure(
    aggregate: Column,
    merge: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: aggregate.over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=aggregate,
        across=lambda summary, ranges: merge(summary).over(
            ranges.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def _wrap_in_struct(column: Column | str) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(as_column(column).alias("value"))


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return _cumulative_measure(count("*"), F.sum, _null_safe_add)


def running_sum(column: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of non-null values, which is null until the first such value."""
    return _cumulative_measure(F.sum(column), F.sum, _null_safe_add)


def running_product(column: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative product of non-null values, which stays zero after a zero."""
    return _cumulative_measure(
        product(column),
        product,
        lambda carried, own: coalesce(carried * own, carried, own),
    )


def running_list(column: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative list of values, including nulls. Output is quadratic in group size."""
    return WindowMeasure(
        within=lambda window: collect_list(_wrap_in_struct(column)).over(
            window.rowsBetween(*_RUNNING_FRAME)
        )["value"],
        summary=sort_array(
            collect_list(struct("_sort_key", as_column(column).alias("value")))
        )["value"],
        across=None,
        combine=lambda carried, own: coalesce(concat(carried, own), own),
    )


def previous(column: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value (lag 1), which is null for the first row of a group."""
    return WindowMeasure(
        within=lambda window: lag(_wrap_in_struct(column)).over(window),
        summary=max_by(_wrap_in_struct(column), "_sort_key"),
        across=lambda summary, ranges: lag(summary).over(ranges),
        combine=lambda carried, own: coalesce(own, carried)["value"],
    )


def _first_or_last_measure(
    column: Column | str,
    window_func: Callable[[Column], Column],
    agg_by_key: Callable[[Column, str], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: window_func(_wrap_in_struct(column)).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=agg_by_key(_wrap_in_struct(column), "_sort_key"),
        across=lambda summary, ranges: window_func(summary).over(
            ranges.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda carried, own: coalesce(carried, own)["value"],
    )


def first_value(column: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's first row."""
    return _first_or_last_measure(column, first, min_by)


def last_value(column: Column | str) -> WindowMeasure:
    """Return a measure for the value in the group's last row, using an unbounded frame rather than a running one."""
    return _first_or_last_measure(column, last, max_by)


def group_sum(column: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(column).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(column),
        across=lambda summary, ranges: F.sum(summary).over(
            ranges.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=coalesce,
    )


def group_size() -> WindowMeasure:
    return group_sum(lit(1))


def with_running_measures(
    df: DataFrame,
    measures: Mapping[str, WindowMeasure],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Add one column per measure. ``order_by`` sorts ascending with nulls last and should be unique within a group.

    ``df`` is evaluated more than once, so checkpoint it first if it is expensive or non-deterministic. By default,
    the number of ``ranges`` is derived from the session's shuffle partition count.
    """
    order_cols = [as_column(column) for column in order_by]
    # Structs sort nulls first, so prefix each value with an is-null flag to sort them last.
    sort_fields = [
        field for column in order_cols for field in (column.isNull(), column)
    ]
    group_key = struct(*partition_by) if partition_by else lit(0)
    sort_key = struct(
        group_key.alias("group"),
        *[field.alias(f"part_{i}") for i, field in enumerate(sort_fields)],
    )
    keyed_df = df.withColumn("_sort_key", sort_key)
    boundaries = _sample_range_boundaries(keyed_df, ranges)
    ranged_df = _assign_ranges(keyed_df, boundaries).withColumn("_group", group_key)
    range_keys = ["_range", "_group"] if partition_by else ["_range"]

    # At most one group spans each boundary, so there are fewer than twice as many partial aggregates as ranges.
    partials_df = (
        ranged_df.filter("_is_cut")
        .groupBy(*range_keys)
        .agg(*[m.summary.alias(name) for name, m in measures.items()])
    )
    # Without groups, partition by an always-false expression just to suppress Spark's unpartitioned window warning.
    range_window = Window.partitionBy(
        "_group" if partition_by else col("_range") < 0
    ).orderBy("_range")
    carry_cols = [
        m.across(col(name), range_window).alias(f"_carried_{name}")
        for name, m in measures.items()
        if m.across
    ]
    carry_dfs = [
        _collect_preceding_lists(partials_df, range_keys, name, range_window)
        for name, m in measures.items()
        if not m.across
    ]
    if carry_cols:
        carry_dfs.append(partials_df.select(*range_keys, *carry_cols))

    local_window = Window.partitionBy(*range_keys).orderBy(
        *[column.asc_nulls_last() for column in order_cols]
    )
    # An explicit partition count stops Spark from coalescing ranges whose output is far larger than their input.
    ranged_df = ranged_df.repartition(
        min(get_shuffle_partitions(df.sparkSession), len(boundaries) + 1), *range_keys
    )
    windowed_df = ranged_df.withColumns(
        {f"_own_{name}": m.within(local_window) for name, m in measures.items()}
    )
    output_cols = [
        m.combine(col(f"_carried_{name}"), col(f"_own_{name}")).alias(name)
        for name, m in measures.items()
    ]
    for carry_df in carry_dfs:
        windowed_df = windowed_df.join(carry_df, range_keys, "left")
    return windowed_df.select(*map(as_column, df.columns), *output_cols)


def _collect_preceding_lists(
    partials_df: DataFrame, range_keys: list[str], name: str, range_window: WindowSpec
) -> DataFrame:
    """Replicate each range's list to the later ranges of its group, then concatenate the lists per target range.

    Only range IDs pass through a window, so no single task builds the lists for an entire group.
    """
    last_range = F.max("_range").over(range_window.rowsBetween(*_UNBOUNDED_FRAME))
    source_ranges_df = partials_df.select(
        *range_keys, last_range.alias("_last")
    ).filter("_range < _last")
    target_range = explode(sequence(col("_range") + 1, "_last")).alias("_range")
    partial_list = struct("_range", col(name).alias("values")).alias("_part")
    replicated_df = partials_df.join(source_ranges_df, range_keys).select(
        target_range, *range_keys[1:], partial_list
    )
    grouped = replicated_df.repartition(
        get_shuffle_partitions(partials_df.sparkSession), *range_keys
    ).groupBy(*range_keys)
    return grouped.agg(
        flatten(sort_array(collect_list("_part"))["values"]).alias(f"_carried_{name}")
    )


def _assign_ranges(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_range``, non-decreasing in ``_sort_key``, and ``_is_cut``, which flags groups that may span ranges.

    The binary search over the boundaries is unrolled into one step per tree level, so it runs as generated code. The
    choice of boundaries affects only how balanced the ranges are, not correctness.
    """
    key_type = keyed_df.schema["_sort_key"].dataType.toNullable()
    sort_key = col("_sort_key")
    node = col("_node")
    is_boundary_group = col("_met_group")
    search_df = keyed_df.withColumns(
        {
            "_sort_key": sort_key.cast(key_type),
            "_node": lit(0),
            "_met_group": lit(False),
        }
    )
    stride = len(boundaries) + 1
    while stride > 1:
        level_boundaries = from_json(
            lit(f"[{','.join(boundaries[stride // 2 - 1 :: stride])}]"),
            ArrayType(key_type),
        )
        pivot = get(level_boundaries, node)
        search_df = search_df.withColumns(
            {
                "_node": 2 * node + (sort_key >= pivot).cast("int"),
                "_met_group": is_boundary_group | (sort_key["group"] == pivot["group"]),
            }
        )
        stride //= 2
    return search_df.select(
        "*",
        expand_struct_once(
            struct(node.alias("_range"), is_boundary_group.alias("_is_cut"))
        ),
    )


def _sample_range_boundaries(keyed_df: DataFrame, ranges: int | None) -> list[str]:
    """Return ``2**k - 1`` evenly spaced sort keys as JSON strings, taken from a sample of bounded size."""
    row_count = keyed_df.count()
    if ranges is None:
        ranges = min(
            _RANGES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession),
            row_count // _MIN_RANGE_ROWS,
        )
    ranges = 2 ** (min(max(ranges, 2), MAX_RANGES) - 1).bit_length()
    sample_size = ranges * _SAMPLES_PER_RANGE
    sample_df = keyed_df.select("_sort_key").sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    keys = [
        row[0]
        for row in sample_df.orderBy("_sort_key")
        .limit(2 * sample_size)
        .select(to_json("_sort_key"))
        .collect()
    ]
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []

"""Exact quantiles for groups of any size. ``F.percentile`` collects all of a group's distinct values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    percentile,
    struct,
    when,
    zeroifnull,
)

from emberline.functions.numeric import finite_or_null
from emberline.operators.joins import lookup_join
from emberline.operators.running import group_sum, running_sum, with_running_measures
from emberline.session import checkpoint_dataframe


def summarize_distribution(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    max_gathered_values: int = 20_000,
) -> DataFrame:
    """Compute ``value_count``, ``min_value``, ``mean_value``, ``max_value`` and the named quantiles per group.

    Non-finite values are ignored. The p-quantile is linearly interpolated at position ``p * (n - 1)`` of the sorted
    values. Values are first aggregated into frequency counts. If that leaves at most ``max_gathered_values`` rows,
    ``F.percentile`` is used; otherwise the values are ranked in parallel.
    """
    value, frequency = col("_value"), col("count")
    values = df.select(*by, finite_or_null(column).cast("double").alias("_value"))
    counts = checkpoint_dataframe(
        values.groupBy(*by, value).agg(count(value).alias("count"))
    )
    if counts.count() <= max_gathered_values:
        quantile_exprs = {
            name: percentile(value, probability, frequency)
            for name, probability in quantiles.items()
        }
    else:
        counts = with_running_measures(
            counts,
            {"_upto": running_sum(frequency), "_total": group_sum(frequency)},
            [value],
            by,
        )
        quantile_exprs = {
            name: _interpolate_quantile(value, probability)
            for name, probability in quantiles.items()
        }
    return counts.groupBy(*by).agg(
        zeroifnull(F.sum(frequency)).alias("value_count"),
        F.min(value).alias("min_value"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
        F.max(value).alias("max_value"),
        *[quantile.alias(name) for name, quantile in quantile_exprs.items()],
    )


def _interpolate_quantile(value: Column, probability: float) -> Column:
    position = (col("_total") - 1) * float(probability)
    lower, upper = (
        F.min(when(col("_upto") > round_func(position), value))
        for round_func in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def with_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``group_median``, the exact median of the group's finite values. Null keys form a group."""
    # Wrap the keys in a struct to make the join null-safe.
    keyed = df.withColumn("_key", struct(*by))
    sizes = keyed.groupBy("_key").agg(count("*").alias("group_size"))
    medians = summarize_distribution(
        keyed, column, {"group_median": 0.5}, by=["_key"]
    ).select("_key", "group_median")
    return lookup_join(keyed, sizes.join(medians, "_key", "left"), ["_key"]).drop(
        "_key"
    )

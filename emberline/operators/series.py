"""Long-format time series operators: returns, rolling windows, compounding and summaries. Window sizes are in rows, not days."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    lit,
    log,
    max_by,
    product,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from emberline.functions.columns import as_column
from emberline.functions.numeric import finite_or_null
from emberline.operators import running
from emberline.operators.quantiles import summarize_distribution
from emberline.operators.window_math import WindowFunction, apply_over_windows
from emberline.session import checkpoint_dataframe, ship_library


@dataclass(frozen=True)
class Series:
    """The key and ordering columns of a time series. Together they must uniquely identify a row.

    A series ordered by a single date column has at most one row per day, so it is small enough for a native window.
    Any other series may be arbitrarily long and is split into blocks of ``block_rows`` rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_rows: int = 10_000

    def is_daily(self, df: DataFrame) -> bool:
        return len(self.order) == 1 and isinstance(
            df.schema[self.order[0]].dataType, DateType
        )

    def trailing(self, df: DataFrame, lookback: int) -> tuple[DataFrame, WindowSpec]:
        """Return a DataFrame and a window spec that gives each row access to its ``lookback`` preceding rows.

        Each block starts with overlap rows copied from just before it, for which ``_own`` is false.
        """
        if self.is_daily(df):
            return df.withColumn("_own", lit(True)), Window.partitionBy(
                *self.keys
            ).orderBy(*self.order)
        numbered_df = running.with_running_measures(
            checkpoint_dataframe(df),
            {"_row": running.row_number()},
            self.order,
            self.keys,
        )
        row_block = floor(col("_row") / self.block_rows)
        last_block = floor((col("_row") + lookback) / self.block_rows)
        blocks_df = numbered_df.withColumn(
            "_block", explode(sequence(row_block, last_block))
        )
        return blocks_df.withColumn(
            "_own", col("_block") == row_block
        ), Window.partitionBy(*self.keys, "_block").orderBy("_row")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, plus any ``extra_aggs`` for that key.

    Map-side partial aggregation means hot keys add no extra cost. If ``order_by`` and the other columns are numeric
    or dates, this runs as a hash aggregate with no sort.
    """
    latest_cols = [
        max_by(as_column(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols, *extra_aggs)


def with_trailing_list(
    df: DataFrame, series: Series, column: str, window_size: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the last ``window_size`` values ending at the current row, including nulls."""
    trailing_df, window = series.trailing(df, window_size - 1)
    values = collect_list(struct(as_column(column).alias("value"))).over(
        window.rowsBetween(1 - window_size, 0)
    )
    return (
        trailing_df.withColumn(output_col, values["value"])
        .where("_own")
        .select(*df.columns, output_col)
    )


def with_returns(df: DataFrame, series: Series, price_col: str) -> DataFrame:
    """Add ``pct_change`` and ``log_return`` relative to the previous row; null on the first row and after a zero price."""
    trailing_df, window = series.trailing(df, 1)
    ratio = try_divide(price_col, lag(price_col).over(window))
    ratios_df = trailing_df.withColumn("_ratio", ratio).where("_own")
    return ratios_df.select(
        *df.columns,
        (col("_ratio") - 1).alias("pct_change"),
        log("_ratio").alias("log_return"),
    )


def with_moving_averages(
    df: DataFrame, series: Series, column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``<column>_rolling_mean_win_<size>`` for each window size; null unless the window is full and all finite.

    Spark recomputes the sum of a sliding frame for every row. Long windows are therefore built from partial sums over
    short chunks, which takes about the square root of the work and, unlike differencing cumulative sums, loses no
    precision.
    """
    trailing_df, window = series.trailing(df, max(window_sizes) - 1)
    # NaN propagates to exactly the sums that contain a null, which avoids a non-null count per window.
    value = coalesce(col(column).cast("double"), lit(math.nan))
    chunk_size = max(
        math.gcd(*window_sizes) if len(window_sizes) > 1 else 1,
        math.isqrt(max(window_sizes) // 2),
    )

    def rolling_sum(size: int) -> Column:
        return F.sum(value).over(window.rowsBetween(1 - size, 0)) if size else lit(0.0)

    def rolling_mean(size: int) -> Column:
        chunk_sums = [
            lag("_short_sum", offset).over(window)
            for offset in range(size % chunk_size, size, chunk_size)
        ]
        return when(
            col("_place") >= size,
            sum(chunk_sums, rolling_sum(size % chunk_size)) / size,
        )

    output_cols = [f"{column}_rolling_mean_win_{size}" for size in window_sizes]
    trailing_df = trailing_df.withColumns(
        {"_short_sum": rolling_sum(chunk_size), "_place": row_number().over(window)}
    )
    trailing_df = trailing_df.withColumns(
        dict(zip(output_cols, map(rolling_mean, window_sizes)))
    )
    return trailing_df.where("_own").select(
        *df.columns, *[finite_or_null(name).alias(name) for name in output_cols]
    )


def rolling_apply(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    window_size: int,
    func: WindowFunction,
    return_schema: str,
) -> DataFrame:
    """Apply ``func`` to each full rolling window and return its last row with the ``return_schema`` columns appended.

    ``func`` is vectorised over many windows; see ``window_math``. Sorted rows are streamed in batches and only the
    last ``window_size - 1`` are buffered, so memory use is independent of series length.
    """
    ship_library(df.sparkSession)
    trailing_df, window = series.trailing(df, window_size - 1)
    is_window_end = col("_own") & (row_number().over(window) >= window_size)
    result_schema = StructType.fromDDL(return_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_rows = None
        for batch in batches:
            current = pa.table(batch).select(columns)
            buffered = (
                current
                if lookback_rows is None
                else pa.concat_tables([lookback_rows, current])
            )
            end_indices = np.flatnonzero(
                batch["_ends_window"].to_numpy(zero_copy_only=False)
            )
            if len(end_indices):
                values = {name: buffered[name].to_numpy() for name in columns}
                results = apply_over_windows(
                    values,
                    end_indices + len(buffered) - len(current),
                    window_size,
                    func,
                )
                output = batch.drop_columns(["_ends_window"]).take(end_indices)
                for field in result_arrow_schema:
                    output = output.append_column(
                        field,
                        pa.array(results[field.name], field.type, from_pandas=True),
                    )
                yield output
            lookback_rows = buffered.slice(max(0, len(buffered) - window_size + 1))

    # The window leaves each series' rows contiguous and sorted, and there is no shuffle before mapInArrow.
    flagged_df = trailing_df.select(*df.columns, is_window_end.alias("_ends_window"))
    return flagged_df.mapInArrow(
        process_batches, StructType([*df.schema, *result_schema])
    )


def with_market_return(
    returns_df: DataFrame, members_df: DataFrame, date_col: str, return_col: str
) -> DataFrame:
    """Add ``market_return``, the daily sum of ``return_col`` divided by the number of distinct rows in ``members_df``.

    A member with no return on a given day therefore counts as 0. ``returns_df`` is evaluated twice.
    """
    if not isinstance(returns_df.schema[date_col].dataType, DateType):
        raise TypeError(f"{date_col} must be a date column")
    member_count = members_df.distinct().agg(count("*")).scalar()
    daily_totals_df = returns_df.groupBy(date_col).agg(F.sum(return_col).alias("total"))
    market_df = daily_totals_df.select(
        date_col, (col("total") / member_count).alias("market_return")
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of series.
    return returns_df.join(broadcast(market_df), date_col).select(
        *returns_df.columns, "market_return"
    )


def drift_and_volatility(df: DataFrame, series: Series, price_col: str) -> DataFrame:
    """Compute each series' log return count, mean, sample standard deviation, drift (mean - variance / 2) and last price."""
    return (
        with_returns(df, series, price_col)
        .groupBy(*series.keys)
        .agg(
            count("log_return").alias("return_count"),
            avg("log_return").alias("mean_log_return"),
            stddev_samp("log_return").alias("std_dev"),
            (avg("log_return") - var_samp("log_return") / 2).alias("drift"),
            max_by(price_col, struct(*series.order)).alias("last_close"),
        )
    )


def with_compounded_path(
    df: DataFrame, series: Series, factor_col: str, initial_value: float
) -> DataFrame:
    """Add a 0-based ``step`` and ``path_value``, which is ``initial_value`` times the cumulative product of ``factor_col``."""
    if series.is_daily(df):
        window = (
            Window.partitionBy(*series.keys)
            .orderBy(*series.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        growth_df = df.withColumns(
            {
                "_row": row_number().over(window),
                "_growth": product(factor_col).over(window),
            }
        )
    else:
        measures = {
            "_row": running.row_number(),
            "_growth": running.running_product(factor_col),
        }
        growth_df = running.with_running_measures(
            checkpoint_dataframe(df), measures, series.order, series.keys
        )
    return growth_df.select(
        *df.columns,
        (col("_row") - 1).alias("step"),
        (initial_value * col("_growth")).alias("path_value"),
    )


def path_envelope(
    paths_df: DataFrame, lower_quantile: float = 0.05, upper_quantile: float = 0.95
) -> DataFrame:
    """Compute the range, mean and exact quantiles of ``path_value`` per ``step``, plus an overall row with a null step."""
    rollup_df = paths_df.select(
        explode(array("step", lit(None))).alias("step"), "path_value"
    )
    overall_placeholder_df = paths_df.sparkSession.sql("SELECT NULL, NULL")
    quantiles = {
        f"p{100 * probability:02.0f}": probability
        for probability in (lower_quantile, upper_quantile)
    }
    return summarize_distribution(
        rollup_df.union(overall_placeholder_df), "path_value", quantiles, by=["step"]
    )

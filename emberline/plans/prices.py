"""Daily vendor price jobs: returns, rolling statistics, correlations within baskets, and compounded paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, try_divide

from emberline.functions.columns import all_not_null
from emberline.functions.numeric import is_finite
from emberline.operators import series, window_math
from emberline.operators.joins import lookup_join
from emberline.operators.panels import (
    Panel,
    member_correlations,
    rolling_member_correlations,
)
from emberline.operators.series import Series, rolling_apply
from emberline.operators.table_functions import apply_table_function
from emberline.session import checkpoint_dataframe
from emberline.sources.parquet import read_table
from emberline.sources.tables import get_output_table_name, replace_table
from emberline.sources.wide_csv import export_wide, read_wide

WINDOW_DAYS = 90
MOVING_AVERAGE_DAYS = (10, 50, 200)
PATH_START_VALUE = 100.0

SYMBOL_SERIES = Series(keys=["symbol"], order=["price_date"])
BASKET_PANEL = Panel(
    group="basket", member="symbol", day="price_date", value="daily_return"
)


def _read_deduplicated_prices(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read one row per symbol and day, dropping the vendor's duplicates. Downstream windows reuse this shuffle."""
    prices_df = read_table(spark, data_dir, "daily_prices").select(
        *extra_cols, "symbol", "price_date", "adjusted"
    )
    return prices_df.repartition("symbol").distinct()


def filter_positive_prices(prices_df: DataFrame) -> DataFrame:
    return prices_df.filter(is_finite("adjusted") & (col("adjusted") > 0))


def compute_daily_returns(prices_df: DataFrame) -> DataFrame:
    """Replace the price column with ``daily_return``, computed against the symbol's previous positive price."""
    returns_df = series.with_returns(
        filter_positive_prices(prices_df), SYMBOL_SERIES, "adjusted"
    ).filter(all_not_null("pct_change"))
    return returns_df.select(
        *prices_df.drop("adjusted").columns, col("pct_change").alias("daily_return")
    )


def prices_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns between each symbol's consecutive positive prices."""
    return series.with_returns(
        filter_positive_prices(_read_deduplicated_prices(spark, data_dir)),
        SYMBOL_SERIES,
        "adjusted",
    )


def prices_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every price with its 10, 50 and 200-day moving averages to a table."""
    moving_averages_df = series.with_moving_averages(
        _read_deduplicated_prices(spark, data_dir),
        SYMBOL_SERIES,
        "adjusted",
        MOVING_AVERAGE_DAYS,
    )
    return replace_table(
        moving_averages_df, get_output_table_name(spark, "moving_averages")
    )


def prices_returns_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each basket's returns as a wide CSV with one column per symbol, then read it back in long format."""
    export_table = get_output_table_name(spark, "basket_return_files")
    export_wide(
        compute_daily_returns(_read_deduplicated_prices(spark, data_dir, "basket")),
        BASKET_PANEL,
        export_table,
    )
    return read_wide(spark, export_table, BASKET_PANEL)


def prices_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for the symbols in each basket."""
    return member_correlations(
        compute_daily_returns(_read_deduplicated_prices(spark, data_dir, "basket")),
        BASKET_PANEL,
    )


def prices_rolling_correlation(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the rolling correlation of returns for each pair of symbols in a basket."""
    return rolling_member_correlations(
        compute_daily_returns(_read_deduplicated_prices(spark, data_dir, "basket")),
        BASKET_PANEL,
        days,
    )


def prices_lead_correlation(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each symbol's rolling correlation with the alphabetically first symbol in its basket.

    The number of pairs grows linearly, so this scales to baskets of any size.
    """
    members_df = (
        read_table(spark, data_dir, "daily_prices")
        .select("basket", "symbol")
        .distinct()
    )
    pairs_df = lookup_join(
        members_df,
        members_df.groupBy("basket").agg(F.min("symbol").alias("comp")),
        ["basket"],
    )
    returns_df = compute_daily_returns(
        _read_deduplicated_prices(spark, data_dir, "basket")
    )
    return rolling_member_correlations(
        returns_df, BASKET_PANEL, days, pairs=pairs_df.filter("symbol != comp")
    )


def prices_rolling_stats(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the rolling mean, standard deviation, min, max and quartiles of each symbol's returns."""
    output_schema = ", ".join(
        f"rolling_{stat} double"
        for stat in ("mean", "std", "min", "q25", "median", "q75", "max")
    )
    returns_df = compute_daily_returns(_read_deduplicated_prices(spark, data_dir))
    return rolling_apply(
        returns_df,
        SYMBOL_SERIES,
        ["daily_return"],
        days,
        window_math.rolling_statistics("daily_return"),
        output_schema,
    )


def prices_rolling_beta(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each symbol's rolling alpha (``intercept``) and beta (``slope``) against an equal-weighted market."""
    returns_df = checkpoint_dataframe(
        compute_daily_returns(_read_deduplicated_prices(spark, data_dir))
    )
    symbols_df = read_table(spark, data_dir, "daily_prices").select("symbol")
    with_market_df = series.with_market_return(
        returns_df, symbols_df, "price_date", "daily_return"
    )
    input_cols = ["daily_return", "market_return"]
    regression_fn = window_math.least_squares(*input_cols)
    return rolling_apply(
        with_market_df,
        SYMBOL_SERIES,
        input_cols,
        days,
        regression_fn,
        "intercept double, slope double",
    )


def drawdown_and_span(windows: window_math.Arrays) -> window_math.Arrays:
    """Return each window's maximum drawdown and the number of calendar days the window spans."""
    prices = windows["adjusted"]
    dates = windows["price_date"]
    return {
        "max_drawdown": 1
        - (prices / np.maximum.accumulate(prices, axis=1)).min(axis=1),
        "days_spanned": (dates[:, -1] - dates[:, 0]) // np.timedelta64(1, "D"),
    }


def prices_rolling_custom(
    spark: SparkSession,
    data_dir: str,
    window_fn: window_math.WindowFunction = drawdown_and_span,
    output_schema: str = "max_drawdown double, days_spanned int",
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Apply a user-defined function to each trailing window of dates and prices."""
    prices_df = filter_positive_prices(_read_deduplicated_prices(spark, data_dir))
    return rolling_apply(
        prices_df,
        SYMBOL_SERIES,
        ["price_date", "adjusted"],
        days,
        window_fn,
        output_schema,
    ).drop("adjusted")


def compute_daily_factors(prices_df: DataFrame) -> DataFrame:
    """Compute ``factor``, each finite price divided by the previous one, or 1 on the first day and after a zero."""
    finite_prices_df, window = SYMBOL_SERIES.trailing(
        prices_df.filter(is_finite("adjusted")), 1
    )
    factor = coalesce(try_divide("adjusted", lag("adjusted").over(window)), lit(1.0))
    return finite_prices_df.select("symbol", "price_date", factor.alias("factor"))


def _build_compounded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    paths_df = series.with_compounded_path(
        compute_daily_factors(_read_deduplicated_prices(spark, data_dir)),
        SYMBOL_SERIES,
        "factor",
        PATH_START_VALUE,
    )
    return paths_df.select(
        "symbol", col("step").cast("int"), "price_date", "factor", "path_value"
    )


def prices_compounded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily value of an initial investment of 100 in each symbol to a table."""
    return replace_table(
        _build_compounded_paths(spark, data_dir),
        get_output_table_name(spark, "compounded_paths"),
    )


def prices_path_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and 5th and 95th percentiles of all compounded paths, per step and overall."""
    return series.path_envelope(_build_compounded_paths(spark, data_dir))


class HighWaterMark:
    """Stateful table function that tracks a series' running maximum and emits each price that exceeds it."""

    def __init__(self) -> None:
        self.peak: float | None = None

    def eval(self, price: float) -> Iterator[tuple[float, float]]:
        if self.peak is not None and price > self.peak:
            yield price, self.peak
        self.peak = price if self.peak is None else max(self.peak, price)


def prices_new_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each symbol sets a new high, using a table function over its date-ordered prices."""
    highs_df = apply_table_function(
        filter_positive_prices(_read_deduplicated_prices(spark, data_dir)),
        HighWaterMark,
        ["adjusted"],
        "adjusted double, earlier_peak double",
        partition_by=["symbol"],
        order_by=["price_date"],
        keep=["price_date"],
    )
    return highs_df.drop("closing")

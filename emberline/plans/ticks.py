"""Market feed jobs that derive trades, daily closing prices and price forecast inputs from raw ticks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.numeric import is_finite
from emberline.functions.temporal import int_to_date, int_to_time_ms
from emberline.operators.joins import lookup_join
from emberline.operators.series import (
    Series,
    drift_and_volatility,
    latest_per_key,
    with_moving_averages,
)
from emberline.session import checkpoint_dataframe, materialize
from emberline.sources.parquet import read_table
from emberline.sources.rejects import get_rejects_table_name
from emberline.sources.tables import (
    create_unique_database,
    get_output_table_name,
    replace_table,
)
from emberline.streaming.replay import replay_as_stream
from emberline.streaming.sinks import read_current, upsert_stream

# Feed codes for trade messages and equity securities.
TRADE_MESSAGE_TYPE = 0
EQUITY_SECURITY_TYPE = 1

_TICKER_DATE_KEYS = ["ticker", "trade_date"]
_TRADE_ORDER = ["time_ms", "tick_id"]


def _filter_priced_equity_trades(ticks: DataFrame) -> DataFrame:
    is_priced_equity_trade = (
        (col("msg_type") == TRADE_MESSAGE_TYPE)
        & (col("security_type") == EQUITY_SECURITY_TYPE)
        & is_finite("last_price")
    )
    parsed_cols = {
        "trade_date": int_to_date("last_date"),
        "time_ms": int_to_time_ms("last_time"),
    }
    return ticks.filter(is_priced_equity_trade).withColumns(parsed_cols)


def _is_valid_trade() -> Column:
    return (
        col("ticker").isNotNull()
        & col("trade_date").isNotNull()
        & col("time_ms").isNotNull()
    )


def get_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return parsed equity trades with a finite price, a ticker and a valid date and time.

    Resent ticks are not deduplicated.
    """
    return (
        _filter_priced_equity_trades(ticks)
        .filter(_is_valid_trade())
        .select("tick_id", *_TICKER_DATE_KEYS, "time_ms", "last_price")
    )


def _trade_sort_key() -> Column:
    """Return a fixed-width numeric key that orders a day's trades by time, then by tick ID."""
    return col("time_ms").cast("decimal(8,0)") * lit(Decimal(2**64)) + col("tick_id")


def _select_closing_prices(last_trades: DataFrame) -> DataFrame:
    return last_trades.select(
        *_TICKER_DATE_KEYS, col("last_price").alias("closing_price")
    )


def compute_daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last trade price per ticker and day, breaking ties by the highest tick ID."""
    return _select_closing_prices(
        latest_per_key(get_valid_trades(ticks), _TICKER_DATE_KEYS, _trade_sort_key())
    )


def ticks_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily closing prices table and write invalid trades to its rejects table.

    A trade is invalid if it lacks a ticker, a valid date or a valid time. Both outputs come from a single scan:
    invalid trades are grouped by all their columns and counted, so that duplicates can be restored.
    """
    ticks = read_table(spark, data_dir, "ticks")
    invalid_record = when(~_is_valid_trade(), struct(*ticks.columns)).alias(
        "unreadable"
    )
    trades = _filter_priced_equity_trades(ticks).select(
        *_TICKER_DATE_KEYS, invalid_record, *_TRADE_ORDER, "last_price"
    )
    latest_df = latest_per_key(
        trades,
        [*_TICKER_DATE_KEYS, "unreadable"],
        _trade_sort_key(),
        count("*").alias("copies"),
    )
    aggregated_df = materialize(latest_df.drop(*_TRADE_ORDER))

    table = get_output_table_name(spark, "closing_prices")
    rejected_df = aggregated_df.filter("unreadable IS NOT NULL").select(
        "unreadable", explode(sequence(lit(1), "copies"))
    )
    replace_table(rejected_df.select("unreadable.*"), get_rejects_table_name(table))
    return replace_table(
        _select_closing_prices(aggregated_df.filter("unreadable IS NULL")), table
    )


def maintain_daily_closes(
    ticks: DataFrame, table: str, interval: str | None = "1 hour"
) -> StreamingQuery:
    """Upsert the last trade per ticker and day into ``table`` from a stream of possibly out-of-order ticks."""
    return upsert_stream(
        get_valid_trades(ticks),
        table,
        _TICKER_DATE_KEYS,
        _trade_sort_key(),
        "trade_date",
        interval,
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing prices incrementally, handling late ticks, duplicates and a query restart."""
    table = f"{create_unique_database(spark, 'market')}.last_trades"
    replay_as_stream(
        read_table(spark, data_dir, "ticks"),
        lambda ticks: maintain_daily_closes(ticks, table, interval=None),
    )
    return _select_closing_prices(read_current(spark, table))


def ticks_trade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its ticker's daily opening price, closing price and trade count.

    Daily statistics are aggregated and joined back to avoid skew: a window function would sort all of a
    high-volume ticker's trades for the day in a single task.
    """
    distinct_trades = checkpoint_dataframe(
        get_valid_trades(read_table(spark, data_dir, "ticks")).distinct()
    )
    daily_stats = distinct_trades.groupBy(*_TICKER_DATE_KEYS).agg(
        min_by("last_price", struct(*_TRADE_ORDER)).alias("opening_price"),
        max_by("last_price", struct(*_TRADE_ORDER)).alias("closing_price"),
        count("*").alias("day_trades"),
    )
    return lookup_join(distinct_trades, daily_stats, _TICKER_DATE_KEYS).select(
        *distinct_trades.columns, *daily_stats.drop(*_TICKER_DATE_KEYS).columns
    )


def ticks_drift_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equity's drift, volatility and last close, using only days with a positive closing price."""
    closes = compute_daily_closes(read_table(spark, data_dir, "ticks")).filter(
        col("closing_price") > 0
    )
    return drift_and_volatility(
        closes, Series(["ticker"], ["trade_date"]), "closing_price"
    )


def ticks_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-ticker 10- and 50-trade moving average prices to each trade, tolerating skewed tickers."""
    distinct_trades = get_valid_trades(read_table(spark, data_dir, "ticks")).distinct()
    ticker_series = Series(["ticker"], ["trade_date", *_TRADE_ORDER])
    return with_moving_averages(distinct_trades, ticker_series, "last_price", (10, 50))

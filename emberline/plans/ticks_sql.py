"""DuckDB reference queries for the market feed jobs."""

_TRADES = """
SELECT DISTINCT tick_id, ticker, try_strptime(last_date::VARCHAR, '%Y%m%d')::DATE AS trade_date,
       last_time // 10000000 * 3600000 + last_time // 100000 % 100 * 60000 + last_time % 100000 AS time_ms, last_price
FROM ticks
WHERE msg_type = 0 AND security_type = 1 AND isfinite(last_price) AND ticker IS NOT NULL
  AND last_date >= 10000000 AND trade_date IS NOT NULL
  AND last_time BETWEEN 0 AND 235959999 AND last_time // 100000 % 100 < 60 AND last_time % 100000 < 60000
"""

TICKS_DAILY_CLOSE = f"""
SELECT ticker, trade_date, last(last_price ORDER BY time_ms, tick_id) AS closing_price FROM ({_TRADES}) GROUP BY ALL
"""

STREAM_DAILY_CLOSE = TICKS_DAILY_CLOSE

TICKS_TRADE_CONTEXT = f"""
SELECT *, first_value(last_price) OVER day AS opening_price, last_value(last_price) OVER day AS closing_price,
       count(*) OVER day AS day_trades
FROM ({_TRADES})
WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY time_ms, tick_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

TICKS_DRIFT_VOLATILITY = f"""
SELECT ticker, count(r) AS return_count, avg(r) AS mean_log_return, stddev_samp(r) AS std_dev,
       avg(r) - var_samp(r) / 2 AS drift, arg_max(closing_price, trade_date) AS last_close
FROM (SELECT *, ln(closing_price / lag(closing_price) OVER (PARTITION BY ticker ORDER BY trade_date)) AS r
      FROM ({TICKS_DAILY_CLOSE}) WHERE closing_price > 0)
GROUP BY ticker
"""

TICKS_MOVING_AVERAGES = f"""
SELECT *, if(count(*) OVER ten = 10, avg(last_price) OVER ten, NULL) AS last_price_rolling_mean_win_10,
       if(count(*) OVER fifty = 50, avg(last_price) OVER fifty, NULL) AS last_price_rolling_mean_win_50
FROM ({_TRADES})
WINDOW ten AS (PARTITION BY ticker ORDER BY trade_date, time_ms, tick_id ROWS 9 PRECEDING),
       fifty AS (PARTITION BY ticker ORDER BY trade_date, time_ms, tick_id ROWS 49 PRECEDING)
"""

"""DuckDB reference queries for the daily price jobs."""

_POSITIVE_PRICES = (
    "SELECT DISTINCT * FROM daily_prices WHERE isfinite(adjusted) AND adjusted > 0"
)

_RETURNS = f"""
SELECT basket, symbol, price_date,
       adjusted / lag(adjusted) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS daily_return
FROM ({_POSITIVE_PRICES}) QUALIFY daily_return IS NOT NULL
"""

_ALIGNED_RETURNS = f"""
WITH returns AS ({_RETURNS})
SELECT basket, a.symbol, b.symbol AS comp, price_date, a.daily_return AS x, b.daily_return AS y
FROM returns a JOIN returns b USING (basket, price_date)
"""

_FULL_90_ROW_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS 89 PRECEDING) QUALIFY count(*) OVER w = 90"

PRICES_RETURNS = f"""
SELECT symbol, price_date, adjusted, ratio - 1 AS pct_change, ln(ratio) AS log_return
FROM (SELECT *, adjusted / lag(adjusted) OVER (PARTITION BY symbol ORDER BY price_date) AS ratio FROM ({_POSITIVE_PRICES}))
"""

PRICES_MOVING_AVERAGES = """
SELECT symbol, price_date, adjusted,
       if(count(v) OVER w10 = 10, avg(v) OVER w10, NULL) AS adjusted_rolling_mean_win_10,
       if(count(v) OVER w50 = 50, avg(v) OVER w50, NULL) AS adjusted_rolling_mean_win_50,
       if(count(v) OVER w200 = 200, avg(v) OVER w200, NULL) AS adjusted_rolling_mean_win_200
FROM (SELECT DISTINCT *, if(isfinite(adjusted), adjusted, NULL) AS v FROM daily_prices)
WINDOW w10 AS (PARTITION BY symbol ORDER BY price_date ROWS 9 PRECEDING),
       w50 AS (PARTITION BY symbol ORDER BY price_date ROWS 49 PRECEDING),
       w200 AS (PARTITION BY symbol ORDER BY price_date ROWS 199 PRECEDING)
"""

PRICES_RETURNS_WIDE_EXPORT = f"""
WITH returns AS ({_RETURNS})
SELECT basket, price_date, symbol, daily_return
FROM (SELECT DISTINCT basket, price_date FROM returns) JOIN (SELECT DISTINCT basket, symbol FROM returns) USING (basket)
LEFT JOIN returns USING (basket, price_date, symbol)
"""

PRICES_RETURN_CORRELATION = f"""
SELECT basket, symbol, comp, count(*) AS day_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM ({_ALIGNED_RETURNS}) GROUP BY basket, symbol, comp
"""

PRICES_ROLLING_CORRELATION = f"""
SELECT basket, symbol, comp, price_date, corr(x, y) OVER w AS rolling_corr
FROM ({_ALIGNED_RETURNS}) WHERE symbol <> comp
WINDOW w AS (PARTITION BY basket, symbol, comp ORDER BY price_date ROWS 89 PRECEDING)
QUALIFY count(*) OVER w = 90 AND min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
"""

PRICES_ROLLING_STATS = f"""
SELECT symbol, price_date, daily_return, avg(daily_return) OVER w AS rolling_mean,
       stddev_samp(daily_return) OVER w AS rolling_std, min(daily_return) OVER w AS rolling_min,
       quantile_cont(daily_return, 0.25) OVER w AS rolling_q25, median(daily_return) OVER w AS rolling_median,
       quantile_cont(daily_return, 0.75) OVER w AS rolling_q75, max(daily_return) OVER w AS rolling_max
FROM ({_RETURNS}) {_FULL_90_ROW_WINDOW}
"""

PRICES_ROLLING_BETA = f"""
WITH paired AS (
    SELECT *, sum(daily_return) OVER (PARTITION BY price_date) / (SELECT count(DISTINCT symbol) FROM daily_prices)
              AS market_return
    FROM ({_RETURNS})
), fitted AS (
    SELECT *, min(market_return) OVER w < max(market_return) OVER w AS moves,
           regr_intercept(daily_return, market_return) OVER w AS a, regr_slope(daily_return, market_return) OVER w AS b
    FROM paired {_FULL_90_ROW_WINDOW}
)
SELECT symbol, price_date, daily_return, market_return, if(moves, a, NULL) AS intercept, if(moves, b, NULL) AS slope
FROM fitted
"""

PRICES_ROLLING_CUSTOM = f"""
SELECT symbol, price_date,
       list_max(list_transform(prices, lambda price, n: 1 - price / list_max(prices[1:n]))) AS max_drawdown,
       (price_date - first_day)::INT AS days_spanned
FROM (SELECT *, list(adjusted) OVER w AS prices, min(price_date) OVER w AS first_day FROM ({_POSITIVE_PRICES}) {_FULL_90_ROW_WINDOW})
"""

PRICES_COMPOUNDED_PATHS = """
WITH factors AS (
    SELECT *, coalesce(adjusted / nullif(lag(adjusted) OVER (PARTITION BY symbol ORDER BY price_date), 0), 1) AS factor
    FROM (SELECT DISTINCT * FROM daily_prices WHERE isfinite(adjusted))
)
SELECT symbol, (row_number() OVER so_far - 1)::INT AS step, price_date, factor,
       100 * product(factor) OVER so_far AS path_value
FROM factors WINDOW so_far AS (PARTITION BY symbol ORDER BY price_date)
"""

PRICES_PATH_ENVELOPE = f"""
SELECT step, count(*) AS value_count, min(path_value) AS min_value, avg(path_value) AS mean_value,
       max(path_value) AS max_value, quantile_cont(path_value, 0.05) AS p05, quantile_cont(path_value, 0.95) AS p95
FROM ({PRICES_COMPOUNDED_PATHS}) GROUP BY ROLLUP (step)
"""

PRICES_NEW_HIGHS = f"""
SELECT symbol, price_date, adjusted,
       max(adjusted) OVER (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS earlier_peak
FROM ({_POSITIVE_PRICES}) QUALIFY adjusted > earlier_peak
"""

PRICES_LEAD_CORRELATION = f"""
FROM ({PRICES_ROLLING_CORRELATION})
SEMI JOIN (SELECT basket, min(symbol) AS comp FROM daily_prices GROUP BY basket) USING (basket, comp)
"""

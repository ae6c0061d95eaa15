"""DuckDB reference queries for the prediction log jobs."""

_ERRORS = """
SELECT *, life_time_value AS actual,
       if(isfinite(actual) AND isfinite(life_time_value_prediction), life_time_value_prediction - actual, NULL) AS miss,
       abs(miss) / greatest(abs(actual), pow(2, -52)) AS relative_miss
FROM model_predictions
"""

_RESPONSES = "SELECT * FROM model_predictions WHERE actual_response IS NOT NULL AND predicted_response IS NOT NULL"

_BIN = "if(lo < hi, least(9, greatest(0, floor(10 * (v - lo) / (hi - lo)))), 0)"

PREDICTION_ERRORS_BY_VERSION = f"""
SELECT model_version, count(*) AS scored_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       if(min(actual) < max(actual), 1 - avg(miss * miss) / var_pop(actual), NULL) AS r2, avg(relative_miss) AS mape
FROM ({_ERRORS}) WHERE miss IS NOT NULL GROUP BY model_version
"""

STREAM_MODEL_MONITOR = f"""
SELECT model_version, prediction_timestamp::DATE AS window_day, count(*) AS prediction_count,
       count(miss) AS scored_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(relative_miss) AS mape
FROM ({_ERRORS}) WHERE prediction_timestamp IS NOT NULL GROUP BY 1, 2
"""

PREDICTION_MACRO_METRICS = f"""
WITH roles AS (
    SELECT model_version, actual_response = predicted_response AS hit,
           unnest([actual_response, predicted_response]) AS class, unnest([true, false]) AS is_actual
    FROM ({_RESPONSES})
), classes AS (
    SELECT model_version, count(*) FILTER (is_actual) AS cases, count(*) FILTER (NOT is_actual) AS guesses,
           count(*) FILTER (is_actual AND hit) AS hits
    FROM roles GROUP BY model_version, class
)
SELECT model_version, sum(cases)::BIGINT AS scored_count, count(*)::INT AS class_count,
       sum(hits) / sum(cases) AS accuracy, avg(hits / greatest(guesses, 1)) AS macro_precision,
       avg(hits / greatest(cases, 1)) AS macro_recall, avg(2 * hits / (cases + guesses)) AS macro_f1
FROM classes GROUP BY model_version
"""

PREDICTION_BINARY_METRICS = f"""
SELECT model_version, count(*) FILTER (a AND p) AS tp, count(*) FILTER (NOT a AND p) AS fp,
       count(*) FILTER (a AND NOT p) AS fn, count(*) FILTER (NOT a AND NOT p) AS tn, (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM (SELECT model_version, actual_response = 'yes' AS a, predicted_response = 'yes' AS p FROM ({_RESPONSES}))
GROUP BY model_version
"""

PREDICTION_CONFUSION = f"""
WITH used AS ({_RESPONSES}), classes AS (SELECT actual_response FROM used UNION SELECT predicted_response FROM used)
SELECT actual_response, predicted_response, count(used.actual_response) AS row_count
FROM classes AS a(actual_response) CROSS JOIN classes AS p(predicted_response)
LEFT JOIN used USING (actual_response, predicted_response) GROUP BY 1, 2
"""

PREDICTION_FEATURE_DRIFT = f"""
WITH dated AS (
    SELECT *, prediction_timestamp >= TIMESTAMP '2024-12-01' AS live FROM model_predictions WHERE live IS NOT NULL
), numbers AS (
    SELECT *, min(v) FILTER (isfinite(v) AND NOT live) OVER (PARTITION BY feature) AS lo,
           max(v) FILTER (isfinite(v) AND NOT live) OVER (PARTITION BY feature) AS hi
    FROM (SELECT live, unnest(['avg_session_length_min', 'avg_time_on_app_min', 'avg_time_on_website_min']) AS feature,
                 unnest([avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min]) AS v FROM dated)
), binned AS (
    SELECT live, feature, if(isfinite(v), ({_BIN})::INT, NULL)::VARCHAR AS bin FROM numbers
    UNION ALL SELECT live, 'gender', gender FROM dated
    UNION ALL SELECT live, 'membership_status', membership_status FROM dated
), shares AS (
    SELECT feature, greatest(0.0001, count(*) FILTER (live) / (SELECT count(*) FROM dated WHERE live)) AS p,
           greatest(0.0001, count(*) FILTER (NOT live) / (SELECT count(*) FROM dated WHERE NOT live)) AS q
    FROM binned GROUP BY feature, bin
)
SELECT feature, sum((p - q) * ln(p / q)) AS score, 0.2::DOUBLE AS threshold, score > 0.2 AS detected
FROM shares GROUP BY feature
"""

STREAM_DRIFT_MONITOR = f"""
WITH used AS (
    SELECT prediction_timestamp::DATE AS window_day, window_day >= DATE '2024-12-01' AS live,
           life_time_value_prediction AS v
    FROM model_predictions WHERE prediction_timestamp IS NOT NULL AND isfinite(v)
), binned AS (
    SELECT window_day, live, {_BIN} AS bin FROM used, (SELECT min(v) AS lo, max(v) AS hi FROM used WHERE NOT live)
), shares AS (
    SELECT if(live, window_day, NULL) AS day, n, count(*) AS size, greatest(0.0001, avg((bin = n)::INT)) AS share
    FROM binned, range(10) AS bins(n) GROUP BY 1, 2
)
SELECT p.day AS window_day, p.size AS prediction_count, sum((p.share - q.share) * ln(p.share / q.share)) AS score,
       score > 0.2 AS detected
FROM shares p LEFT JOIN shares q ON p.n = q.n AND q.day IS NULL WHERE p.day IS NOT NULL GROUP BY 1, 2
"""

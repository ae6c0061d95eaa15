"""DuckDB reference queries for the card transaction jobs."""

_INCIDENTS = "SELECT DISTINCT * FROM (SELECT kind, profile_id, unnest(incident_days) AS day FROM card_profiles)"

CARD_TERMINALS_IN_RADIUS = """
SELECT c.profile_id AS customer_id, t.profile_id AS terminal_id, sqrt((c.x - t.x) ** 2 + (c.y - t.y) ** 2) AS distance
FROM card_profiles c JOIN card_profiles t ON t.x BETWEEN c.x - 5 AND c.x + 5
WHERE c.kind = 'customer' AND t.kind = 'terminal' AND distance < 5
"""

CARD_AVAILABLE_TERMINALS = f"""
SELECT customer_id, mean_amount, std_amount, mean_nb_tx_per_day,
       list(terminal_id ORDER BY terminal_id) AS available_terminals
FROM ({CARD_TERMINALS_IN_RADIUS}) JOIN card_profiles ON profile_id = customer_id GROUP BY ALL
"""

CARD_TRANSACTION_SEQUENCE = """
SELECT *, TIMESTAMP '2023-01-01' + to_seconds(tx_time_seconds) AS tx_datetime,
       row_number() OVER (ORDER BY tx_time_seconds, transaction_id) AS sequence_no
FROM card_transactions
"""

CARD_FRAUD_LABELS = f"""
WITH incidents AS ({_INCIDENTS})
SELECT *, (tx_fraud_scenario > 0)::INT AS tx_fraud FROM (
    SELECT *, CASE
        WHEN tx_amount > 220 AND NOT isnan(tx_amount) THEN 1
        WHEN EXISTS (FROM incidents WHERE kind = 'terminal' AND profile_id = terminal_id
                                      AND tx_time_days - day BETWEEN 0 AND 27) THEN 2
        WHEN EXISTS (FROM incidents WHERE kind = 'customer' AND profile_id = customer_id
                                      AND tx_time_days - day BETWEEN 0 AND 13) THEN 3
        ELSE 0 END AS tx_fraud_scenario
    FROM card_transactions
)
"""

CARD_INCIDENT_MATCHES = f"""
SELECT transaction_id, tx_amount, customer_id AS customer_id_tx, tx_time_days AS tx_time_days_tx,
       profile_id AS customer_id_incident, day AS tx_time_days_incident,
       bool_or(day = tx_time_days) OVER (PARTITION BY transaction_id) AS on_incident_day
FROM card_transactions JOIN ({_INCIDENTS}) ON profile_id = customer_id
WHERE kind = 'customer' AND tx_time_days - day BETWEEN 0 AND 13
"""

CARD_DELETE_BY_INCIDENTS = f"""
SELECT * FROM card_transactions
WHERE NOT EXISTS (FROM ({_INCIDENTS}) WHERE kind = 'terminal' AND profile_id = terminal_id AND day <= tx_time_days)
"""

CARD_HISTOGRAMS = """
WITH measured AS (
    SELECT * FROM (SELECT 'tx_amount' AS measure, tx_amount AS v FROM card_transactions
                   UNION ALL SELECT 'tx_time_seconds', tx_time_seconds FROM card_transactions) WHERE isfinite(v)
), ranges AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM measured GROUP BY ALL),
counts AS (
    SELECT measure, if(lo = hi, 0, least(99, floor(100 * (v - lo) / (hi - lo)))) AS bin_no, count(*) AS n
    FROM measured JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 100 AS lower_edge, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(100)) AS bin_no FROM ranges) LEFT JOIN counts USING (measure, bin_no)
"""

CARD_RUNNING_AMOUNTS = """
SELECT transaction_id, customer_id,
       list(tx_amount) OVER (PARTITION BY customer_id ORDER BY tx_time_seconds, transaction_id) AS amounts_so_far
FROM card_transactions WHERE customer_id IS NOT NULL
"""

CARD_RECENT_AMOUNTS = f"""
SELECT transaction_id, customer_id, amounts_so_far[greatest(len(amounts_so_far) - 9, 1):] AS recent_amounts
FROM ({CARD_RUNNING_AMOUNTS})
"""

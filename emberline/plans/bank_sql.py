"""DuckDB reference queries for the bank profiling and preprocessing jobs."""

_CATEGORICAL_COLUMNS = "job marital education credit_default housing loan contact contact_day contact_month poutcome".split()
_NUMERIC_COLUMNS = "age balance duration campaign pdays previous".split()


def _unpivot_sql(columns: list[str], data_type: str) -> str:
    return " UNION ALL ".join(
        f"SELECT contact_id, y, {i} AS column_no, '{name}' AS column_name, {name}::{data_type} AS v FROM bank_contacts"
        for i, name in enumerate(columns)
    )


def _each(columns: list[str], template: str) -> str:
    return f"SELECT contact_id, {', '.join(template.format(name) for name in columns)} FROM bank_contacts"


BANK_DESCRIBE = f"""
SELECT column_name, 'numeric' AS kind, count(v) AS filled_count, count(*) - count(v) AS null_count, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value
FROM ({_unpivot_sql(_NUMERIC_COLUMNS, "BIGINT")}) GROUP BY column_name
UNION ALL
SELECT column_name, if(column_name = 'y', 'label', 'categorical'), count(v), count(*) - count(v), NULL, NULL,
       min(v), max(v)
FROM ({_unpivot_sql([*_CATEGORICAL_COLUMNS, "y"], "VARCHAR")}) GROUP BY column_name
"""

BANK_VALUE_FREQUENCIES = f"""
SELECT column_name, v AS category, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM bank_contacts) AS share_pct,
       count(v) OVER (PARTITION BY column_name) AS distinct_count
FROM ({_unpivot_sql(_CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY column_name, v
"""

BANK_TARGET_RATES = f"""
SELECT column_name, v AS category, count(*) AS row_count,
       count(*) FILTER (y = 'no') AS count_no, count(*) FILTER (y = 'yes') AS count_yes,
       100 * nullif(count_no, 0) / row_count AS pct_no, 100 * nullif(count_yes, 0) / row_count AS pct_yes
FROM ({_unpivot_sql(_CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY column_name, v
"""

BANK_CORRELATION_MATRIX = f"""
WITH cells AS ({_unpivot_sql(_NUMERIC_COLUMNS, "DOUBLE")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS pair_count,
       nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (contact_id) GROUP BY ALL
"""

BANK_TOP_PDAYS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, pdays))::INT AS place, pdays, count(*) AS row_count
FROM bank_contacts GROUP BY pdays QUALIFY place <= 10
"""

BANK_PDAYS_BINS = """
WITH sized AS (
    SELECT max(pdays) AS hi, greatest(1, round_even((max(pdays) - min(pdays)) / 20, 0))::BIGINT AS width
    FROM bank_contacts
), bounds AS (
    SELECT 0 AS bound UNION SELECT unnest(range(1, hi, width)) FROM sized UNION SELECT hi FROM sized WHERE hi > 0
), named AS (
    SELECT bound, if(bound = 0, 'NEVER', (lag(bound) OVER (ORDER BY bound) + 1) || '-' || bound) AS name FROM bounds
)
SELECT contact_id, (SELECT arg_min(name, bound) FROM named WHERE bound >= pdays) AS pdays_bucket,
       if(y = 'yes', 1, 0) AS label
FROM bank_contacts
"""

BANK_SCALE_STANDARD = _each(
    ["age", "balance", "duration", "campaign", "previous"],
    "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}_scaled",
)

BANK_SCALE_ROBUST = _each(
    ["age", "balance"],
    """({0} - median({0}) OVER ())
       / coalesce(nullif(quantile_cont({0}, 0.75) OVER () - quantile_cont({0}, 0.25) OVER (), 0), 1) AS {0}_scaled""",
)

BANK_IMPUTE_MODE = _each(
    ["job", "marital", "education", "contact"],
    "coalesce({0}, (SELECT {0} FROM bank_contacts GROUP BY {0} ORDER BY count({0}) DESC, {0} LIMIT 1)) AS {0}",
)

BANK_IMPUTE_NEIGHBOURS = """
WITH nearest AS (
    SELECT seeker.contact_id, donor.age, donor.balance
    FROM (FROM bank_contacts WHERE (age IS NULL) <> (balance IS NULL)) seeker,
         (FROM bank_contacts WHERE age IS NOT NULL AND balance IS NOT NULL) donor
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY seeker.contact_id
        ORDER BY abs(coalesce(seeker.age - donor.age, seeker.balance - donor.balance)), donor.contact_id)
), means AS (SELECT contact_id, avg(age) AS near_age, avg(balance) AS near_balance FROM nearest GROUP BY ALL)
SELECT contact_id, coalesce(age, near_age, avg(age) OVER ()) AS age,
       coalesce(balance, near_balance, avg(balance) OVER ()) AS balance
FROM bank_contacts LEFT JOIN means USING (contact_id)
"""

BANK_ONE_HOT = f"""
WITH cells AS ({_unpivot_sql(_CATEGORICAL_COLUMNS, "VARCHAR")}),
categories AS (SELECT DISTINCT column_no, v AS category FROM cells WHERE v IS NOT NULL)
SELECT contact_id, list(if(v = category, 1, 0) ORDER BY column_no, category) AS flags
FROM cells JOIN categories USING (column_no) GROUP BY contact_id
"""

"""DuckDB reference query for the passenger survival rates job."""

from emberline.plans.staging_sql import PASSENGER_RECORDS

PASSENGER_SURVIVAL_RATES = f"""
SELECT column_name, category, count(*) AS passengers,
       100 * nullif(count(*) FILTER (survived = '0'), 0) / count(*) AS pct_died,
       100 * nullif(count(*) FILTER (survived = '1'), 0) / count(*) AS pct_survived
FROM (SELECT survived, unnest(['all', 'pclass', 'sex', 'embarked']) AS column_name,
             unnest([NULL, pclass::VARCHAR, sex, coalesce(embarked, 'S')]) AS category
      FROM ({PASSENGER_RECORDS}))
GROUP BY column_name, category
"""

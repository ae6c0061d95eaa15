"""DuckDB reference queries for the campaign jobs."""

CAMPAIGN_WEATHER_ENRICH = """
WITH daily AS (
    SELECT date_valid_std,
           avg(if(isfinite(fahrenheit), round((fahrenheit - 32) * 5 / 9, 2), NULL)::DECIMAL(18, 2)) AS avg_temperature
    FROM (SELECT *, avg_temperature_air_2m_f AS fahrenheit FROM weather_readings)
    WHERE postal_code = '30170' GROUP BY ALL
)
SELECT campaign_spend.*, avg_temperature,
       CASE WHEN avg_temperature < 0 THEN 'Brrrr!' WHEN avg_temperature > 25 THEN 'Too hot!' ELSE 'Not really' END
           AS is_it_cold
FROM campaign_spend JOIN daily ON spend_date = date_valid_std
"""

CAMPAIGN_WEATHER_UPDATE_DELETE = (
    f"{CAMPAIGN_WEATHER_ENRICH} WHERE spend_date >= DATE '2013-12-01'"
)

CAMPAIGN_YEARLY_SPEND = """
SELECT year(spend_date)::INT AS spend_year, channel, count(*) AS line_count, sum(cost) AS total_cost,
       avg(cost) AS avg_cost, min(cost) AS min_cost, max(cost) AS max_cost
FROM (SELECT spend_date, channel, total_cost AS cost FROM campaign_spend) GROUP BY 1, 2
"""

CAMPAIGN_COSTLY_CHANNELS = f"""
SELECT spend_year, channel, total_cost, avg_cost, grand_total,
       100 * total_cost::DOUBLE / nullif(grand_total, 0)::DOUBLE AS share_pct
FROM (SELECT *, sum(total_cost) OVER () AS grand_total FROM ({CAMPAIGN_YEARLY_SPEND})) WHERE avg_cost > 840.7
"""

CAMPAIGN_RUNNING_COST = """
SELECT row_number() OVER so_far AS line_no, *, sum(total_cost) OVER so_far AS running_sum,
       lag(total_cost) OVER so_far AS previous_cost
FROM campaign_spend
WINDOW so_far AS (ORDER BY spend_date, campaign, channel, total_cost, total_clicks, ads_served ROWS UNBOUNDED PRECEDING)
"""

CAMPAIGN_RECENCY = """
SELECT campaign, channel, max(spend_date) AS last_day,
       date_diff('month', last_day, DATE '2014-07-15')::INT AS months_since,
       CASE WHEN months_since <= 5 THEN 'L5' WHEN months_since <= 10 THEN 'L10' ELSE 'LB' END AS last_period
FROM campaign_spend GROUP BY campaign, channel
"""

CAMPAIGN_CHANNEL_PIVOT = """
PIVOT (SELECT *, date_trunc('month', spend_date)::DATE AS spend_month FROM campaign_spend)
ON channel IN ('social_media', 'search_ads', 'newsletter', 'video_spots')
USING sum(total_cost) AS cost, avg(total_clicks) AS avg_clicks
GROUP BY campaign, spend_month
"""

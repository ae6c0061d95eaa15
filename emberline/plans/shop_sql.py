"""DuckDB reference queries for the web shop jobs."""

_MEMBERS = """
SELECT *, member_join_date < DATE '2024-11-01' AS earlier,
       if(isfinite(avg_session_length_min), avg_session_length_min, NULL) AS session,
       if(isfinite(avg_time_on_app_min), avg_time_on_app_min, NULL) AS app,
       if(isfinite(avg_time_on_website_min), avg_time_on_website_min, NULL) AS website
FROM shop_members
"""

SHOP_GENERAL_FEATURES = """
SELECT email, gender, membership_status, (DATE '2025-01-01' - member_join_date)::INT AS membership_length_days
FROM shop_members
"""

STREAM_BEHAVIOR_FEATURES = """
SELECT email, avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min,
       (coalesce(nullif(avg_time_on_app_min, 'NaN'), 0) > coalesce(nullif(avg_time_on_website_min, 'NaN'), 0))::INT
           AS app_primary
FROM shop_members
"""

SHOP_TRAINING_DATASET = f"""
SELECT * EXCLUDE (year_month)
FROM shop_values LEFT JOIN ({SHOP_GENERAL_FEATURES}) USING (email) LEFT JOIN ({STREAM_BEHAVIOR_FEATURES}) USING (email)
"""

SHOP_FAN_OUT = """
WITH records AS (FROM shop_values JOIN shop_members USING (email))
SELECT 'values' AS target, email, life_time_value, year_month FROM records
UNION ALL BY NAME SELECT 'general' AS target, email, gender, membership_status, member_join_date FROM records
UNION ALL BY NAME
SELECT 'behavior' AS target, email, avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min FROM records
"""

SHOP_STATUS_UPDATE = """
SELECT shop_members.* REPLACE (
    CASE WHEN best IS NULL THEN membership_status WHEN best < 150 THEN 'BASIC' WHEN best < 250 THEN 'BRONZE'
         WHEN best < 350 THEN 'SILVER' WHEN best < 550 THEN 'GOLD' WHEN best < 650 THEN 'PLATIN' ELSE 'DIAMOND'
    END AS membership_status)
FROM shop_members LEFT JOIN (
    SELECT email, max(life_time_value) AS best FROM shop_values WHERE isfinite(life_time_value) GROUP BY email
) USING (email)
"""

SHOP_PREPARE_FEATURES = f"""
SELECT email, coalesce(session, avg(session) FILTER (earlier) OVER ()) AS avg_session_length_min_imp,
       coalesce(app, avg(app) FILTER (earlier) OVER ()) AS avg_time_on_app_min_imp,
       coalesce(website, avg(website) FILTER (earlier) OVER ()) AS avg_time_on_website_min_imp,
       list_position(['BASIC', 'BRONZE', 'SILVER', 'GOLD', 'PLATIN', 'DIAMOND'], membership_status) - 1
           AS membership_status_oe,
       if(gender = 'FEMALE', 1, 0) AS gender_ohe_female, if(gender = 'MALE', 1, 0) AS gender_ohe_male
FROM ({_MEMBERS})
"""

_MINMAX_SCALE_TEMPLATE = """(
    SELECT CASE WHEN member.{0} + lo IS NULL THEN NULL WHEN lo = hi THEN 0
                ELSE least(1, greatest(0, (member.{0} - lo) / (hi - lo))) END
    FROM (SELECT min({0}) AS lo, max({0}) AS hi FROM members WHERE earlier)
)"""

SHOP_SCALE_MINMAX = f"""
WITH members AS ({_MEMBERS})
SELECT email, {_MINMAX_SCALE_TEMPLATE.format("session")} AS avg_session_length_min_scaled,
       {_MINMAX_SCALE_TEMPLATE.format("app")} AS avg_time_on_app_min_scaled,
       {_MINMAX_SCALE_TEMPLATE.format("website")} AS avg_time_on_website_min_scaled
FROM members AS member
"""

LINEAR_EXPLANATIONS = f"""
SELECT email, 10 + 20 * coalesce(session, s) + 15 * coalesce(app, a) + 12 * coalesce(website, w) AS prediction,
       10 + 20 * s + 15 * a + 12 * w AS base_value, 20 * (coalesce(session, s) - s) AS session_explanation,
       15 * (coalesce(app, a) - a) AS app_explanation, 12 * (coalesce(website, w) - w) AS website_explanation
FROM (SELECT *, coalesce(avg(session) OVER (), 0) AS s, coalesce(avg(app) OVER (), 0) AS a,
             coalesce(avg(website) OVER (), 0) AS w
      FROM ({_MEMBERS}))
"""

SCORE_PACKED_FEATURES = f"""
SELECT email, 10 + 20 * coalesce(session, 0) + 15 * coalesce(app, 0) + 12 * coalesce(website, 0) AS from_columns,
       from_columns AS from_array, from_columns AS from_object
FROM ({_MEMBERS})
"""

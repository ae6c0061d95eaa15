"""DuckDB reference queries for the JSON jobs. JSON output may differ in whitespace and key order."""

from emberline.plans.staging_sql import build_lines_sql

_POSTS = """
SELECT relative_path, (generate_subscripts(posts, 1) - 1)::INT AS post_no, unnest(posts) AS post
FROM (SELECT relative_path, if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body]) AS posts
      FROM (SELECT relative_path, TRY_CAST(file_text AS JSON) AS body
            FROM stage_files WHERE starts_with(relative_path, 'posts/'))
      WHERE body IS NOT NULL)
"""

_EVENTS = f"SELECT TRY_CAST(line AS JSON) AS event FROM ({build_lines_sql('logs')})"

POST_FIELDS = f"""
SELECT relative_path, post_no, post ->> '$.user.id' AS user_id, post ->> '$.entities.hashtags' AS hashtags,
       if(json_type(post, '$.entities.hashtags') = 'ARRAY', json_array_length(post, '$.entities.hashtags'), NULL)::INT
           AS hashtag_count
FROM ({_POSTS})
"""

POST_HASHTAGS = f"""
SELECT user_id, tag ->> '$.text' AS hashtag_text
FROM (SELECT post ->> '$.user.id' AS user_id, unnest(json_extract(post, '$.entities.hashtags[*]')) AS tag
      FROM ({_POSTS}))
"""

LOG_MESSAGES_BY_LOGGER = f"""
SELECT TRY_CAST(event ->> '$.observed_timestamp' AS TIMESTAMP) AS observed_timestamp, event ->> '$.value' AS message
FROM ({_EVENTS}) WHERE (event ->> '$.scope.name') = 'logging_sp_logger'
"""

TRACING_EVENTS = f"""
SELECT TRY_CAST(event ->> '$.timestamp' AS TIMESTAMP) AS event_timestamp,
       event ->> '$.resource_attributes."executable.name"' AS executable, event ->> '$.record_type' AS record_type,
       event ->> '$.record' AS record, event ->> '$.record_attributes' AS record_attributes
FROM ({_EVENTS}) WHERE executable LIKE 'LOGGING_TRACING_SP%'
"""

BANK_RECORD_OBJECTS = """
SELECT contact_id, json_merge_patch('{}', to_json(bank_contacts))::VARCHAR AS record,
       len(json_keys(record))::INT AS field_count, job, balance
FROM bank_contacts
"""

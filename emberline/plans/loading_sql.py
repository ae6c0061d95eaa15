"""DuckDB reference queries for the loading jobs."""

from emberline.plans import staging
from emberline.plans.staging_sql import (
    PASSENGER_RECORDS,
    SPEND_RECORDS,
    build_split_fields_sql,
    build_lines_sql,
    build_records_sql,
)

LOAD_PASSENGER_CSV = PASSENGER_RECORDS

LOAD_CAMPAIGN_CSV = SPEND_RECORDS

CAMPAIGN_REJECTED_LINES = f"""
SELECT relative_path, line AS rejected FROM ({build_records_sql("spend", staging.SPEND)}) WHERE NOT well_formed
"""

LOAD_CARD_CSV_ONCE = f"SELECT * EXCLUDE (line, well_formed) FROM ({build_records_sql('card', staging.CARD)}) WHERE well_formed"

LOAD_BANK_PARQUET_ONCE = "SELECT * FROM bank_contacts"

LOAD_FIXED_WIDTH = f"""
SELECT relative_path, nullif(trim(line[1:6]), '') AS col1, TRY_CAST(trim(line[9:20]) AS DOUBLE) AS col2,
       TRY_CAST(trim(line[22:33]) AS DOUBLE) AS col3, TRY_CAST(trim(line[35:43]) AS DOUBLE) AS col4
FROM ({build_lines_sql("fixed_width")}) WHERE trim(line) <> ''
"""

LOAD_WINE_CSV_INFERRED = f"""
WITH lines AS (SELECT *, {build_split_fields_sql("line", ";")} AS fields FROM ({build_lines_sql("wine")})),
header AS (SELECT line, fields FROM lines WHERE line_no = 1 GROUP BY ALL ORDER BY count(*) DESC, line LIMIT 1),
cells AS (
    SELECT generate_subscripts(body.fields, 1) AS column_no, unnest(header.fields) AS title, unnest(body.fields) AS cell
    FROM header JOIN lines AS head ON head.line_no = 1 AND head.line = header.line
    JOIN lines AS body ON body.relative_path = head.relative_path AND body.line_no > 1
    WHERE len(body.fields) = len(header.fields)
)
SELECT column_no::INT AS column_no, replace(title, ' ', '_') AS column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count(cell) > 0 AND count(TRY_CAST(cell AS DOUBLE)) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_count, if(inferred_type = 'string', NULL, sum(TRY_CAST(cell AS DOUBLE))) AS total
FROM cells GROUP BY column_no, title
"""

FILE_SIZES_AND_CHECKSUMS = """
SELECT relative_path, if(contains(relative_path, '/'), split_part(relative_path, '/', 1), NULL) AS folder,
       strlen(file_text) AS size_bytes, md5(file_text) AS md5
FROM stage_files
"""

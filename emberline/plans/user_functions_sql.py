"""DuckDB reference queries for the UDF jobs."""

UDF_ROW_BATCH_AND_SQL = """
SELECT contact_id, 'Hello ' || coalesce(job, 'None') || '!' AS greeting,
       array_to_string(list_reverse(string_split(job, '')), '') AS reversed_job,
       TRY_CAST(2 * duration::HUGEINT AS BIGINT) AS doubled
FROM bank_contacts
"""

UDF_SHIPPED_FILES = """
SELECT email, 'edition one: ' || email AS first_run, 'edition two: ' || email AS second_run FROM shop_members
"""

UDTF_WORD_COUNT = r"""
WITH split AS (SELECT source, doc_id, regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS words FROM documents)
SELECT source, doc_id, word, count(*) AS word_count
FROM (SELECT source, doc_id, unnest(words) AS word FROM split) GROUP BY ALL
UNION ALL SELECT source, NULL, 'partition_total', coalesce(sum(len(words)), 0)::BIGINT FROM split GROUP BY source
"""

UDTF_WHOLE_GROUP = """
SELECT *, if(isfinite(tx_amount), tx_amount > group_median, NULL) AS above_median FROM (
    SELECT transaction_id, customer_id, tx_amount, count(*) OVER customer AS group_size,
           median(tx_amount) FILTER (isfinite(tx_amount)) OVER customer AS group_median
    FROM card_transactions WINDOW customer AS (PARTITION BY customer_id)
)
"""

CARD_AMOUNTS_AGAINST_MEDIAN = UDTF_WHOLE_GROUP

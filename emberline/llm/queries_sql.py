"""Brute-force DuckDB SQL reference implementations that define the expected results of the reports in ``queries``."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))])
               AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS replies
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(replies) AS loss_chars,
       sha256(replies) AS loss_sha256
FROM joined
"""

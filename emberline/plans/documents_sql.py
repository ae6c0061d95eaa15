"""DuckDB reference query for transcript text extraction."""

TRANSCRIPT_TEXTS = """
SELECT relative_path, len(string_split(nullif(file_text, ''), chr(12)))::INT AS page_count,
       replace(nullif(file_text, ''), chr(12), '') AS raw_text, file_text = '' AS failed
FROM stage_files WHERE starts_with(relative_path, 'transcripts/')
"""

"""LLM training data preparation: filtering, deduplication, redaction, formatting and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. All operators treat null text as empty, process text of
any length without truncation, and return an empty result for empty input. Operators that add columns overwrite input
columns with the same names and pass the rest through; operators that produce new rows ignore any extra input columns.
"""

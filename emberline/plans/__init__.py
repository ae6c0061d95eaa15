"""Predefined jobs, one module per business domain.

Each job is a function of ``(spark, data_dir)`` that reads the Parquet tables in ``data_dir`` and returns its result.
Each domain's ``*_sql`` module holds equivalent DuckDB SQL queries, named after the jobs in upper case, which the
tests use as an independent reference implementation.
"""

"""Test helpers for comparing results, ignoring row order and small floating-point differences."""

from __future__ import annotations

import contextlib
import gzip
import io
import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from emberline.session import setting

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return 1, "", sorted(map(_sort_key, value), key=lambda key: key[0] == 3)
    if isinstance(value, (int, float)):
        return (
            (3 if isinstance(value, float) else 2, "", value)
            if value == value
            else (3, "nan", 0)
        )
    return 0, repr(value), 0


def _values_match(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _values_match(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} and {len(expected_rows)} rows differ: {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _to_spark_type(str(data_type)))
            for name, data_type in zip(expected.columns, expected.types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} in place of {expected_dtypes}"
        assert_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def disable_broadcast_joins(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Temporarily disable automatic broadcast joins to exercise the join strategy used for large tables."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def read_url(url: str) -> bytes:
    return Path(unquote(urlparse(url).path)).read_bytes()


def write_text_files(directory: Path, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)

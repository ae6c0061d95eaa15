"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from emberline.session import unique_name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_input_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register an input table as a temp view and return its name, for jobs and SQL that take table names."""
    view_name = unique_name(name)
    read_table(spark, data_dir, name).createTempView(view_name)
    return view_name


def row_position() -> Column:
    """Hash a row's Parquet file path and row index. The ID distinguishes duplicates and is stable across retries."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")

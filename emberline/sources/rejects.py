"""Write the accepted and rejected records of a load in a single pass over the input files.

A parsed DataFrame contains the data columns, ``relative_path`` and ``rejected``, which is null for valid records and
holds the raw text of invalid ones. Invalid records are written to a separate ``<table>_rejects`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from emberline.functions.columns import as_column
from emberline.sources.tables import new_table_path, set_table_location


@dataclass(frozen=True)
class StagedOutput:
    """Data written to a staging directory, ready to be committed to ``table``."""

    table: str
    folder: str
    schema: StructType


@dataclass(frozen=True)
class LoadReport:
    table: str
    accepted: int
    rejected: int


def get_rejects_table_name(table: str) -> str:
    return f"{table}_rejects"


def filter_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("rejected").isNull()).drop("rejected")


def get_output_schemas(
    parsed_df: DataFrame, columns: Sequence[str], table: str
) -> dict[str, StructType]:
    """Return the schemas of ``table`` and its rejects table, in that order, keyed by table name."""
    return {
        table: StructType([parsed_df.schema[name] for name in columns]),
        get_rejects_table_name(table): StructType(
            [parsed_df.schema["relative_path"], parsed_df.schema["rejected"]]
        ),
    }


def write_staged_outputs(
    parsed_df: DataFrame, columns: Sequence[str], table: str
) -> list[StagedOutput]:
    """Write the accepted ``columns`` and the rejects to staging directories that no table references yet."""
    folder = new_table_path(parsed_df.sparkSession, table)
    is_rejected = col("rejected").isNotNull()
    path_cols = (
        []
        if "relative_path" in columns
        else [when(is_rejected, col("relative_path")).alias("relative_path")]
    )
    output_df = parsed_df.select(
        *map(as_column, columns),
        *path_cols,
        "rejected",
        is_rejected.alias("is_rejected"),
    )
    output_df.write.partitionBy("is_rejected").parquet(folder)
    return [
        StagedOutput(name, f"{folder}/is_rejected={partition_value}", schema)
        for (name, schema), partition_value in zip(
            get_output_schemas(parsed_df, columns, table).items(), ("false", "true")
        )
    ]


def replace_table_and_rejects(
    parsed_df: DataFrame, columns: Sequence[str], table: str
) -> LoadReport:
    """Replace ``table`` with the valid records and its rejects table with the invalid ones."""
    spark = parsed_df.sparkSession
    for staged in write_staged_outputs(parsed_df, columns, table):
        set_table_location(spark, staged.table, staged.folder, staged.schema)
    return LoadReport(
        table,
        spark.table(table).count(),
        spark.table(get_rejects_table_name(table)).count(),
    )

"""Manage external tables in the session catalog.

Replacement data is always written to a new directory, and the table location is updated only after the write
completes. Readers therefore see either the old rows or the new ones, a failed write leaves the table unchanged, and a
table can be overwritten by a query that reads from it. Only ``PartitionWriter`` deletes files, and only those it
wrote; other superseded directories are left to the storage retention policy. A single writer per table is assumed.
"""

from __future__ import annotations

import json
import posixpath
from collections import deque
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit
from pyspark.sql.types import StructType

from emberline import storage
from emberline.functions.columns import as_column
from emberline.functions.sql_text import quote_name, quote_table, sql_literal
from emberline.session import (
    checkpoint_dataframe,
    run_in_parallel,
    get_shared_root,
    get_shuffle_partitions,
    unique_name,
)

DATABASE_SETTING = "spark.emberline.database"


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create a database in the shared directory if it does not already exist, and return its name."""
    if not spark.catalog.databaseExists(name):
        location = sql_literal(f"{get_shared_root(spark)}/{name}.db")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {location}"
        )
    return name


def create_unique_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named database for a run that builds its tables from scratch."""
    return ensure_database(spark, unique_name(prefix))


def get_output_table_name(spark: SparkSession, name: str) -> str:
    """Return the qualified name of a job's output table in the database set by ``spark.emberline.database``."""
    return f"{ensure_database(spark, spark.conf.get(DATABASE_SETTING, 'emberline'))}.{name}"


def _describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)} AS JSON").collect()[0][
            0
        ]
    )


def get_table_metadata(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the metadata that ``set_table_metadata`` stored in the table properties."""
    return json.loads(
        _describe_table(spark, table)
        .get("table_properties", {})
        .get("emberline.notes", "{}")
    )


def set_table_metadata(
    spark: SparkSession, table: str, metadata: dict[str, Any]
) -> None:
    json_literal = sql_literal(json.dumps(metadata))
    spark.sql(
        f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ('emberline.notes' = {json_literal})"
    )


def _get_table_root(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{name}"


def new_table_path(spark: SparkSession, table: str) -> str:
    """Return a unique data directory path for ``table`` under its database location."""
    return f"{_get_table_root(spark, table)}/{unique_name('contents')}"


def create_table(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: StructType,
    *,
    source: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Create an external table located at ``folder``. Fails if the table already exists."""
    partition_clause = (
        f"PARTITIONED BY ({quote_name(partition_by)})" if partition_by else ""
    )
    storage.make_folder(folder)
    spark.sql(
        f"CREATE TABLE {quote_table(table)} ({schema.toNullable().toDDL()}) "
        f"USING {source} {partition_clause} LOCATION {sql_literal(folder)}"
    )


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, partition_by: str | None = None
) -> str:
    """Create an empty ``table`` if it is missing, and return its location. New tables never reuse a directory."""
    if spark.catalog.tableExists(table):
        return _describe_table(spark, table)["location"]
    folder = new_table_path(spark, table)
    create_table(spark, table, folder, schema, partition_by=partition_by)
    return folder


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog without deleting its data files."""
    if not spark.catalog.tableExists(table):
        return
    if _describe_table(spark, table)["type"] != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; dropping it would delete data"
        )
    spark.sql(f"DROP TABLE {quote_table(table)}")


def set_table_location(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: StructType,
    source: str = "parquet",
) -> None:
    """Point ``table`` at the files in ``folder``. This is atomic unless the schema, format or partitioning changes.

    The catalog cannot apply those changes atomically. In that case, the new table is created as ``<table>_incoming``
    before the old one is dropped, so at least one of them survives a crash at any point.
    """
    if not spark.catalog.tableExists(table):
        create_table(spark, table, folder, schema, source=source)
        return
    table_info = _describe_table(spark, table)
    same_storage = table_info.get("provider") == source and not table_info.get(
        "partition_columns"
    )
    if (
        same_storage
        and spark.table(table).schema.simpleString() == schema.simpleString()
    ):
        storage.make_folder(folder)
        spark.sql(
            f"ALTER TABLE {quote_table(table)} SET LOCATION {sql_literal(folder)}"
        )
        return
    staging_table = f"{table}_incoming"
    drop_table(spark, staging_table)
    create_table(spark, staging_table, folder, schema, source=source)
    drop_table(spark, table)
    spark.sql(
        f"ALTER TABLE {quote_table(staging_table)} RENAME TO {quote_table(table)}"
    )


def set_partition_location(
    spark: SparkSession, table: str, column: str, value: str, folder: str
) -> None:
    """Point a partition at the files in ``folder``, adding the partition if it does not exist."""
    partition_spec = f"PARTITION ({quote_name(column)} = {sql_literal(value)})"
    storage.make_folder(folder)
    spark.sql(
        f"ALTER TABLE {quote_table(table)} ADD IF NOT EXISTS {partition_spec} LOCATION {sql_literal(folder)}"
    )
    spark.sql(
        f"ALTER TABLE {quote_table(table)} {partition_spec} SET LOCATION {sql_literal(folder)}"
    )


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace ``table`` with the contents of ``df``, and return a DataFrame that reads the table."""
    spark = df.sparkSession
    folder = new_table_path(spark, table)
    df.write.parquet(folder)
    set_table_location(spark, table, folder, df.schema)
    return spark.table(table)


class PartitionWriter:
    """Repeatedly overwrites partitions of a table and cleans up the superseded directories it wrote.

    A superseded directory is deleted ``keep_writes`` writes later, which gives in-flight readers time to finish.
    Directories from previous runs are never deleted.
    """

    def __init__(self, table: str, column: str, keep_writes: int = 10) -> None:
        self.table = table
        self.column = column
        self._keep_writes = keep_writes
        self._current: dict[str, storage.ScratchFolder] = {}
        self._superseded: deque[dict[str, storage.ScratchFolder]] = deque()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. The partition column must not contain nulls."""
        spark = df.sparkSession
        table = quote_table(self.table)
        scratch_folder = storage.ScratchFolder(
            _get_table_root(spark, self.table), "contents"
        )
        folder = scratch_folder.path
        df.repartition(get_shuffle_partitions(spark), self.column).write.partitionBy(
            self.column
        ).parquet(folder)
        partition_paths = {
            name: f"{folder}/{name}"
            for name in storage.list_names(folder)
            if name.startswith(self.column)
        }
        existing_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
        }

        def build_partition_clause(name: str, keyword: str) -> str:
            value = sql_literal(unquote(name.partition("=")[2]))
            return f"PARTITION ({quote_name(self.column)} = {value}) {keyword} {sql_literal(partition_paths[name])}"

        if add_clauses := [
            build_partition_clause(name, "LOCATION")
            for name in partition_paths.keys() - existing_partitions
        ]:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
        alter_statements = [
            f"ALTER TABLE {table} {build_partition_clause(name, 'SET LOCATION')}"
            for name in partition_paths.keys() & existing_partitions
        ]
        run_in_parallel(spark, spark.sql, alter_statements)
        self._retire(dict.fromkeys(partition_paths, scratch_folder))

    def _retire(self, new_folders: Mapping[str, storage.ScratchFolder]) -> None:
        self._superseded.append(
            {name: self._current[name] for name in new_folders if name in self._current}
        )
        self._current.update(new_folders)
        while len(self._superseded) > self._keep_writes:
            for partition, folder in self._superseded.popleft().items():
                is_last_partition = (
                    sum(
                        name.startswith(self.column)
                        for name in storage.list_names(folder.path)
                    )
                    == 1
                )
                folder.remove(None if is_last_partition else partition)


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name and creating the table if it does not exist."""
    ensure_table(df.sparkSession, table, df.schema)
    df.select(*map(as_column, df.sparkSession.table(table).columns)).write.insertInto(
        table
    )


def fan_out(
    df: DataFrame,
    columns_by_table: Mapping[str, Sequence[str]],
    batch: Sequence[str] = (),
) -> DataFrame:
    """Append the same rows to multiple tables, selecting the configured columns for each.

    ``batch`` lists the columns that identify a batch. All batches are checkpointed together and appended in a single
    write per table. Returns ``rows_added`` per ``table`` and batch.
    """
    checkpointed_df = checkpoint_dataframe(df)

    def append_to_table(table: str) -> None:
        append_table(checkpointed_df.select(*columns_by_table[table]), table)

    run_in_parallel(df.sparkSession, append_to_table, columns_by_table)
    counts = checkpointed_df.groupBy(*batch).agg(count("*").alias("rows_added"))
    return counts.select(
        explode(lit(list(columns_by_table))).alias("table"), *counts.columns
    )


def replace_table_from_query(spark: SparkSession, query: str, table: str) -> DataFrame:
    """Replace ``table`` with the result of a SQL query, which may read from the table itself."""
    return replace_table(spark.sql(query), table)


def replace_table_from_pandas(
    spark: SparkSession, pandas_df: pd.DataFrame, table: str
) -> DataFrame:
    """Replace ``table`` with a pandas DataFrame, inferring the schema from it."""
    return replace_table(spark.createDataFrame(pandas_df), table)

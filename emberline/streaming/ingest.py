"""Incremental file ingestion. Each file in a folder is tracked by path and loaded exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from emberline.sources.delimited import CsvLayout, parse_csv
from emberline.sources.files import create_file_stream_reader
from emberline.sources.lines import read_lines
from emberline.sources.rejects import get_output_schemas, write_staged_outputs
from emberline.sources.tables import drop_table, ensure_table, set_partition_location
from emberline.streaming.sinks import append_stream, stream_writer

LOAD_NO_COLUMN = "load_no"


def load_new_parquet(
    spark: SparkSession, folder: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append new Parquet files to ``table``. If the table does not exist, infer its schema from the files."""
    reference_df = (
        spark.table(table)
        if spark.catalog.tableExists(table)
        else spark.read.parquet(folder)
    )
    return append_stream(
        create_file_stream_reader(spark).schema(reference_df.schema).parquet(folder),
        table,
        interval,
    )


def load_new_csv(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows from new CSV files, with their ``relative_path``, and write invalid rows to the rejects table.

    Each micro-batch is written to its own ``load_no`` partition in both tables, so replaying a batch is idempotent.
    """
    parsed_df = parse_csv(
        read_lines(spark, folder, skip_header=layout.header, stream=True), layout
    )
    columns = [*layout.fields, "relative_path"]
    is_initial_load = not spark.catalog.tableExists(table)
    locations = {}
    for name, schema in get_output_schemas(parsed_df, columns, table).items():
        if is_initial_load:
            drop_table(spark, name)
        locations[name] = ensure_table(
            spark,
            name,
            StructType([*schema, StructField(LOAD_NO_COLUMN, LongType())]),
            LOAD_NO_COLUMN,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for output in write_staged_outputs(batch_df, columns, table):
            set_partition_location(
                spark, output.table, LOAD_NO_COLUMN, str(batch_id), output.folder
            )

    return (
        stream_writer(parsed_df, locations[table], interval)
        .foreachBatch(write_batch)
        .start()
    )

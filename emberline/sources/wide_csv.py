"""Export and read grouped daily time series as wide CSV files, with one row per day and one column per member."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from emberline import storage
from emberline.functions.columns import all_not_null
from emberline.operators.panels import Panel
from emberline.session import materialize, ship_library
from emberline.sources.files import write_files
from emberline.sources.tables import new_table_path, set_table_location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CELLS_PER_BATCH = 2**17


def export_wide(df: DataFrame, panel: Panel, table: str) -> str:
    """Write one CSV per group to a new directory, register the files as ``table``, and return the directory.

    Each file has the group in its first column and a single header row, regardless of the number of members. Lines are
    formatted in parallel across the cluster and then streamed to the file, so no task holds a whole file in memory.
    """
    spark = df.sparkSession
    column_names = [panel.group, panel.member, panel.day, panel.value]
    long_df = materialize(
        df.filter(all_not_null(*column_names))
        .select(*column_names)
        .toDF("group", "member", "day", "value")
    )
    group_members = long_df.groupBy("group").agg(
        sort_array(collect_set("member")).alias("members")
    )
    header_fields = [
        _quote_csv_value(lit(panel.group)),
        _quote_csv_value(lit(panel.day)),
        transform("members", _quote_csv_value),
    ]
    headers = group_members.select(
        "group", lit(None).alias("day"), concat_ws(",", *header_fields).alias("line")
    )

    member_positions = group_members.select(
        "group",
        size("members").alias("width"),
        posexplode("members").alias("place", "member"),
    )
    sorted_cells = sort_array(collect_list(struct("place", "value"))).alias("filled")
    daily_df = (
        long_df.join(member_positions, ["group", "member"])
        .groupBy("group", "day", "width")
        .agg(sorted_cells)
    )
    leading_commas = "repeat(',', cell.place - coalesce(get(filled, n - 1).place, -1))"
    values = expr(
        f"transform(filled, (cell, n) -> {leading_commas} || string(cell.value))"
    )
    trailing_commas = expr("repeat(',', width - 1 - element_at(filled, -1).place)")
    line = concat_ws(
        "",
        _quote_csv_value(col("group")),
        lit(","),
        col("day").cast("string"),
        values,
        trailing_commas,
    )

    lines = headers.union(daily_df.select("group", "day", line))
    file_chunks = lines.select(
        _group_file_name(col("group")),
        "day",
        concat("line", lit("\n")).alias("content"),
    )
    folder = new_table_path(spark, table)
    write_files(file_chunks, folder, order_by="day")
    set_table_location(
        spark,
        table,
        folder,
        StructType.fromDDL(_BINARY_FILE_SCHEMA),
        source="binaryFile",
    )
    return folder


def _quote_csv_value(value: Column) -> Column:
    return concat(
        lit('"'), replace(value.cast("string"), lit('"'), lit('""')), lit('"')
    )


def _group_file_name(group: Column) -> Column:
    """Build a readable, filesystem-safe file name that is unique per group."""
    slug = substring(regexp_replace(group.cast("string"), "[^A-Za-z0-9]+", "_"), 1, 80)
    return format_string("%s-%s.csv", md5(group.cast("string")), slug).alias(
        "relative_path"
    )


def read_wide(spark: SparkSession, table: str, panel: Panel) -> DataFrame:
    """Unpivot a wide export to one row per cell. Empty cells become null; group and member are read as strings."""
    ship_library(spark)
    column_names = [panel.group, panel.day, panel.member, panel.value]

    def unpivot_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = storage.resolve_filesystem(path)
            with io.TextIOWrapper(
                filesystem.open_input_stream(fs_path), "utf-8", newline=""
            ) as file:
                reader = csv.reader(file)
                members = next(reader)[2:]
                while rows := list(
                    islice(reader, _CELLS_PER_BATCH // len(members) + 1)
                ):
                    row_indices = np.repeat(np.arange(len(rows)), len(members))
                    groups, days = (
                        pa.array([row[col_index] for row in rows]).take(row_indices)
                        for col_index in (0, 1)
                    )
                    values = pa.array(
                        [cell or None for row in rows for cell in row[2:]]
                    ).cast(pa.float64())
                    yield pa.record_batch(
                        [groups, days.cast(pa.date32()), members * len(rows), values],
                        column_names,
                    )

    schema = f"{panel.group} string, {panel.day} date, {panel.member} string, {panel.value} double"
    return spark.table(table).select("path").mapInArrow(unpivot_files, schema)

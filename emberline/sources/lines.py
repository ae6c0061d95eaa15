"""Read text as rows of ``relative_path`` and ``line``, the input format of the CSV, fixed-width and JSON parsers.

Lines end in LF or CRLF; the final line terminator is optional. Empty lines contain no record and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    when,
    xxhash64,
)

from emberline.session import ship_library
from emberline.sources.files import create_file_stream_reader, relative_input_path

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _strip_carriage_return(line_col: str) -> Column:
    return when(
        col(line_col).endswith("\r"), left(line_col, length(line_col) - 1)
    ).otherwise(col(line_col))


def _flag_first_lines(file_hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first line of each file split. Tasks read splits sequentially, so a hash change marks a new one."""
    previous_hash = None
    for batch in file_hashes:
        hashes = batch.to_numpy()
        yield pa.array(np.append(hashes[0] != previous_hash, hashes[1:] != hashes[:-1]))
        previous_hash = hashes[-1]


def read_lines(
    spark: SparkSession, folder: str, *, skip_header: bool = False, stream: bool = False
) -> DataFrame:
    """Read the lines of all files under ``folder``, compressed or not, without loading whole files into memory.

    ``skip_header`` drops exactly the first line of each file, even if that line is empty.
    """
    raw_df = (
        (create_file_stream_reader(spark) if stream else spark.read)
        .options(**_READ_OPTIONS)
        .text(folder)
    )
    is_header = lit(False)
    if skip_header:
        ship_library(spark)
        block_start = col("_metadata.file_block_start")
        # Marking the UDF nondeterministic prevents filter pushdown below it, so it sees every line.
        first_line_udf = arrow_udf(_flag_first_lines, "boolean").asNondeterministic()
        is_header = first_line_udf(xxhash64("_metadata.file_path", block_start)) & (
            block_start == 0
        )
    lines = raw_df.select(
        relative_input_path(folder).alias("relative_path"),
        "value",
        is_header.alias("is_header"),
    )
    data_lines = lines.filter(~col("is_header") & ~col("value").isin("", "\r"))
    return data_lines.select(
        "relative_path", _strip_carriage_return("value").alias("line")
    )


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first line of each non-empty file under ``folder``."""
    first_splits = (
        spark.read.options(**_READ_OPTIONS)
        .text(folder)
        .filter(col("_metadata.file_block_start") == 0)
    )
    numbered_lines = first_splits.select(
        relative_input_path(folder).alias("relative_path"),
        "value",
        monotonically_increasing_id().alias("position"),
    )
    first_lines = numbered_lines.groupBy("relative_path").agg(
        min_by("value", "position").alias("value")
    )
    return first_lines.select(
        "relative_path", _strip_carriage_return("value").alias("line")
    )


def split_lines(files: DataFrame, *, skip_header: bool = False) -> DataFrame:
    """Split a DataFrame of files, with ``relative_path`` and text ``content`` columns, into one row per line."""
    lines = files.select(
        "relative_path", posexplode(split("content", "\n")).alias("position", "value")
    )
    data_lines = lines.filter(
        (col("position") >= int(skip_header)) & ~col("value").isin("", "\r")
    )
    return data_lines.select(
        "relative_path", _strip_carriage_return("value").alias("line")
    )

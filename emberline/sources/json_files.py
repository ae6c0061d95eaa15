"""Load schemaless JSON, storing each record in a single variant column, ``record``.

JSON objects may contain duplicate keys, in which case the last value is used. Spark only allows this with a session
setting that it reads at query execution time, so these readers enable the setting and do not restore it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when

from emberline.functions.columns import expand_struct_once
from emberline.functions.variant import (
    count_object_fields,
    parse_json,
    parse_json_records,
)
from emberline.sources.files import list_files, relative_input_path
from emberline.sources.rejects import LoadReport, replace_table_and_rejects


def _with_parsed_column(df: DataFrame, parsed_col: Column) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", expand_struct_once(struct(parsed_col.alias("_parsed"))))


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` text into rows of ``relative_path``, ``record_no``, ``record`` and ``rejected``.

    A top-level array produces one record per element, numbered from 0; any other value produces one record. An invalid
    or empty file produces a single row with its raw text in ``rejected``.
    """
    parsed_df = _with_parsed_column(files, parse_json_records("content")).select(
        "relative_path",
        coalesce("_parsed", array(lit(None).cast("variant"))).alias("records"),
        when(col("_parsed").isNull(), col("content")).alias("rejected"),
    )
    return parsed_df.select(
        "relative_path", posexplode("records").alias("record_no", "record"), "rejected"
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Return ``relative_path`` and ``record`` for each line that contains a single JSON object."""
    objects_df = _with_parsed_column(lines, parse_json("line")).filter(
        count_object_fields("_parsed").isNotNull()
    )
    return objects_df.select("relative_path", col("_parsed").alias("record"))


def load_json(spark: SparkSession, folder: str, table: str) -> LoadReport:
    """Replace ``table`` with the JSON records in ``folder``, and write invalid and empty files to its rejects table.

    Each file is validated as a whole, so its full text is held in memory by a single task.
    """
    raw_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = raw_df.select(
        relative_input_path(folder).alias("relative_path"),
        col("value").alias("content"),
    )
    # The text source skips both empty and hidden files, so list the non-hidden empty files separately.
    empty_files = list_files(spark, folder).filter(
        (col("size_bytes") == 0) & ~col("relative_path").rlike("(^|/)[._]")
    )
    parsed_df = parse_json_files(
        files.union(empty_files.select("relative_path", lit("")))
    )
    return replace_table_and_rejects(
        parsed_df, ["relative_path", "record_no", "record"], table
    )

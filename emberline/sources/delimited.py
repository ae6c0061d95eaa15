"""Load CSV files with an explicit or inferred schema.

Each record is a single line. Fields may be enclosed in double quotes, and embedded quotes are escaped by doubling.
Empty fields are read as null, and strings are preserved verbatim.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, from_csv, when

from emberline.functions.columns import expand_struct_once
from emberline.functions.conversion import try_cast_strict
from emberline.session import materialize
from emberline.sources.lines import read_first_lines, read_lines
from emberline.sources.rejects import LoadReport, replace_table_and_rejects
from emberline.sources.tables import replace_table


@dataclass(frozen=True)
class CsvLayout:
    """CSV schema and options. ``fields`` maps column names to Spark types in file order; header names are ignored."""

    fields: Mapping[str, str]
    separator: str = ","
    header: bool = True
    null_token: str = ""


def _split_fields(
    lines: DataFrame, num_fields: int, separator: str, null_token: str
) -> tuple[DataFrame, list[Column]]:
    """Add one string column per field, plus ``_miscounted``, which is null if the line has ``num_fields`` fields."""
    field_names = [f"_field_{position}" for position in range(num_fields)]
    options = {
        "sep": separator,
        "escape": '"',
        "nullValue": null_token,
        "emptyValue": null_token,
        "columnNameOfCorruptRecord": "_miscounted",
    }
    fields = from_csv(
        "line",
        ", ".join(f"{name} string" for name in [*field_names, "_miscounted"]),
        options,
    )
    return lines.select("*", expand_struct_once(fields)), [
        col(name) for name in field_names
    ]


def parse_csv(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line into the layout's columns, plus ``relative_path`` and ``rejected``.

    The entire line is rejected if it has the wrong number of fields or any field cannot be cast to its type.
    """
    fields_df, raw_cols = _split_fields(
        lines, len(layout.fields), layout.separator, layout.null_token
    )
    typed_cols = [
        try_cast_strict(raw_col, data_type)
        for raw_col, data_type in zip(raw_cols, layout.fields.values())
    ]
    is_malformed = col("_miscounted").isNotNull()
    for raw_col, typed_col in zip(raw_cols, typed_cols):
        if typed_col is not raw_col:
            is_malformed |= raw_col.isNotNull() & typed_col.isNull()
    output_cols = [
        typed_col.alias(name) for typed_col, name in zip(typed_cols, layout.fields)
    ]
    return fields_df.select(
        *output_cols, "relative_path", when(is_malformed, col("line")).alias("rejected")
    )


def load_csv(
    spark: SparkSession, folder: str, layout: CsvLayout, table: str
) -> LoadReport:
    """Replace ``table`` with the valid CSV records in ``folder``, and write malformed lines to its rejects table."""
    parsed_df = parse_csv(read_lines(spark, folder, skip_header=layout.header), layout)
    return replace_table_and_rejects(parsed_df, list(layout.fields), table)


def load_csv_inferred(
    spark: SparkSession, folder: str, table: str, separator: str = ","
) -> DataFrame:
    """Replace ``table`` with the CSV files in ``folder``, inferring their schema, and return the table.

    Column names come from the most common header, with spaces replaced by underscores. Files with a different header
    and lines with a different field count are skipped. Type inference scans every value instead of sampling, so a
    single fractional value widens an integer column to double.
    """
    headers = materialize(read_first_lines(spark, folder))
    most_common_header = (
        headers.filter(col("line") != "")
        .groupBy("line")
        .count()
        .orderBy(desc("count"), "line")
        .first()
    )
    if most_common_header is None:
        raise FileNotFoundError(f"No file in {folder} has a header")
    column_names = _normalize_column_names(
        next(csv.reader([most_common_header.line], delimiter=separator))
    )

    mismatched_files = headers.filter(col("line") != most_common_header.line).select(
        "relative_path"
    )
    lines = read_lines(spark, folder, skip_header=True).join(
        mismatched_files, "relative_path", "left_anti"
    )
    fields_df, raw_cols = _split_fields(lines, len(column_names), separator, "")
    valid_df = fields_df.filter(col("_miscounted").isNull())
    data_types = valid_df.agg(*map(_infer_column_type, raw_cols)).first()
    typed_cols = [
        try_cast_strict(raw_col, data_type).alias(name)
        for raw_col, data_type, name in zip(raw_cols, data_types, column_names)
    ]
    return replace_table(valid_df.select(*typed_cols), table)


def _infer_column_type(text: Column) -> Column:
    non_null_count = count(text)
    return (
        when(non_null_count == 0, "string")
        .when(count(try_cast_strict(text, "bigint")) == non_null_count, "bigint")
        .when(count(try_cast_strict(text, "double")) == non_null_count, "double")
        .otherwise("string")
    )


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Replace spaces in header names with underscores, and suffix empty or duplicate names with their position."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header, start=1):
        name = raw_name.replace(" ", "_")
        while not name or name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())

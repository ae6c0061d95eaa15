"""Helpers for parsing semi-structured data into Spark variants and extracting fields by JSON path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    nullif,
    octet_length,
    raise_error,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

from emberline.functions.columns import as_column

_END_SENTINEL = "end of the JSON text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON text below this size cannot exceed Spark's variant size limit.
_SAFE_VARIANT_BYTES = 8 * 2**20


def parse_json(text: Column | str) -> Column:
    """Parse a string into a variant, returning null unless it contains exactly one JSON value.

    Spark stops parsing after the first value, so it would accept ``{"a": 1} junk``. To detect trailing content, the
    input is parsed as the first element of an array that ends with a sentinel.
    """
    wrapped = try_parse_json(
        concat(lit("["), as_column(text), lit(f',"{_END_SENTINEL}"]'))
    )
    validated = F.filter(
        array(extract_array(wrapped, "$")),
        lambda parts: (array_size(parts) == 2)
        & (extract_text(get(parts, 1), "$") == _END_SENTINEL),
    )
    return get(get(validated, 0), 0)


def parse_json_records(text: Column | str) -> Column:
    """Parse JSON into an array of variants: one per top-level array element, or one for a non-array value.

    Invalid JSON returns null. The top-level array is never stored as a single variant, so Spark's size limit applies
    only to its elements. An oversized element raises an error rather than being treated as invalid JSON.
    """
    text = as_column(text)
    is_array = ltrim(text, lit(" \t\r\n")).startswith("[")
    array_json = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    wrapped = concat(lit("["), array_json, lit(f',["{_END_SENTINEL}"]]'))

    def is_single_value(parts: Column) -> Column:
        has_sentinel = (array_size(parts) == 2) & (
            get(get(parts, 1), 0).try_cast("string") == _END_SENTINEL
        )
        return has_sentinel & (is_array | (array_size(get(parts, 0)) == 1))

    def parse_as(element_type: str) -> Column:
        parsed = from_json(
            wrapped, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS
        )
        return get(get(F.filter(array(parsed), is_single_value), 0), 0)

    is_too_large = (octet_length(text) > _SAFE_VARIANT_BYTES) & parse_as(
        "string"
    ).isNotNull()
    return coalesce(
        parse_as("variant"),
        when(is_too_large, raise_error("A JSON record is too large to store")),
    )


def extract_text(value: Column | str, path: str) -> Column:
    """Extract a field as a string (strings unquoted, numbers at full precision), or null if missing or JSON null."""
    return try_variant_get(value, path, "string")


def extract_json(value: Column | str, path: str) -> Column:
    """Extract a field as a JSON string, or null if it is missing or JSON null."""
    return nullif(to_json(try_variant_get(value, path, "variant")), lit("null"))


def extract_array(value: Column | str, path: str) -> Column:
    """Extract a field as an array of variants, or null if it is not an array."""
    return try_variant_get(value, path, "array<variant>")


def count_object_fields(value: Column | str) -> Column:
    """Count an object's fields, returning null if the value is not an object."""
    return array_size(map_keys(try_variant_get(value, "$", "map<string,variant>")))


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, omitting null fields."""
    return to_json(struct(*map(as_column, columns)), {"ignoreNullFields": "true"})


def row_to_variant(columns: Sequence[str]) -> Column:
    """Combine the given columns into a variant object, preserving their types."""
    return to_variant_object(struct(*map(as_column, columns)))

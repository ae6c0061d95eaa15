"""Strict casts from strings to typed values.

Spark's casts are too lenient for validating data files: they accept ``'1d'`` as a double, ``'2024'`` as a date and
``'1.5'`` as a decimal with scale 0. These functions accept only well-formed values and return null otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import when

_NUMBER_PATTERN = r"(?i)\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_PATTERNS_BY_TYPE = {
    "float": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}",
}
_ISO_TIMESTAMP_PATTERN = _DATE_PATTERN + r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the given Spark type, returning null for malformed values."""
    if data_type in _PATTERNS_BY_TYPE:
        return _cast_if_matches(text, _PATTERNS_BY_TYPE[data_type], data_type)
    if decimal_match := re.fullmatch(r"decimal\(\d+, ?(\d+)\)", data_type):
        return _cast_if_matches(
            text, rf"\s*[+-]?\d*(\.\d{{0,{decimal_match[1]}}}0*)?\s*", data_type
        )
    return text if data_type == "string" else text.try_cast(data_type)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp without a time zone, returning null for any other input."""
    return _cast_if_matches(text, _ISO_TIMESTAMP_PATTERN, "timestamp_ntz")

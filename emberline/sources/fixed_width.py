"""Parse fixed-width text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, substring, trim

from emberline.functions.conversion import try_cast_strict
from emberline.functions.numeric import finite_or_null


class ColumnSpec(NamedTuple):
    """A fixed-width column spanning zero-based code point offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: int
    end: int
    data_type: str = "string"


def parse_fixed_width(
    lines: DataFrame, column_specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Parse lines into ``relative_path`` and one trimmed, typed column per spec, skipping lines with only spaces.

    A field that extends past the end of the line is truncated. Empty fields and failed casts become null, and the row
    is kept.
    """

    def parse_field(spec: ColumnSpec) -> Column:
        text = nullif(
            trim(substring("line", spec.start + 1, spec.end - spec.start)), lit("")
        )
        value = try_cast_strict(text, spec.data_type)
        return (
            finite_or_null(value) if spec.data_type in ("float", "double") else value
        ).alias(spec.name)

    return lines.filter(trim("line") != "").select(
        "relative_path", *map(parse_field, column_specs)
    )

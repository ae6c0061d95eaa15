"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Mapping

# Escape dollar signs because Spark substitutes ${name} variables in SQL text, even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of ``database.table``."""
    return ".".join(quote_name(part) for part in name.split("."))


def sql_literal(value: str | float | None) -> str:
    """Format a string, double or null as a SQL literal that round-trips exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    return f"double('{float(value)!r}')"


def build_schema_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(
        f"{quote_name(name)} {data_type}" for name, data_type in fields.items()
    )

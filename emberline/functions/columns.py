"""Helpers for column references, predicates and projections."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline

from emberline.functions.sql_text import quote_name


def as_column(column: Column | str) -> Column:
    """Return a Column unchanged, or resolve a string as a literal column name, including any dots and spaces."""
    return col(quote_name(column)) if isinstance(column, str) else column


def all_not_null(*columns: Column | str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, [as_column(column).isNotNull() for column in columns])


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns in a ``select``, evaluating the struct only once per row.

    When Spark pushes a filter below a projection, it inlines the projected expression at every reference, which
    repeats expensive work such as parsing. Wrapping the struct in a generator prevents that pushdown.
    """
    return inline(array(struct))

"""Parsing of integer-encoded dates and times, and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    datediff,
    dayofmonth,
    last_day,
    lit,
    timestamp_add,
    when,
)

from emberline.functions.columns import as_column

_REFERENCE_DATE = dt.date(2000, 1, 1)


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def int_to_date(column: Column | str) -> Column:
    """Convert an eight-digit ``yyyymmdd`` integer to a date without string parsing. Invalid dates return null."""
    encoded = as_column(column)
    year = _int_divide(encoded, 10_000)
    month = _int_divide(encoded, 100) % 100
    day = encoded % 100
    month_start = add_months(
        lit(_REFERENCE_DATE),
        ((year - _REFERENCE_DATE.year) * 12 + month - 1).cast("int"),
    )
    in_range = (
        encoded.between(10_000_101, 99_991_231) & month.between(1, 12) & (day >= 1)
    )
    in_month = (day <= 28) | (day <= dayofmonth(last_day(month_start)))
    return when(in_range & in_month, date_add(month_start, (day - 1).cast("int")))


def int_to_time_ms(column: Column | str) -> Column:
    """Convert an ``HHMMSSmmm`` integer to milliseconds since midnight. Invalid times return null."""
    encoded = as_column(column)
    hours = _int_divide(encoded, 10_000_000)
    minutes = _int_divide(encoded, 100_000) % 100
    millis = encoded % 100_000
    is_valid = (encoded >= 0) & (hours < 24) & (minutes < 60) & (millis < 60_000)
    return when(is_valid, (hours * 60 + minutes) * 60_000 + millis)


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed between two dates. For example, 31 January to 1 February is 1."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def days_until(column: Column | str, as_of: dt.date) -> Column:
    """Return the number of days from a date to ``as_of``, negative for dates after ``as_of``."""
    return datediff(lit(as_of), as_column(column))


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret a datetime in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_seconds(start: dt.datetime, seconds: Column | str) -> Column:
    """Add seconds to ``start``, ignoring time zones and daylight saving time."""
    return timestamp_add("SECOND", as_column(seconds), timestamp_ntz_literal(start))

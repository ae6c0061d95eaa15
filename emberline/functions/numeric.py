"""Numeric expressions that return null instead of raising on invalid values."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

from emberline.functions.columns import as_column

# Numerator and denominator coefficients (highest degree first) of the three rational approximations to the inverse
# normal CDF, from Wichura, "Algorithm AS 241: the percentage points of the normal distribution", 1988.
_CENTRAL_COEFFS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def is_finite(column: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null. Supports pushdown."""
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(
        100 * as_column(part).cast("double"), as_column(total).cast("double")
    )


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def fahrenheit_to_celsius(column: Column | str) -> Column:
    return (as_column(column) - 32) * 5 / 9


def equal_width_bin(
    column: Column | str, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Return the zero-based index of a finite value's bin, using equal-width bins from ``low`` to ``high``.

    Out-of-range values are clamped to the first or last bin. If the range is empty or unknown, the only bin is 0.
    """
    if low is None or high is None or low == high:
        return when(is_finite(column), 0)
    position = (
        num_bins
        * (as_column(column).cast("double") - float(low))
        / (float(high) - float(low))
    )
    return when(
        is_finite(column),
        least(greatest(position, lit(0.0)), lit(num_bins - 1.0)).cast("int"),
    )


def bucket_label(
    column: Column | str,
    bounds: Sequence[float],
    labels: Sequence[str],
    *,
    default: str | None = None,
    inclusive: bool = True,
) -> Column:
    """Label each value by its bucket, given ascending upper bounds. Nulls and values past the last get ``default``.

    A value equal to a bound falls in that bound's bucket if ``inclusive``, otherwise in the next bucket.
    """
    if not bounds or len(bounds) != len(labels) or list(bounds) != sorted(bounds):
        raise ValueError("Give ascending bounds and one label for each")
    value = as_column(column)
    matches = [
        when(value <= bound if inclusive else value < bound, label)
        for bound, label in zip(bounds, labels)
    ]
    return coalesce(*matches, lit(default))


def has_multiple_values(column: Column) -> Column:
    """Aggregate: check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def pearson_corr(x: Column, y: Column) -> Column:
    """Aggregate: compute the Pearson correlation over non-null pairs, or null if either side is constant over them."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))
    clipped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return when(has_multiple_values(x) & has_multiple_values(y), clipped)


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, c: acc * x + c, poly[1:], lit(poly[0]))
        for poly in coefficients
    )
    return numerator / denominator


def normal_quantile(probability: Column | str) -> Column:
    """Compute the inverse standard normal CDF to 16 digits. The result is infinite at 0 and 1, null outside [0, 1]."""
    p = as_column(probability).cast("double")
    q = p - 0.5
    r = sqrt(-log(least(p, 1 - p)))
    tail = when(r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFS)
    )
    return (
        when(
            F.abs(q) <= 0.425, q * _evaluate_rational(0.180625 - q * q, _CENTRAL_COEFFS)
        )
        .when((p > 0) & (p < 1), signum(q) * tail)
        .when(p.between(0, 1), q * math.inf)
    )

"""Deterministic pseudorandom column expressions.

``F.rand(seed)`` depends on row order and partitioning, so task retries or a cluster resize can change its output. These
functions hash a seed and the row's key columns instead. Use different salts to get independent values for the same key.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_TOKEN_ALPHABET = string.ascii_letters + string.digits


def random_bits(keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return 64 pseudorandom bits. Sort by this column to randomize row order."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_uniform(
    keys: Sequence[str], seed: int, salt: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in ``[low, high)``."""
    return low + (high - low) * (
        shiftrightunsigned(random_bits(keys, seed, salt), 11) / float(2**53)
    )


def random_integer(
    keys: Sequence[Column | str], seed: int, salt: str, low: int, high: int
) -> Column:
    """Return a pseudorandom integer from ``low`` to ``high``, inclusive."""
    return (low + pmod(random_bits(keys, seed, salt), high - low + 1)).cast("int")


def random_token(keys: Sequence[str], seed: int, salt: str, length: int) -> Column:
    """Return an ASCII alphanumeric string. It is derived from the key, so it must not be used as a secret."""
    alphabet = lit(_TOKEN_ALPHABET)
    bits = random_bits(keys, seed, salt)
    char_positions = [
        random_integer([bits], i, salt, 1, len(_TOKEN_ALPHABET)) for i in range(length)
    ]
    return concat(*[substring(alphabet, position, 1) for position in char_positions])

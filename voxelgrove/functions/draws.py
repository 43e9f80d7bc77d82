"""Deterministic pseudo-random values derived from a hash of the row key.

A row gets the same value regardless of partitioning, row order or task
retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def uniform_draw(key_cols: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts give independent values."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(1 << _DOUBLE_BITS)

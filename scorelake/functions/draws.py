"""Deterministic, hash-based random values.

Each value is a hash of the seed and the row key. Unlike ``rand``, it does not depend on
partitioning and is stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def draw(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values.

    For a single bigint key the hash is bijective, so distinct keys never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def seeded_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(draw(salt, seed, *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)

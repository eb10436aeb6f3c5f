"""Repeatable pseudo-random draws from a seed and a key.

A draw depends on the seed and the key only, never on partitioning or row
order, so re-running a job (or recomputing a lost partition) draws the same
values.  ``F.rand`` does not have this property.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def key_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of (seed, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) spread evenly over keys, fixed by (seed, keys)."""
    return F.pmod(key_hash(seed, *keys), F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)

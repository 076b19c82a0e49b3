"""Deterministic pseudo-random values derived from a row's key.

Unlike ``rand``, they are stable across runs, partitionings and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

# P(X <= k) for Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def random_bits(key: Column, seed: int, salt: str) -> Column:
    """Hash a key to 64 random bits. Distinct integer keys never collide; different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def random_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)


def random_int_below(key: Column, limit: Column | int, seed: int, salt: str) -> Column:
    """Return a uniform random integer from 0 to ``limit - 1``."""
    return pmod(random_bits(key, seed, salt), lit(limit))


def bootstrap_count(uniform: Column) -> Column:
    """Map a uniform random value to a row's Poisson bootstrap count (Oza and Russell, 2001)."""
    counts = (
        when(uniform < cumulative_prob, count)
        for count, cumulative_prob in enumerate(_POISSON_CDF)
    )
    return coalesce(*counts, lit(len(_POISSON_CDF)))


def in_bootstrap(uniform: Column) -> Column:
    """Check whether :func:`bootstrap_count` is at least 1."""
    return uniform >= _POISSON_CDF[0]

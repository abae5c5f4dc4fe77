"""Deterministic pseudorandom values, computed by hashing a seed, a salt and a row key.

Unlike ``rand()``, they are stable across repartitioning and task retries. Different salts produce
independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(key: Column | str, salt: str, seed: int) -> Column:
    """Return a 64-bit hash for sorting keys in random order. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(key, salt, seed), 11) / float(2**53)


def uniform_index(
    key: Column | str, size: Column | int, salt: str, seed: int
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(random_sort_key(key, salt, seed), F.lit(size))

"""Deterministic pseudo-random values and holdout splits.

Random values are hashes of the row key, so they are stable across task retries, row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tallyworks.functions.numeric import as_column


def shuffle_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudo-random order."""
    return xxhash64(lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudo-random value in [0, 1)."""
    return shiftrightunsigned(shuffle_key(seed, *key_cols), 11) / float(1 << 53)


def uniform_int(upper_bound: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudo-random integer in [0, `upper_bound`)."""
    return pmod(shuffle_key(seed, *key_cols), lit(upper_bound))


def is_holdout_30(key: Column | str) -> Column:
    """Flag a reproducible 30% holdout set: keys ending in 7, 8 or 9."""
    return F.abs(as_column(key) % 10) >= 7


def is_holdout_25(key: Column | str) -> Column:
    """Flag a reproducible 25% holdout set: keys divisible by 4."""
    return as_column(key) % 4 == 0

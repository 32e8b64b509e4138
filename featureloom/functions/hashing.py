"""Deterministic pseudo-random values derived from a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so a retried task or a later run
produces the same value for the same key.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.columns import ColumnOrName, as_column

_FRACTION_BITS = 52


def seeded_hash(key: ColumnOrName, *seeds: int) -> Column:
    """Return a seeded 64-bit hash of the key."""
    return F.xxhash64(*(F.lit(seed).cast("long") for seed in seeds), as_column(key))


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Hash the key to a stable bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(seeded_hash(key), F.lit(num_buckets)).cast("int")


def uniform(key: ColumnOrName, *seeds: int) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(seeded_hash(key, *seeds), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def standard_normal(key: ColumnOrName, seed: int) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(key, seed, 0)))
    return radius * F.cos(math.tau * uniform(key, seed, 1))

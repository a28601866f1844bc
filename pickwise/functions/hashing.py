"""Repeatable, partition-independent row sampling.

A row is kept when the first eight hex digits of ``md5('<seed>:<key>')``, read
as an unsigned 32-bit integer, fall below ``fraction * 2^32``. The decision
depends only on the seed and the row key, so it is the same on any cluster
size, partitioning or row order, and a rerun keeps exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_fraction_key(seed: int, key: Column) -> Column:
    """The text that is hashed: ``'<seed>:'`` followed by the key as text."""
    return F.concat(F.lit(f"{seed}:"), key.cast("string"))


def seeded_unit_hash(seed: int, key: Column) -> Column:
    """Unsigned integer from the first 8 hex digits of the md5 of the seeded key."""
    return F.conv(F.substring(F.md5(hash_fraction_key(seed, key)), 1, 8), 16, 10).cast("bigint")


def keep_by_hash(seed: int, key: Column, fraction: float) -> Column:
    """True for rows in the sampled ``fraction``."""
    return seeded_unit_hash(seed, key) < F.lit(float(fraction) * TWO_POW_32)

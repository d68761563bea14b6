"""Deterministic pseudorandom values computed by hashing a seed and a row key.

Unlike ``rand()``, the values do not depend on partitioning or row order, so reruns and task
retries give the same result. ``salt`` gives independent random streams for the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(key_cols: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform_hash(key_cols: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(draw(key_cols, seed, salt), 11) / float(2**53)


def random_sort_key(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Build a sort key that orders rows by a seeded hash, breaking ties on the key columns."""
    return F.struct(draw(key_cols, seed, salt).alias("draw"), *key_cols)

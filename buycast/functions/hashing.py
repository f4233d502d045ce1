"""Deterministic, key-based sampling and bucketing.

Unlike `rand()`, a hash gives a row the same value regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash the `keys` columns to a uniformly distributed number in [0, 1)."""
    hashed = F.xxhash64(F.lit(seed).cast("long"), *keys)
    return F.shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def hash_bag(bag_count: int) -> Column:
    """Assign a bag by hashing `item_id`, which balances the bags regardless of id patterns."""
    return F.expr(f"CAST(pmod(xxhash64(item_id), {bag_count}) AS INT)")


def modulo_bag(bag_count: int) -> Column:
    """Assign a bag as `item_id` modulo `bag_count`. The result is never negative."""
    return F.expr(f"CAST(pmod(item_id, {bag_count}) AS INT)")

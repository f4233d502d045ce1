"""Executor memory budget for the training data cached by concurrent fits.

Data that exceeds memory spills to disk and is reread for every tree level or iteration. The session
config `spark.buycast.fitCacheBytes` overrides the total cache budget shared by all fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low
from threading import Condition

from pyspark.sql import SparkSession

FIT_CACHE_BYTES_CONF = "spark.buycast.fitCacheBytes"
# Leave the remaining storage memory for sorts and broadcasts.
CACHE_SHARE = 0.8

_reservations: list[int] = []
_reservations_changed = Condition()


def cache_limit(spark: SparkSession) -> int:
    """Return the total cache budget for concurrent fits, in bytes."""
    if configured_limit := spark.conf.get(FIT_CACHE_BYTES_CONF, None):
        return int(configured_limit)
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().values().toList()
    capacities = [memory_statuses.apply(i)._1() for i in range(memory_statuses.size())]
    # On a cluster, the list includes the driver, which runs no tasks.
    return int(CACHE_SHARE * median_low(capacities) * max(1, len(capacities) - 1))


@contextmanager
def reserve_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve `size` bytes of the cache budget, blocking until other threads release enough.

    A request larger than the whole budget proceeds once there are no other reservations.
    """
    limit = cache_limit(spark)
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reservations or sum(_reservations) + size <= limit
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(size)
            _reservations_changed.notify_all()

"""Spark session configuration, shuffle cleanup and concurrent job submission."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and cleanup settings for large runs; none of them affects results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregation state is never evicted, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
LARGE_STEP_BYTES = 16 * 2**20
CLEANUP_WAIT_SECONDS = 0.3
LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"

# Per-session stack of previous LEGACY_PARQUET_CONF values, one entry per active writer.
_previous_formats: dict[SparkSession, list[str]] = {}
_format_lock = Lock()


def build_session(
    app_name: str = "buycast",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def release_shuffle_files(spark: SparkSession, output_bytes: int) -> None:
    """Trigger cleanup of unreferenced shuffle files after a step with a large output.

    Spark only removes them after a JVM garbage collection, which may be 30 minutes away. Until
    then, shuffle files accumulate across steps. Small steps skip the cleanup to avoid the GC pause.
    """
    if output_bytes >= LARGE_STEP_BYTES:
        # Spark releases references to a finished plan after a delay, so one GC is not enough.
        for _ in range(2):
            time.sleep(CLEANUP_WAIT_SECONDS)
            spark._jvm.System.gc()


@contextmanager
def legacy_parquet_format(spark: SparkSession) -> Iterator[None]:
    """Temporarily write arrays of non-nullable elements as two-level Parquet lists.

    The default three-level encoding opens and closes a group per element, which is slow for wide
    rows. The setting is session-wide, so the last concurrent writer to exit restores it.
    """
    with _format_lock:
        _previous_formats.setdefault(spark, []).append(
            spark.conf.get(LEGACY_PARQUET_CONF)
        )
        spark.conf.set(LEGACY_PARQUET_CONF, "true")
    try:
        yield
    finally:
        with _format_lock:
            spark.conf.set(LEGACY_PARQUET_CONF, _previous_formats[spark].pop())
            if not _previous_formats[spark]:
                del _previous_formats[spark]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Model fitting runs a series of short Spark jobs with idle time between them; running independent
    fits concurrently keeps the executors busy.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

"""Helpers for running NumPy kernels on bounded-size slices of Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.llm.arrays import lengths_to_offsets, run_starts

# Intermediate arrays use roughly 50 times as much memory as the input text.
SLICE_BYTES = 2**19
ROW_BYTES = 256
COALESCED_BATCH_ROWS = 500_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    This does not affect results. By default, the JVM and the Python worker each hold several
    copies of a 64 MB batch per task.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "2000000")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `configure_small_batches` only to jobs that run inside the `with` block."""
    was_unset = spark.conf.get(BATCH_BYTES_CONF, None) is None
    configure_small_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BATCH_BYTES_CONF)


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_size` text bytes or list elements, never splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_BYTES)[:-1]
    for start, stop in pairwise([*run_starts(offsets // slice_size), len(values)]):
        yield slice(start, stop)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on slices of its input, sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_size):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def to_struct_array(fields: Mapping[str, Any]) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_kernel(
    kernel: Kernel,
    batches: Iterator[pa.RecordBatch],
    sized_by: str,
    slice_size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Apply `kernel` to each slice of each batch and yield its output as record batches."""
    for batch in batches:
        for row_slice in iter_slices(batch[sized_by], slice_size):
            yield pa.record_batch(dict(kernel(batch[row_slice])))


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_size: int = SLICE_BYTES
) -> DataFrame:
    """Apply `kernel` to slices sized by the `text` column. It may return any number of rows."""
    return df.mapInArrow(
        lambda batches: run_kernel(kernel, batches, "text", slice_size), schema
    )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches of narrow rows into batches of about `COALESCED_BATCH_ROWS` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= COALESCED_BATCH_ROWS:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)

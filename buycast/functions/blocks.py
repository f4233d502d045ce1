"""Compressed block serialisation for shuffling large numbers of sparse rows.

Each task serialises its rows into one block per bucket, and Spark shuffles the blocks. The caller
must choose enough buckets that each one can be sorted in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.types import BinaryType, IntegerType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    StructType()
    .add("bucket", IntegerType())
    .add("size", IntegerType())
    .add("block", BinaryType())
)
_CODEC = "zstd"

Batches = Iterator[pa.RecordBatch]


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Merge batches so that each has at least `min_rows` rows, except possibly the last."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            batch = pa.concat_batches(pending)
            pending = []
            row_count = 0
            yield batch
    if row_count:
        yield pa.concat_batches(pending)


def serialize_blocks(
    batch: pa.RecordBatch, schema: pa.Schema, buckets: np.ndarray
) -> pa.RecordBatch:
    """Serialise and compress the columns in `schema` into a `BLOCK_SCHEMA` batch.

    Each run of consecutive rows with the same bucket becomes one block.
    """
    batch = batch.select(schema.names).cast(schema)
    starts = np.diff(buckets, prepend=-1).nonzero()[0]
    sizes, blocks = [], []
    for start, stop in pairwise([*starts, len(batch)]):
        serialized = batch[start:stop].serialize()
        sizes.append(serialized.size)
        blocks.append(pa.compress(serialized, _CODEC, asbytes=True))
    int_columns = (pa.array(values, pa.int32()) for values in (buckets[starts], sizes))
    return pa.record_batch(
        [*int_columns, pa.array(blocks, pa.binary())], BLOCK_SCHEMA.names
    )


def iter_sorted_buckets(
    batches: Batches, schema: pa.Schema, keys: Sequence[str], batch_size: int
) -> Batches:
    """Yield each bucket's rows sorted by `keys`, in batches of up to `batch_size` rows.

    The input blocks must already be grouped by bucket.
    """
    sort_keys = [(name, "ascending") for name in keys]

    def deserialize_block(block: dict) -> pa.RecordBatch:
        serialized = pa.decompress(block["block"], block["size"], _CODEC)
        return pa.ipc.read_record_batch(serialized, schema)

    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        bucket_rows = pa.concat_batches(list(map(deserialize_block, bucket_blocks)))
        order = pc.sort_indices(bucket_rows, sort_keys, null_placement="at_start")
        for start in range(0, len(bucket_rows), batch_size):
            yield bucket_rows.take(order[start : start + batch_size])

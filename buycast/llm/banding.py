"""Locality-sensitive hashing (LSH): signature banding and bucket collision detection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buycast.llm.arrays import mix64
from buycast.llm.batches import Kernel, coalesce_batches, run_kernel

_ALONE, _LEADS, _FOLLOWS = 0, 1, 2


@dataclass(frozen=True)
class Banding:
    """An LSH scheme of `bands` bands with `rows` values each. Matching bands share a bucket."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, signature_length: int, threshold: float, max_miss_rate: float
    ) -> Banding:
        """Return the most selective banding with at most `max_miss_rate` at the threshold."""
        for rows in range(signature_length, 0, -1):
            banding = cls(signature_length // rows, rows)
            if banding.miss_probability(threshold) <= max_miss_rate:
                return banding
        raise ValueError(
            f"{signature_length} values cannot miss as few as {max_miss_rate} at {threshold}"
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a bucket id, flattened in signature order."""
        values = signatures[:, : self.bands * self.rows].astype(np.uint64)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets ^ values[:, row :: self.rows])
        return buckets.ravel().view(np.int64)


def colliding(
    rows: DataFrame, entries_of: Kernel, schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply `entries_of` to `rows` and keep the entries that share a `bucket` with another entry.

    Requires one shuffle. Each task sends only one entry per bucket and batch to that bucket's
    partition. The rest are already known to collide and are salted to avoid skew from hot buckets.
    `rows` must be materialised or sorted so that a retried task selects the same entries.
    """

    def assign_roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(run_kernel(entries_of, batches, sized_by)):
            buckets = entries["bucket"].to_numpy()
            order = np.argsort(buckets, kind="stable")
            matches_previous = np.diff(buckets[order]) == 0
            role = np.full(len(buckets), _ALONE, np.int8)
            role[order[:-1][matches_previous]] = _LEADS
            role[order[1:][matches_previous]] = _FOLLOWS
            yield entries.append_column("role", pa.array(role))

    entries_df = rows.mapInArrow(assign_roles, f"{schema}, role byte")
    columns = entries_df.columns[:-1]
    role = F.col("role")
    salted_window = Window.partitionBy(
        "bucket", F.when(role == _FOLLOWS, F.hash(*columns))
    )
    counted_df = entries_df.withColumn("entries", F.count("*").over(salted_window))
    return counted_df.where((role != _ALONE) | (F.col("entries") > 1)).select(*columns)

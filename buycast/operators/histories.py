"""Build sorted daily histories per key with a single shuffle of compact rows.

Count rows are pre-aggregated map-side to one packed row per key and day, so a hot key shuffles only
a few rows per batch. Rows are shuffled as compressed blocks, bucketed by key, and the bucket count
scales with the log. Tasks sort one bucket at a time. Lookback totals then come from prefix sums.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buycast.functions.behavior import COUNT_COLUMNS
from buycast.functions.blocks import (
    BLOCK_SCHEMA,
    Batches,
    serialize_blocks,
    coalesce_batches,
    iter_sorted_buckets,
)
from buycast.functions.packing import pack, unpack
from buycast.operators.joins import further_partitions
from buycast.settings import DayRange

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMBINED_ROWS = 2_000_000
SLICE_ROWS = 50_000

# Daily value layout: these sums, the end of each behaviour's last active hour, then hourly counts.
_SUM_COLUMNS = ("marks", "events", *COUNT_COLUMNS)
_CLOSING_SLICE = slice(len(_SUM_COLUMNS), len(_SUM_COLUMNS) + len(COUNT_COLUMNS))
_HOURLY_SLICE = slice(_CLOSING_SLICE.stop, _CLOSING_SLICE.stop + 24)
# Offset in days between keys on a shared timeline, so lookback windows never cross keys.
_KEY_STRIDE = 2**33
_DAY_MASK = 2**16 - 1

# Maps each output column to a source column of the count rows or to a constant.
Projection = Mapping[str, str | int | None]


class History:
    """Daily histories for a batch of keys. Each method returns one value per key and label day."""

    def __init__(
        self, times: np.ndarray, values: np.ndarray, label_times: np.ndarray
    ) -> None:
        self._times = times
        self._label_times = label_times
        self._daily = daily = dict(zip(_SUM_COLUMNS, values.T))
        self._first = cache(lambda days: np.searchsorted(times, label_times - days + 1))
        self._running = cache(lambda column: np.append(0, np.cumsum(daily[column])))
        self._last = self._first(0) - 1
        self._today = values[self._last] * (times[self._last] == label_times)[:, None]
        self.hours = self._today[:, _HOURLY_SLICE]

    def count(self, column: str, days: int) -> np.ndarray:
        """Sum a count column over the lookback window."""
        return (
            self._running(column)[self._first(0)]
            - self._running(column)[self._first(days)]
        )

    def per_buy(self, column: str, days: int) -> np.ndarray:
        """Return the ratio of `column` to buys over the lookback window, or 0 without buys."""
        buys = self.count("buys", days)
        return np.divide(
            self.count(column, days), buys, out=np.zeros(len(buys)), where=buys != 0
        )

    def active_days(self, column: str, days: int) -> np.ndarray:
        """Count the days in the lookback window on which `column` is positive."""
        prefix_sums = np.append(0, np.cumsum(self._daily[column] > 0))
        return prefix_sums[self._first(0)] - prefix_sums[self._first(days)]

    def latest(self, mask: np.ndarray, days: int) -> np.ndarray:
        """Return the index of the last day in the lookback window where `mask` is true, or -1."""
        indices = np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))[
            self._last
        ]
        return np.where(indices >= self._first(days), indices, -1)

    def recency(self, column: str, days: int) -> np.ndarray:
        """Return `days` minus the days since `column` was last positive in the window, or 0."""
        latest = self.latest(self._daily[column] > 0, days)
        return np.where(latest < 0, 0, days - (self._label_times - self._times[latest]))

    def closing_hour(self, column: str) -> np.ndarray:
        """Return the end of the label day's last hour in which `column` is positive, or 0."""
        return self._today[:, _CLOSING_SLICE.start + COUNT_COLUMNS.index(column)]

    def peak_hour(self) -> np.ndarray:
        """Return the label day's earliest hour with the most events."""
        return self.hours.argmax(axis=1)

    def quiet_hour(self) -> np.ndarray:
        """Return the label day's earliest active hour with the fewest events, or 0."""
        return np.where(self.hours == 0, np.inf, self.hours).argmin(axis=1)


Formula = Callable[[History], np.ndarray]


class BucketedDays(NamedTuple):
    """Daily rows with the given `schema`, serialized in `blocks`. Each key maps to one bucket."""

    blocks: DataFrame
    schema: StructType


def build_sorted_days(
    counts: DataFrame,
    projections: Sequence[Projection],
    columns: StructType,
    keys: Sequence[str],
) -> BucketedDays:
    """Aggregate each projection of `counts` to packed `day_values`, sorted into buckets by `keys`.

    `columns` is the projection schema. Non-key columns take their minimum value per key and day.
    Input rows must also have `marks`, which flag where features are needed. Key values must be
    disjoint across projections.
    """
    schema = StructType(
        [*columns, *StructType.fromDDL("event_day date, day_values binary")]
    )
    fields = to_arrow_schema(columns)
    day_fields = to_arrow_schema(schema)
    day_keys = [*keys, "event_day"]
    shared_columns = ["event_day", "event_hour", *_SUM_COLUMNS]
    num_partitions = _partition_count(counts)

    def aggregate_daily(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, COMBINED_ROWS):
            for index, projection in enumerate(projections):
                projected = {
                    field.name: _project_column(
                        batch, projection[field.name], field.type
                    )
                    for field in fields
                }
                rows = pa.record_batch(
                    projected | {name: batch[name] for name in shared_columns}
                )
                order = np.argsort(_hashes(rows, keys))
                for start in range(0, len(order), SLICE_ROWS):
                    daily_rows = _days(
                        rows.take(order[start : start + SLICE_ROWS]), day_keys
                    )
                    partition_ids = (_hashes(daily_rows, keys) >> 32).astype(
                        np.int64
                    ) * num_partitions >> 32
                    yield serialize_blocks(
                        daily_rows, day_fields, index * num_partitions + partition_ids
                    )

    source_columns = [
        source
        for projection in projections
        for source in projection.values()
        if isinstance(source, str)
    ]
    counts = counts.select(*dict.fromkeys([*source_columns, *shared_columns]))
    blocks = _map_batches(counts, aggregate_daily, BLOCK_SCHEMA)
    blocks = blocks.repartitionById(num_partitions, F.col("bucket") % num_partitions)
    return BucketedDays(blocks.sortWithinPartitions("bucket"), schema)


def _partition_count(counts: DataFrame) -> int:
    """Choose enough partitions to sort one projection in memory and use the available cores."""
    spark = counts.sparkSession
    row_count = counts.count()
    parallelism = min(
        math.ceil(row_count / SLICE_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(further_partitions(spark, row_count) or 1, parallelism)


def feature_rows(
    days: BucketedDays,
    keys: Sequence[str],
    formulas: Mapping[int, Sequence[Formula]],
    label_days: DayRange,
    seen_within: int = 1,
) -> DataFrame:
    """Compute packed `features` per key and marked label day from `build_sorted_days` output.

    `formulas` maps each value of the `entity` key to its features. The first label day also covers
    keys whose latest day so far is marked and falls in the `seen_within`-day window ending on it.
    `recent_marks` sums the marks in that window; other columns take their latest non-null value
    in it. Only `next_day_buy` uses future data.
    """
    first_day, last_day = (
        (day - date(1970, 1, 1)).days for day in (label_days.first, label_days.last)
    )
    fields = to_arrow_schema(days.schema)
    day_keys = [*keys, "event_day"]
    base_schema = StructType(
        [
            field
            for field in days.schema
            if field.name not in ("event_day", "day_values")
        ]
    )
    non_key_columns = [name for name in base_schema.names if name not in keys]
    extra_ddl = "label_day date, recent_marks double, day_events long, next_day_buy int"
    schema = StructType(
        [*base_schema, *StructType.fromDDL(f"{extra_ddl}, features binary")]
    )

    def evaluate_entity(
        rows: pa.RecordBatch, values: np.ndarray, entity: int
    ) -> pa.RecordBatch:
        day = rows["event_day"].cast(pa.int32()).to_numpy()
        times = np.cumsum(_group_start_mask(rows, keys)) * _KEY_STRIDE + day
        age = np.maximum(first_day - day, 0)
        gap = np.append(np.diff(times), _KEY_STRIDE)
        marks, buys = (
            values[:, _SUM_COLUMNS.index(name)] for name in ("marks", "buys")
        )
        indices = np.flatnonzero(
            (marks > 0) & (day <= last_day) & (age < np.minimum(gap, seen_within))
        )
        history = History(times, values, (times + age)[indices])
        output = {name: rows[name].take(indices) for name in keys}
        for name in non_key_columns:
            latest = history.latest(~_is_null(rows[name]), seen_within)
            output[name] = rows[name].take(pa.array(latest, mask=latest < 0))
        features = np.empty((len(formulas[entity]), len(indices)))
        for position, formula in enumerate(formulas[entity]):
            features[position] = formula(history)
        output |= {
            "label_day": pa.array((day + age)[indices], pa.date32()),
            "recent_marks": history.count("marks", seen_within),
            "day_events": history.count("events", 1).astype(np.int64),
            "next_day_buy": ((gap == 1) & (np.roll(buys, -1) > 0))[indices].astype(
                np.int32
            ),
            "features": pack(features.T),
        }
        return pa.record_batch(output).select(schema.names)

    def evaluate_partition(blocks: Batches) -> Batches:
        sorted_batches = iter_sorted_buckets(blocks, fields, day_keys, SLICE_ROWS)
        for rows, values in _align_batches_to_keys(sorted_batches, keys):
            for entity in formulas:
                entity_mask = rows["entity"].to_numpy() == entity
                if entity_mask.any():
                    yield evaluate_entity(
                        rows.filter(entity_mask), values[entity_mask], entity
                    )

    return days.blocks.mapInArrow(evaluate_partition, schema)


def _map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run `mapInArrow`, sending integers and dates as one array (much faster than as columns)."""
    cast_templates = {
        "int": "BIGINT({})",
        "bigint": "{}",
        "date": "BIGINT(unix_date({}))",
    }
    bigint_exprs = {
        name: cast_templates[dtype].format(name)
        for name, dtype in rows.dtypes
        if dtype in cast_templates
    }
    fields = to_arrow_schema(rows.schema)

    def unpack_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat = batch["numbers"].flatten()
        for position, name in enumerate(bigint_exprs):
            column = flat.take(np.arange(position, len(flat), len(bigint_exprs)))
            dtype = fields.field(name).type
            batch = batch.append_column(
                name, column.cast(f"int{dtype.bit_width}").view(dtype)
            )
        return batch.select(fields.names)

    packed = rows.selectExpr(
        "*", f"array({', '.join(bigint_exprs.values())}) AS numbers"
    ).drop(*bigint_exprs)
    return packed.mapInArrow(lambda batches: func(map(unpack_columns, batches)), schema)


def _days(rows: pa.RecordBatch, day_keys: Sequence[str]) -> pa.RecordBatch:
    """Aggregate consecutive count rows with the same key and day into one packed row."""
    is_start = _group_start_mask(rows, day_keys)
    starts = np.flatnonzero(is_start)
    hour_end = rows["event_hour"].fill_null(-1).to_numpy() + 1
    counts = {name: _to_numpy_zero_filled(rows[name]) for name in _SUM_COLUMNS}
    sums = [np.add.reduceat(counts[name], starts) for name in _SUM_COLUMNS]
    closing_hours = [
        np.maximum.reduceat(hour_end * (counts[name] > 0), starts)
        for name in COUNT_COLUMNS
    ]
    # Each day has 25 bins; bin 0 collects rows with a null hour.
    hour_bins = np.bincount(
        (np.cumsum(is_start) - 1) * 25 + hour_end, counts["events"], len(starts) * 25
    )
    values = np.column_stack([*sums, *closing_hours, hour_bins.reshape(-1, 25)[:, 1:]])
    daily_rows = _min_per_group(
        rows.drop_columns(["event_hour", *_SUM_COLUMNS]), starts
    )
    return daily_rows.append_column("day_values", pack(values))


def _align_batches_to_keys(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Merge sorted partial daily aggregates into (rows, values) batches that never split a key."""
    pending = None
    for batch in coalesce_batches(batches, SLICE_ROWS):
        rows = batch.drop_columns(["day_values"])
        partials = unpack(batch["day_values"], _HOURLY_SLICE.stop)
        if pending:
            rows = pa.concat_batches([pending[0], rows])
            partials = np.vstack([pending[1], partials])
        is_start = _group_start_mask(rows, [*keys, "event_day"])
        rows = _min_per_group(rows, np.flatnonzero(is_start))
        values = partials[is_start]
        group_ids = np.cumsum(is_start)[~is_start] - 1
        remaining = partials[~is_start]
        closing_hours = values[:, _CLOSING_SLICE].copy()
        np.maximum.at(closing_hours, group_ids, remaining[:, _CLOSING_SLICE])
        np.add.at(values, group_ids, remaining)
        values[:, _CLOSING_SLICE] = closing_hours
        last_key_start = np.flatnonzero(_group_start_mask(rows, keys))[-1]
        pending = rows[last_key_start:], values[last_key_start:]
        yield rows[:last_key_start], values[:last_key_start]
    if pending:
        yield pending


def _project_column(
    batch: pa.RecordBatch, source: str | int | None, kind: pa.DataType
) -> pa.Array:
    if isinstance(source, str):
        return batch[source].cast(kind)
    if source is None:
        return pa.nulls(len(batch), kind)
    return pa.repeat(pa.scalar(source, kind), len(batch))


def _hashes(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Hash the key columns and store the day in the low bits.

    Sorting by this hash groups each key's days. A collision only produces extra partial aggregates.
    """
    hashes = np.zeros(len(rows), np.uint64)
    for name in keys:
        hashes = (hashes ^ hashes >> 32) + _to_numpy_zero_filled(rows[name]).astype(
            np.uint64
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes & ~np.uint64(_DAY_MASK) | _to_numpy_zero_filled(
        rows["event_day"]
    ).astype(np.uint16)


def _group_start_mask(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag rows that differ from the previous row in `columns`, using null-safe comparison."""
    is_start = np.arange(len(rows)) == 0
    for name in columns:
        for values in (_to_numpy_zero_filled(rows[name]), _is_null(rows[name])):
            is_start[1:] |= values[1:] != values[:-1]
    return is_start


def _min_per_group(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Return each column's minimum per group of consecutive rows, or null if all are null."""

    def column_min(column: pa.Array) -> pa.Array:
        values = _to_numpy_zero_filled(column)
        is_null = _is_null(column)
        if not column.null_count:
            return pa.array(np.minimum.reduceat(values, starts), column.type)
        values = np.minimum.reduceat(np.where(is_null, values.max(), values), starts)
        return pa.array(
            values, column.type, mask=np.logical_and.reduceat(is_null, starts)
        )

    return pa.record_batch(
        [column_min(column) for column in rows.columns], schema=rows.schema
    )


def _to_numpy_zero_filled(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.int32()) if pa.types.is_date32(column.type) else column
    return (column.fill_null(0) if column.null_count else column).to_numpy()


def _is_null(column: pa.Array) -> np.ndarray:
    if not column.null_count:
        return np.zeros(len(column), bool)
    return pc.is_null(column).to_numpy(zero_copy_only=False)

"""Streaming sinks that write to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from buycast.plans.shop import Shop
from buycast.sources.layers import Layers, Sums, Upserts
from buycast.sources.schemas import InputTable
from buycast.sources.tables import StoredTable, empty_dataframe
from buycast.sources.workspace import Workspace

ADAPTIVE_CONF = "spark.sql.adaptive.enabled"

BatchHandler = Callable[[DataFrame, int], object]


def _handle_batch_with_aqe(
    handle: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Run `handle` with AQE enabled, which Spark disables in a stateful streaming query's session.

    Without AQE, every state partition would write a separate file for every day.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(ADAPTIVE_CONF)
    conf.set(ADAPTIVE_CONF, "true")
    try:
        handle(batch, batch_id)
    finally:
        conf.set(ADAPTIVE_CONF, previous_value)


class StreamRun:
    """Manages the source, output directory and checkpoint of the streaming job `name`."""

    def __init__(self, shop: Shop, output_dir: str | None, name: str) -> None:
        self.workspace = Workspace(shop.spark, output_dir)
        self._shop = shop
        self._name = name

    def events(self, table: InputTable) -> DataFrame:
        """Stream the log or its updates. Checkpoints track paths, so a changed path is rejected."""
        self.workspace.tie(self._name, self._shop.inputs.path(table))
        return self._shop.inputs.event_stream(
            table, self._shop.settings.files_per_batch
        )

    def table(self, *partition_by: str) -> StoredTable:
        """Return the job's output table."""
        return self.workspace.table(self._name, *partition_by)

    def feed(self, stream: DataFrame, handle: BatchHandler) -> None:
        """Run the stream from its last checkpoint, passing each micro-batch to `handle`.

        Streaming aggregations emit only the updated groups. After a restart Spark replays the
        uncommitted batch with the same ID, so `handle` must be idempotent.
        """
        seconds = self._shop.settings.poll_seconds
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.workspace.path(f"progress/{self._name}"))
            .foreachBatch(partial(_handle_batch_with_aqe, handle))
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )

    def keep_current(
        self, stream: DataFrame, keys: Sequence[str], *partition_by: str
    ) -> DataFrame:
        """Upsert a streaming aggregation into the output table and return the current rows."""
        table = StreamingTable(Upserts(self.table(*partition_by), keys))
        self.feed(stream, table.write)
        return table.read(stream.schema)

    def keep_sums(
        self,
        stream: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> DataFrame:
        """Add each micro-batch's counts to the output table and return the running totals.

        The table is partitioned by the last key. It holds all state, so the query is stateless.
        """
        table = StreamingTable(Sums(self.table(keys[-1]), keys))
        self.feed(
            stream, lambda batch, batch_id: table.write(aggregate(batch), batch_id)
        )
        return table.read(aggregate(stream).schema)


class StreamingTable:
    """A merge-on-read table that commits one layer per micro-batch, exactly once."""

    def __init__(self, layers: Layers) -> None:
        self._layers = layers
        self.table = layers.table

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with at most one row per key, skipping it if already committed."""
        last_batch_id = self.table.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table.path} is ahead of the stream's saved progress"
            )
        if batch_id == last_batch_id:
            # Spark commits a batch's state only if all of its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._layers.add(df, {"batch_id": batch_id})

    def read(self, schema: StructType) -> DataFrame:
        """Return the current row for each key, creating an empty table if no batch was written."""
        if not self.table.exists():
            self._layers.start(empty_dataframe(self.table.spark, schema), {})
        return self._layers.read()

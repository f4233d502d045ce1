"""Rollups that pre-aggregate the log before any wide computation.

Spark runs a map-side partial aggregation first, so even a user, item or duplicate row that accounts
for a third of all events shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.functions.behavior import behavior_flags, count_behaviors
from buycast.operators.catalog import ENTITIES, Entity

ID_COLUMNS = ("user_id", "item_id", "item_category")


def to_count_rows(events: DataFrame) -> DataFrame:
    """Convert each event to a count row, the input format of the feature operators."""
    return events.select("*", F.expr("1L AS events"), *behavior_flags())


def aggregate_hourly_counts(
    events: DataFrame, keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Count total and per-behaviour events by key, day and hour."""
    return events.groupBy(*keys, "event_day", "event_hour").agg(
        F.count("*").alias("events"), *count_behaviors()
    )


def daily_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the events of each behaviour by key and day."""
    return events.groupBy(*keys, "event_day").agg(*count_behaviors())


def aggregate_daily_counts_by_entity(events: DataFrame) -> DataFrame:
    """Compute daily counts for all five entities with one scan and one shuffle.

    ID columns that are not keys of a row's `entity` are null.
    """

    def build_grouping_predicate(entity: Entity) -> str:
        return " AND ".join(
            f"grouping({c}) = {int(c not in entity.keys)}" for c in ID_COLUMNS
        )

    when_clauses = " ".join(
        f"WHEN {build_grouping_predicate(entity)} THEN '{entity.name}'"
        for entity in ENTITIES
    )
    grouping_sets = [[*entity.keys, "event_day"] for entity in ENTITIES]
    counts = events.groupingSets(grouping_sets, *ID_COLUMNS, "event_day").agg(
        *count_behaviors(), F.expr(f"CASE {when_clauses} END AS entity")
    )
    return counts.select("entity", *counts.columns[:-1])

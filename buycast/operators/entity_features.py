"""Compute features for all five entities in one pass over the log and join them to pairs.

Each count row is replicated per entity under generic keys, so all entities share one shuffle. The
result is materialised, which gives the exact size and the hot keys of each join before it runs.
Features stay packed until after the last join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from buycast.functions.arrays import explode_literals
from buycast.functions.behavior import COUNT_COLUMNS
from buycast.functions.packing import unpack_columns
from buycast.operators import joins
from buycast.operators.catalog import (
    ENTITIES,
    USER,
    USER_CATEGORY,
    USER_ITEM,
    Entity,
    FeatureLayout,
)
from buycast.operators.histories import Projection, feature_rows, build_sorted_days
from buycast.operators.rollups import ID_COLUMNS
from buycast.settings import DayRange
from buycast.sources.schemas import PAIR, SAMPLE
from buycast.sources.workspace import staged

ENTITY_KEYS = ("first_key", "second_key", "entity")
ENTITY_COUNT_KEYS = (*ENTITY_KEYS, "event_day", "event_hour", "item_category")
SINGLE_ENTITIES = tuple(entity for entity in ENTITIES if len(entity.keys) == 1)
_COUNTS = ("events", *COUNT_COLUMNS)
_ENTITY_COPIES = [
    dict(zip(ENTITY_KEYS, (*(*entity.keys, 0)[:2], index)))
    for index, entity in enumerate(ENTITIES)
]
_IDENTITY_KEY_MAPPINGS = [{name: name for name in ENTITY_KEYS}]


class _Size(NamedTuple):
    rows: int
    most_events: float
    feature_bytes: int


@dataclass(frozen=True)
class EntityFeatures:
    """Materialised feature rows for users, items, categories, user-item and user-category pairs.

    `scope` lists the key columns in addition to the entity's ids: the label day, and the bag when
    features are computed per bag. Matrices are sorted within partitions by the columns in `order`.
    """

    layout: FeatureLayout
    scope: tuple[str, ...]
    rows: DataFrame
    sizes: Mapping[Entity, _Size]
    order: tuple[str, ...] = ()

    @classmethod
    def sliding(
        cls,
        counts: DataFrame,
        label_days: DayRange,
        layout: FeatureLayout,
        *within: str,
    ) -> EntityFeatures:
        """Compute features for each label day with an event, partitioning history by `within`.

        Pairs include their minimum `item_category` for the day and their next-day `label`, which
        is computed in the same pass to avoid a join.
        """
        counts = counts.where(
            label_days.widened(layout.span_days - 1, after=1).holds("event_day")
        )
        rows = _feature_rows(
            _mark_counts(counts), layout, label_days, ["item_category"], within
        )
        rows = rows.withColumnRenamed("next_day_buy", "label")
        scope = ("label_day", *within)
        return cls._stored(layout, scope, rows, ["item_category", "label"], *within)

    @classmethod
    def of_samples(
        cls,
        counts: DataFrame,
        samples: DataFrame,
        label_days: DayRange,
        layout: FeatureLayout,
        *within: str,
    ) -> EntityFeatures:
        """Compute only the features that stored `samples` need, even if inactive on the label day.

        Samples contain their key, an `item_category` and any extra numeric columns, and become the
        result's pairs. Each is added as a zero-count marker row so that its entities get a row on
        its label day. Unsampled pairs, most of the log after downsampling, get no features.
        """
        extra_columns = [
            name for name in samples.columns if name not in (*SAMPLE, *within)
        ]
        marker_rows = samples.selectExpr(
            *ID_COLUMNS,
            *within,
            *(f"0 AS {name}" for name in ("event_hour", *_COUNTS)),
            *(f"{name} AS pair_{name}" for name in extra_columns),
            "label_day AS event_day",
            "1 AS marks",
        )
        counts = counts.unionByName(marker_rows, allowMissingColumns=True)
        counts = counts.where(
            label_days.widened(layout.span_days - 1).holds("event_day")
        )
        rows = _feature_rows(counts, layout, label_days, extra_columns, within)
        return cls._stored(layout, ("label_day", *within), rows, extra_columns)

    @classmethod
    def on_day(
        cls, counts: DataFrame, day: date, layout: FeatureLayout, seen_within: int = 1
    ) -> EntityFeatures:
        """Compute features as of `day` for entities active in the `seen_within` days ending on it.

        Pairs include the minimum `item_category` from their latest active day, and `day_events`,
        their event count on `day`.
        """
        return cls._of_day(counts, _ENTITY_COPIES, day, layout, seen_within)

    @classmethod
    def of_entity_counts(
        cls, counts: DataFrame, day: date, layout: FeatureLayout, seen_within: int = 1
    ) -> EntityFeatures:
        """Compute the same features as `on_day` from the output of `entity_counts`."""
        return cls._of_day(counts, _IDENTITY_KEY_MAPPINGS, day, layout, seen_within)

    @classmethod
    def _of_day(
        cls,
        counts: DataFrame,
        projections: Sequence[Projection],
        day: date,
        layout: FeatureLayout,
        seen_within: int,
    ) -> EntityFeatures:
        if not 1 <= seen_within <= layout.span_days:
            raise ValueError(f"candidates reach back 1 to {layout.span_days} days")
        counts = _mark_counts(
            counts.where(DayRange.ending(day, layout.span_days).holds("event_day"))
        )
        rows = _feature_rows(
            counts,
            layout,
            DayRange.ending(day),
            ["item_category"],
            (),
            projections,
            seen_within,
        )
        return cls._stored(layout, (), rows, ["item_category", "day_events"])

    @classmethod
    def _stored(
        cls,
        layout: FeatureLayout,
        scope: tuple[str, ...],
        rows: DataFrame,
        columns: Sequence[str],
        *folders: str,
    ) -> EntityFeatures:
        select_exprs = [
            *ENTITY_KEYS,
            *scope,
            *columns,
            "recent_marks AS recent_events",
            "features",
        ]
        rows = staged(rows.selectExpr(*select_exprs), "entity", *folders)
        sizes = dict.fromkeys(ENTITIES, _Size(0, 0, 0))
        totals = rows.groupBy("entity").agg(
            F.count("*"), F.max("recent_events"), F.sum(F.octet_length("features"))
        )
        sizes.update(
            {ENTITIES[index]: _Size(*size) for index, *size in totals.collect()}
        )
        return cls(layout, scope, rows, sizes)

    def where(self, condition: Column | str) -> EntityFeatures:
        """Filter to part of the scope, keeping the unfiltered sizes as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def sorted_by(self, *columns: str) -> EntityFeatures:
        """Sort matrices while still packed, so writes partitioned by `columns` need no sort."""
        return replace(self, order=columns)

    def pairs(self) -> DataFrame:
        """Return the user-item rows (samples or candidates) with their own packed features."""
        excluded = {*ENTITY_KEYS, *self.scope, "recent_events", "features"}
        return self.table(
            USER_ITEM, *(name for name in self.rows.columns if name not in excluded)
        )

    def table(self, entity: Entity, *columns: str) -> DataFrame:
        """Return one entity's ids, scope columns and packed features."""
        ids = [
            f"{generic_key} AS {key}"
            for generic_key, key in zip(ENTITY_KEYS, entity.keys)
        ]
        features = f"features AS {self.layout.block(entity).column}"
        rows = self.rows.where(f"entity = {ENTITIES.index(entity)}")
        return rows.selectExpr(*ids, *self.scope, *columns, features)

    def matrix(self) -> DataFrame:
        """Return the feature matrix: all pairs with the features of all entities."""
        return self.attach(self.pairs())

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join the other four entities' arrays to any subset of `pairs()`; every pair matches."""
        return self._as_arrays(self._joined(pairs), pairs.columns)

    def attach_once(self, pairs: DataFrame, *partition_by: str) -> DataFrame:
        """Like `attach`, but materialise the result in the shared folder for training and scoring.

        Features stay packed unless the layout has arrays other than the entity blocks.
        """
        rows = staged(self._joined(pairs), *partition_by)
        arrays = self._as_arrays(rows, pairs.columns)
        return (
            arrays
            if self.layout.shares or self.layout.given
            else rows.select(*arrays.columns)
        )

    def _joined(self, pairs: DataFrame) -> DataFrame:
        """Join the packed features of all entities to the pairs.

        The largest table is joined first. Broadcastable tables are joined last, so their features
        are never shuffled. Partitions are sized for the fully joined rows. The user and
        user-category joins share one shuffle unless a user is a hot key.
        """
        spark = pairs.sparkSession
        entities = [
            block.entity for block in self.layout.blocks if block.entity != USER_ITEM
        ]
        feature_bytes = sum(
            size.feature_bytes / max(size.rows, 1) for size in self.sizes.values()
        )
        rows = pairs
        effective_rows = joins.equivalent_short_row_count(
            self.sizes[USER_ITEM].rows, feature_bytes
        )
        large_user_entities = [
            e for e in (USER, USER_CATEGORY) if e in entities and not self._is_small(e)
        ]
        share_shuffle = len(large_user_entities) == 2 and self.sizes[
            USER
        ].most_events <= joins.get_rows_per_task(spark)
        if share_shuffle:
            entities.remove(USER_CATEGORY)
        for entity in sorted(entities, key=lambda entity: -self.sizes[entity].rows):
            keys, size, table = (
                [*entity.keys, *self.scope],
                self.sizes[entity],
                self.table(entity),
            )
            if share_shuffle and entity == USER:
                categories = self.table(USER_CATEGORY)
                rows = joins.nested_join(
                    rows, table, categories, keys, "item_category", effective_rows
                )
            elif self._is_small(entity):
                rows = rows.join(F.broadcast(table), keys)
            elif size.most_events <= joins.get_rows_per_task(spark):
                rows = joins.shuffle_join(rows, table, keys, "inner", effective_rows)
            else:
                # An entity's event count is an upper bound on its number of pairs.
                hot_keys = joins.find_hot_keys(
                    self.table(entity, "recent_events"), keys, "recent_events"
                )
                rows = joins.salted_join(
                    rows, table, keys, "inner", hot_keys, effective_rows
                )
        return rows.sortWithinPartitions(*self.order) if self.order else rows

    def _is_small(self, entity: Entity) -> bool:
        size = self.sizes[entity]
        row_bytes = joins.estimate_row_bytes(len(self.rows.columns))
        table_bytes = size.rows * row_bytes + size.feature_bytes
        return table_bytes <= joins.get_broadcast_limit(self.rows.sparkSession)

    def _as_arrays(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        rows = unpack_columns(
            rows, {block.column: len(block.features) for block in self.layout.blocks}
        )
        passthrough_columns = [
            name for name in columns if name not in self.layout.columns
        ]
        return rows.selectExpr(*passthrough_columns, *self.layout.array_sql)


def _mark_counts(counts: DataFrame) -> DataFrame:
    """Mark count rows with events for feature computation and add the pair's category."""
    return counts.selectExpr(
        "*", "events AS marks", "item_category AS pair_item_category"
    )


def _feature_rows(
    counts: DataFrame,
    layout: FeatureLayout,
    label_days: DayRange,
    extra_columns: Sequence[str],
    within: Sequence[str],
    projections: Sequence[Projection] = _ENTITY_COPIES,
    seen_within: int = 1,
) -> DataFrame:
    """Compute features for marked count rows. Pairs get `extra_columns` from `pair_<name>`."""
    keys = [*ENTITY_KEYS, *within]
    renames = {f"pair_{name}": name for name in extra_columns}
    extra_fields = [
        StructField(name, counts.schema[name].dataType) for name in (*within, *renames)
    ]
    key_schema = StructType.fromDDL("first_key long, second_key long, entity int")

    def extend_projection(projection: Projection) -> Projection:
        has_pairs = projection["entity"] in ("entity", ENTITIES.index(USER_ITEM))
        pair_columns = {name: name if has_pairs else None for name in renames}
        return {**projection, **{name: name for name in within}, **pair_columns}

    formulas = {
        ENTITIES.index(block.entity): [feature.of_history for feature in block.features]
        for block in layout.blocks
    }
    # Null out hours that no feature uses to reduce shuffle size.
    needs_hour = label_days.holds("event_day") & F.lit(layout.reads_hours)
    counts = counts.withColumn("event_hour", F.when(needs_hour, F.col("event_hour")))
    days = build_sorted_days(
        counts,
        list(map(extend_projection, projections)),
        StructType([*key_schema, *extra_fields]),
        keys,
    )
    return feature_rows(
        days, keys, formulas, label_days, seen_within
    ).withColumnsRenamed(renames)


def entity_keys(rows: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Explode each row into one row per entity, adding that entity's `ENTITY_KEYS`."""
    entities_by_index = {ENTITIES.index(entity): entity for entity in entities}

    def build_key_sql(position: int) -> str:
        ids = {
            index: (*entity.keys, "0L")[position]
            for index, entity in entities_by_index.items()
        }
        cases = " ".join(f"WHEN {index} THEN {column}" for index, column in ids.items())
        return f"CASE entity {cases} END AS {ENTITY_KEYS[position]}"

    exploded = rows.select("*", explode_literals(entities_by_index).alias("entity"))
    return exploded.selectExpr("*", build_key_sql(0), build_key_sql(1))


def _explode_by_entity(counts: DataFrame) -> DataFrame:
    # Doubles represent integers exactly up to 2^53, and Spark sums them without overflow checks.
    return entity_keys(counts.withColumns({c: F.expr(f"DOUBLE({c})") for c in _COUNTS}))


def entity_counts(counts: DataFrame, day: date) -> DataFrame:
    """Aggregate the counts needed for the features of `day` into incrementally updatable sums.

    Each entity has one row per earlier day and per hour of `day`. Pairs keep their category on
    `day` only. Later counts can be added to or subtracted from the sums.
    """
    is_label_day = f"event_day = DATE '{day}'"
    is_pair = f"entity = {ENTITIES.index(USER_ITEM)}"
    return (
        _explode_by_entity(counts)
        .withColumn("event_hour", F.expr(f"IF({is_label_day}, event_hour, NULL)"))
        .withColumn(
            "item_category",
            F.expr(f"IF({is_label_day} AND {is_pair}, item_category, NULL)"),
        )
        .groupBy(*ENTITY_COUNT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )


def active_pairs_on_day(counts: DataFrame, day: date) -> DataFrame:
    """Return pairs with `entity_counts` on `day`. The category is null if counts net to zero."""
    return (
        counts.where(
            f"entity = {ENTITIES.index(USER_ITEM)} AND event_day = DATE '{day}'"
        )
        .withColumnsRenamed(dict(zip(ENTITY_KEYS, PAIR)))
        .groupBy(*ID_COLUMNS)
        .agg(F.sum("events").alias("events"))
        .groupBy(*PAIR)
        .agg(F.expr("min(IF(events > 0, item_category, NULL)) AS item_category"))
    )

"""Feature catalog: the entities, names, order and formulas of all features.

A feature is a formula over measures, and a measure is an aggregate over an entity's hourly counts
up to the label day. Both are SQL strings, because Spark builds hundreds of columns much faster from
SQL than from Column objects. `buycast.operators.features` evaluates them for single-entity tables
and streams. For feature matrices, each feature also has a formula over the entity's `History`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import methodcaller

from buycast.functions.behavior import BEHAVIORS, COUNT_COLUMN_BY_BEHAVIOR
from buycast.functions.scores import ratio_sql
from buycast.operators.histories import Formula

LOOKBACK_DAYS = 10
SHORT_WINDOWS = (5, 3, 2, 1)
WINDOWS = (LOOKBACK_DAYS, *SHORT_WINDOWS)
# Active days are tracked in a 64-bit bitmask.
MAX_WINDOW_DAYS = 63
SHARES_COLUMN = "share_features"
GIVEN_COLUMN = "given_features"


@dataclass(frozen=True)
class Entity:
    """An aggregation level for behaviour counts, with its feature prefix and key columns."""

    name: str
    prefix: str
    keys: tuple[str, ...]


USER = Entity("user", "u", ("user_id",))
ITEM = Entity("item", "i", ("item_id",))
CATEGORY = Entity("category", "c", ("item_category",))
USER_ITEM = Entity("user_item", "ui", ("user_id", "item_id"))
USER_CATEGORY = Entity("user_category", "uc", ("user_id", "item_category"))
ENTITIES = (USER, ITEM, CATEGORY, USER_ITEM, USER_CATEGORY)


@dataclass(frozen=True)
class Measure:
    """An aggregate over a window of `days` days ending on the label day.

    `sql` aggregates count rows, where `age` is the number of days before the label day. A multi-day
    measure can also be derived by applying the `over_days` aggregate to its `daily` measure.
    """

    name: str
    sql: str
    days: int = 1
    daily: Measure | None = None
    over_days: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.days <= MAX_WINDOW_DAYS:
            raise ValueError(
                f"a window spans 1 to {MAX_WINDOW_DAYS} days, not {self.days}"
            )


@dataclass(frozen=True)
class Feature:
    """A named formula over measures. Never null: missing values default to 0."""

    name: str
    sql: str
    measures: tuple[Measure, ...]
    of_history: Formula = field(compare=False, repr=False)


def _count(behavior: str, days: int) -> Measure:
    name = f"{behavior}_{days}d"
    sql = (
        f"sum(IF(age < {days}, {COUNT_COLUMN_BY_BEHAVIOR.get(behavior, behavior)}, 0L))"
    )
    if days == 1:
        return Measure(name, sql)
    daily = _count(behavior, 1)
    return Measure(name, sql, days, daily, f"sum({daily.name})")


def _active_days(behavior: str, days: int) -> Measure:
    day_bit = f"IF(age < {days} AND {COUNT_COLUMN_BY_BEHAVIOR[behavior]} > 0, shiftleft(1L, age), 0L)"
    daily = _count(behavior, 1)
    return Measure(
        f"{behavior}_active_{days}d",
        f"bit_count(bit_or({day_bit}))",
        days,
        daily,
        f"sum(IF({daily.name} > 0, 1D, 0D))",
    )


def _latest_day(behavior: str, days: int) -> Measure:
    daily = _count(behavior, 1)
    return Measure(
        f"{behavior}_latest_{days}d",
        f"max(IF(age < {days} AND {COUNT_COLUMN_BY_BEHAVIOR[behavior]} > 0, event_day, NULL))",
        days,
        daily,
        f"max(IF({daily.name} > 0, event_day, NULL))",
    )


# Use one array instead of 24 columns so shuffles, sorts and windows handle a single value.
_HOUR_SUMS = (
    f"sum(IF(age = 0 AND event_hour = {hour}, events, 0L))" for hour in range(24)
)
HOURS = Measure("hours", f"array({', '.join(_HOUR_SUMS)})")


def _measure_feature(measure: Measure, history_formula: Formula) -> Feature:
    return Feature(measure.name, measure.name, (measure,), history_formula)


def _count_feature(behavior: str, days: int) -> Feature:
    column = COUNT_COLUMN_BY_BEHAVIOR.get(behavior, behavior)
    return _measure_feature(_count(behavior, days), methodcaller("count", column, days))


def _windowed_name(name: str, days: int) -> str:
    return name if days == LOOKBACK_DAYS else f"{name}_{days}d"


def rolling_counts(windows: Sequence[int] = WINDOWS) -> list[Feature]:
    """Build `browse_10d` to `buy_1d`: event counts per behaviour and window."""
    return [
        _count_feature(behavior, days) for behavior in BEHAVIORS for days in windows
    ]


def event_counts(windows: Sequence[int] = WINDOWS) -> list[Feature]:
    """Build `events_10d` to `events_1d`: total event counts per window."""
    return [_count_feature("events", days) for days in windows]


def buy_ratios(windows: Sequence[int] = (LOOKBACK_DAYS,)) -> list[Feature]:
    """Build `browse_per_buy`, `fav_per_buy` and `cart_per_buy` per window; 0 without buys."""
    features = []
    for behavior in ("browse", "fav", "cart"):
        for days in windows:
            count = _count(behavior, days)
            buys = _count("buy", days)
            name = _windowed_name(f"{behavior}_per_buy", days)
            ratio = methodcaller("per_buy", COUNT_COLUMN_BY_BEHAVIOR[behavior], days)
            features.append(
                Feature(name, ratio_sql(count.name, buys.name), (count, buys), ratio)
            )
    return features


def hourly_profile() -> list[Feature]:
    """Build `h00` to `h23`: event counts for each hour of the label day."""

    def make_hour_formula(hour: int) -> Formula:
        return lambda history: history.hours[:, hour]

    return [
        Feature(f"h{h:02d}", f"hours[{h}]", (HOURS,), make_hour_formula(h))
        for h in range(24)
    ]


def active_days(days: int = LOOKBACK_DAYS) -> list[Feature]:
    """Build `browse_days` to `buy_days`: the number of days in the window with each behaviour."""
    measures = {behavior: _active_days(behavior, days) for behavior in BEHAVIORS}
    return [
        Feature(
            _windowed_name(f"{behavior}_days", days),
            f"CAST({measure.name} AS INT)",
            (measure,),
            methodcaller("active_days", COUNT_COLUMN_BY_BEHAVIOR[behavior], days),
        )
        for behavior, measure in measures.items()
    ]


def daily_means(days: int = LOOKBACK_DAYS) -> list[Feature]:
    """Build `browse_mean` to `buy_mean`: mean events per calendar day in the window."""
    measures = {behavior: _count(behavior, days) for behavior in BEHAVIORS}

    def make_mean_formula(column: str) -> Formula:
        return lambda history: history.count(column, days) / days

    return [
        Feature(
            _windowed_name(f"{behavior}_mean", days),
            f"{measure.name} / {days}",
            (measure,),
            make_mean_formula(COUNT_COLUMN_BY_BEHAVIOR[behavior]),
        )
        for behavior, measure in measures.items()
    ]


def extreme_hours() -> list[Feature]:
    """Build `peak_hour` and `quiet_hour`: the label day's active hours with most and fewest events.

    Ties resolve to the earliest hour. Both are 0 if the entity has no events on the label day.
    """
    counts = {
        "peak_hour": "array_max(hours)",
        "quiet_hour": "array_min(array_remove(hours, 0L))",
    }
    hour_template = "coalesce(INT(array_position(hours, {})) - 1, 0)"
    return [
        Feature(name, hour_template.format(count), (HOURS,), methodcaller(name))
        for name, count in counts.items()
    ]


def recency(days: int = LOOKBACK_DAYS) -> list[Feature]:
    """Build `browse_recency` to `buy_recency`: `days` minus days since the last event, or 0."""
    measures = {behavior: _latest_day(behavior, days) for behavior in BEHAVIORS}
    return [
        Feature(
            _windowed_name(f"{behavior}_recency", days),
            f"coalesce({days} - datediff(label_day, {measure.name}), 0)",
            (measure,),
            methodcaller("recency", COUNT_COLUMN_BY_BEHAVIOR[behavior], days),
        )
        for behavior, measure in measures.items()
    ]


def last_active_hours() -> list[Feature]:
    """Build `browse_until` to `buy_until`: end of the last active hour on the label day, or 0."""
    sql = "max(IF(age = 0 AND {} > 0, event_hour + 1, 0))"
    return [
        _measure_feature(
            Measure(f"{name}_until", sql.format(column)),
            methodcaller("closing_hour", column),
        )
        for name, column in COUNT_COLUMN_BY_BEHAVIOR.items()
    ]


@dataclass(frozen=True)
class FeatureBlock:
    """One entity's features, stored as a single array column in a feature matrix."""

    entity: Entity
    features: tuple[Feature, ...]

    @classmethod
    def of(cls, entity: Entity, *families: Iterable[Feature]) -> FeatureBlock:
        """Build a block from feature families, deduplicating features and preserving order."""
        features = (feature for family in families for feature in family)
        return cls(entity, tuple(dict.fromkeys(features)))

    @property
    def column(self) -> str:
        """The name of the array column."""
        return f"{self.entity.prefix}_features"

    @property
    def names(self) -> list[str]:
        """The prefixed feature names used in a matrix, such as `ui_cart_1d`."""
        return [f"{self.entity.prefix}_{feature.name}" for feature in self.features]


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered feature blocks of a matrix.

    Each entry in `shares` pairs an entity with a parent entity and adds the ratio of their event
    counts over the lookback window. These ratios form an extra array column, as do the `given`
    features, which are passed through from columns of the samples.
    """

    blocks: tuple[FeatureBlock, ...]
    shares: tuple[tuple[Entity, Entity], ...] = ()
    given: tuple[str, ...] = ()

    @cached_property
    def arrays(self) -> dict[str, list[str]]:
        """A mapping from each array column to its feature names."""
        arrays = {block.column: block.names for block in self.blocks}
        if self.shares:
            arrays[SHARES_COLUMN] = [
                f"{a.prefix}_share_of_{b.prefix}" for a, b in self.shares
            ]
        if self.given:
            arrays[GIVEN_COLUMN] = list(self.given)
        return arrays

    @property
    def columns(self) -> list[str]:
        """The names of the array columns."""
        return list(self.arrays)

    @property
    def widths(self) -> dict[str, int]:
        """A mapping from each array column to its length."""
        return {column: len(names) for column, names in self.arrays.items()}

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [name for names in self.arrays.values() for name in names]

    @cached_property
    def places(self) -> dict[str, tuple[str, int]]:
        """A mapping from each feature name to its array column and index."""
        return {
            name: (column, position)
            for column, names in self.arrays.items()
            for position, name in enumerate(names)
        }

    def element_sql(self, name: str) -> str:
        """Return the SQL expression that extracts a feature from its array."""
        return "get({}, {})".format(*self.places[name])

    @property
    def array_sql(self) -> list[str]:
        """SQL expressions for all array columns, given rows that contain the block columns."""
        arrays = [block.column for block in self.blocks]
        if self.shares:
            events = {
                e: self.element_sql(f"{e.prefix}_events_{LOOKBACK_DAYS}d")
                for e in ENTITIES
            }
            ratios = ", ".join(ratio_sql(events[a], events[b]) for a, b in self.shares)
            arrays.append(f"array({ratios}) AS {SHARES_COLUMN}")
        if self.given:
            arrays.append(
                f"array({', '.join(self.given)})::ARRAY<DOUBLE> AS {GIVEN_COLUMN}"
            )
        return arrays

    @property
    def reads_hours(self) -> bool:
        """Whether any feature depends on the hours of the label day's events."""
        return any(
            "event_hour" in m.sql for feature in self.features for m in feature.measures
        )

    @cached_property
    def features(self) -> tuple[Feature, ...]:
        """The distinct features across all entities."""
        return tuple(
            dict.fromkeys(
                feature for block in self.blocks for feature in block.features
            )
        )

    @property
    def span_days(self) -> int:
        """The longest lookback window of any feature, in days."""
        return max_lookback_days(self.features)

    def block(self, entity: Entity) -> FeatureBlock:
        """Return the feature block for an entity."""
        return next(block for block in self.blocks if block.entity == entity)

    def merged(self, *others: FeatureLayout) -> FeatureLayout:
        """Return this layout merged with the per-entity features and shares of `others`."""
        families: dict[Entity, list[tuple[Feature, ...]]] = {}
        for layout in (self, *others):
            for block in layout.blocks:
                families.setdefault(block.entity, []).append(block.features)
        blocks = tuple(
            FeatureBlock.of(entity, *groups) for entity, groups in families.items()
        )
        shares = (share for layout in (self, *others) for share in layout.shares)
        return FeatureLayout(blocks, tuple(dict.fromkeys(shares)), self.given)

    def without(self, *entities: Entity) -> FeatureLayout:
        """Return this layout without the features that involve any of the given entities."""
        blocks = tuple(block for block in self.blocks if block.entity not in entities)
        shares = tuple(filter(set(entities).isdisjoint, self.shares))
        return FeatureLayout(blocks, shares, self.given)


def required_measures(features: Iterable[Feature]) -> list[Measure]:
    """Return the distinct measures that the features depend on."""
    return list(
        dict.fromkeys(measure for feature in features for measure in feature.measures)
    )


def max_lookback_days(features: Iterable[Feature]) -> int:
    """Return the longest lookback window among the features, in days."""
    return max(measure.days for measure in required_measures(features))


def standard_block(entity: Entity, lookback_days: int = LOOKBACK_DAYS) -> FeatureBlock:
    """Build an entity's standard features, with `lookback_days` as the longest window.

    Active days and daily means apply to single-key entities (users, items and categories). Peak
    and quiet hours apply to entities whose key includes `user_id`.
    """
    families = [
        rolling_counts((lookback_days, *SHORT_WINDOWS)),
        buy_ratios([lookback_days]),
    ]
    families.append(hourly_profile())
    if len(entity.keys) == 1:
        families += [active_days(lookback_days), daily_means(lookback_days)]
    if "user_id" in entity.keys:
        families.append(extreme_hours())
    return FeatureBlock.of(entity, *families)


def standard_layout(lookback_days: int = LOOKBACK_DAYS) -> FeatureLayout:
    """Build the standard layout for all five entities: 265 features with a ten-day lookback."""
    return FeatureLayout(
        tuple(standard_block(entity, lookback_days) for entity in ENTITIES)
    )


def uniform_layout(*families: Sequence[Feature]) -> FeatureLayout:
    """Build a layout with the same feature families for all five entities."""
    return FeatureLayout(
        tuple(FeatureBlock.of(entity, *families) for entity in ENTITIES)
    )


STANDARD_LAYOUT = standard_layout()

_NESTED_ENTITIES = (
    (USER_ITEM, USER),
    (USER_ITEM, ITEM),
    (USER_ITEM, USER_CATEGORY),
    (USER_CATEGORY, USER),
    (USER_CATEGORY, CATEGORY),
    (ITEM, CATEGORY),
)

# All families for every entity (86 features each) plus six shares: 436 features in total. Each
# block starts with its standard features.
EXTENDED_LAYOUT = STANDARD_LAYOUT.merged(
    uniform_layout(
        active_days(),
        daily_means(),
        extreme_hours(),
        buy_ratios(SHORT_WINDOWS),
        rolling_counts([7]),
        event_counts(),
        recency(),
        last_active_hours(),
    ),
    FeatureLayout(blocks=(), shares=_NESTED_ENTITIES),
)

LAYOUTS = {"standard": STANDARD_LAYOUT, "extended": EXTENDED_LAYOUT}

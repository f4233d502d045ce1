"""Compute catalog features for one entity, using only data up to and including the label day.

The input is count rows: the entity's keys, `event_day` and the four behaviour counts, plus
`event_hour` and `events` for the hourly features. There may be any number of rows per key and day.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.functions.days import label_days_in_window
from buycast.operators.catalog import (
    Feature,
    Measure,
    required_measures,
    max_lookback_days,
)
from buycast.settings import DayRange


def sliding_measures(
    counts: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
    label_days: DayRange,
    aggregates: Sequence[str] = (),
    include_label: bool = False,
) -> DataFrame:
    """Compute sliding-window measures for each key on the label days when it has an event.

    Rows are pre-aggregated by key and day, so a window partition has at most one row per day, even
    for a hot key. The windows use RANGE frames rather than ROWS frames because days may be
    missing. Extra `aggregates` over the label day are computed in the same pass, as is the optional
    `label`: 1 if the key has a buy on the next day. Only the label uses future data.
    """
    measures = required_measures(features)
    daily_measures = dict.fromkeys(measure.daily or measure for measure in measures)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY day_number"
    window_exprs = [
        f"{m.over_days} OVER ({window_spec} RANGE {m.days - 1} PRECEDING) AS {m.name}"
        for m in measures
        if m.daily
    ]
    if include_label:
        aggregates = [*aggregates, "sum(buys) AS day_buys"]
        next_buy_day = f"lead(IF(day_buys > 0, day_number, NULL)) OVER ({window_spec})"
        window_exprs.append(f"IF({next_buy_day} = day_number + 1, 1, 0) AS label")
    input_days = label_days.widened(
        before=max_lookback_days(features) - 1, after=int(include_label)
    )
    return (
        counts.where(input_days.holds("event_day"))
        .withColumn("age", F.lit(0))
        .groupBy(*keys, "event_day")
        .agg(*_aggregates(daily_measures, aggregates))
        .withColumn("day_number", F.unix_date("event_day"))
        .selectExpr("*", "event_day AS label_day", *window_exprs)
        .where(label_days.holds("label_day"))
    )


def trailing_measures(
    counts: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
    label_days: DayRange,
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Compute measures for each key and label day with an event in the lookback window.

    Each row is exploded to the label days whose window contains it, then aggregated. This covers
    keys that are inactive on a label day and supports streaming input. A single label day needs
    only a plain aggregation. Extra `aggregates` may reference a row's `age` in days.
    """
    lookback_days = max_lookback_days(features)
    label_day = (
        F.lit(label_days.last)
        if len(label_days) == 1
        else F.explode(label_days_in_window(label_days, lookback_days))
    )
    return (
        counts.where(label_days.widened(before=lookback_days - 1).holds("event_day"))
        .withColumn("label_day", label_day)
        .withColumn("age", F.datediff("label_day", "event_day"))
        .groupBy(*keys, "label_day")
        .agg(*_aggregates(required_measures(features), aggregates))
    )


def _aggregates(
    measures: Iterable[Measure], extra_exprs: Sequence[str]
) -> list[Column]:
    return [
        F.expr(sql)
        for sql in (*extra_exprs, *(f"{m.sql} AS {m.name}" for m in measures))
    ]


def build_feature_table(
    counts: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
    label_days: DayRange,
) -> DataFrame:
    """Build a table with one row per key and active label day, and one column per feature."""
    feature_exprs = [f"{feature.sql} AS {feature.name}" for feature in features]
    measures = sliding_measures(counts, keys, features, label_days)
    return measures.selectExpr(*keys, "label_day", *feature_exprs)

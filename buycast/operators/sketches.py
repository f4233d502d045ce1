"""Approximate log statistics using mergeable sketches, to avoid shuffling every key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from buycast.functions.arrays import explode_literals
from buycast.functions.behavior import BEHAVIORS, BROWSE, COUNT_COLUMN_BY_BEHAVIOR
from buycast.functions.days import calendar, label_days_in_window
from buycast.settings import DayRange

# A quantile's rank error is at most the number of users divided by this value.
QUANTILE_ACCURACY = 10_000
# 2^15 registers give a standard error of 0.6%.
HLL_REGISTER_BITS = 15
# Pre-merge each day's sketches in this many buckets so no task receives one from every partition.
MERGE_PARTS = 64

_DISTINCT_KEYS = {
    "users": "user_id",
    "items": "item_id",
    "user_items": "xxhash64(user_id, item_id)",
    "user_categories": "xxhash64(user_id, item_category)",
}


def _group_by_day_and_part(events: DataFrame) -> GroupedData:
    bucket = F.spark_partition_id() % MERGE_PARTS
    return events.withColumn("part", bucket).groupBy("event_day", "part")


def estimate_activity_quantiles(
    user_totals: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles and the exact maximum of per-user totals for each behaviour."""
    stack_args = ", ".join(
        f"{code}, {COUNT_COLUMN_BY_BEHAVIOR[name]}" for name, code in BEHAVIORS.items()
    )
    probabilities = F.lit([permille / 1000 for permille in permilles])
    return (
        user_totals.selectExpr(
            f"stack({len(BEHAVIORS)}, {stack_args}) AS (behavior_type, total)"
        )
        .groupBy("behavior_type")
        .agg(
            F.count("*").alias("user_count"),
            F.max("total").alias("max_total"),
            F.percentile_approx("total", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("permille", F.get(F.lit(list(permilles)), "position"))
        .select("behavior_type", "permille", "user_count", "max_total", "estimate")
    )


def find_heavy_browsers(events: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Find users with more than `share` of a day's browses, using a daily frequent-items sketch.

    The sketch never undercounts, and overcounts by at most `tolerance` of the day's browses. There
    are therefore no false negatives, and no user below `share - tolerance` is returned.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must lie between 0 and the share")
    top_k = math.ceil(1 / (share - tolerance))
    # The sketch's error stays below 3.5 / max_items_tracked of the total.
    max_items_tracked = max(math.ceil(3.5 / tolerance), top_k)
    return (
        _group_by_day_and_part(events.where(F.col("behavior_type") == BROWSE))
        .agg(
            F.count("*").alias("browses"),
            F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS sketch"),
        )
        .groupBy("event_day")
        .agg(
            F.sum("browses").alias("day_browses"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr(
            "event_day", "day_browses", "inline(top) AS (user_id, browses_estimate)"
        )
        .where(F.col("browses_estimate") > share * F.col("day_browses"))
        .select("event_day", "user_id", "day_browses", "browses_estimate")
    )


def estimate_lookback_volumes(
    events: DataFrame, label_days: DayRange, spans: Sequence[int]
) -> DataFrame:
    """Return exact event counts and approximate distinct counts per label day and lookback span.

    Builds HyperLogLog sketches once per day, then unions them over each lookback window.
    """
    sketch_aggs = [
        F.expr(f"hll_sketch_agg({key}, {HLL_REGISTER_BITS}) AS {name}")
        for name, key in _DISTINCT_KEYS.items()
    ]
    merge_aggs = [F.sum("event_count").alias("event_count")]
    merge_aggs += [F.hll_union_agg(name).alias(name) for name in _DISTINCT_KEYS]
    estimates = [
        f"hll_sketch_estimate({name}) AS {name}_estimate" for name in _DISTINCT_KEYS
    ]
    volumes = (
        _group_by_day_and_part(
            events.where(label_days.widened(before=max(spans) - 1).holds("event_day"))
        )
        .agg(F.count("*").alias("event_count"), *sketch_aggs)
        .groupBy("event_day")
        .agg(*merge_aggs)
        .withColumn("span_days", explode_literals(spans))
        .withColumn(
            "label_day", F.explode(label_days_in_window(label_days, "span_days"))
        )
        .groupBy("label_day", "span_days")
        .agg(*merge_aggs)
        .selectExpr("label_day", "span_days", "event_count", *estimates)
    )
    grid = calendar(events.sparkSession, label_days).withColumn(
        "span_days", explode_literals(spans)
    )
    return grid.join(volumes, ["label_day", "span_days"], "left").fillna(0)

"""Exact profiles of the raw inputs: coverage, volume, crawlers and category conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buycast.functions.behavior import count_behaviors, is_buy
from buycast.functions.scores import ratio
from buycast.operators.cleaning import restrict_to_subset
from buycast.settings import CrawlerRule
from buycast.sources.schemas import PAIR
from buycast.sources.workspace import checkpoint_rows


def compute_column_coverage(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null fraction, computed in a single scan."""
    non_null_counts = [
        F.struct(F.lit(name).alias("column_name"), F.count(name).alias("filled_rows"))
        for name in df.columns
    ]
    return (
        df.agg(
            F.count("*").alias("total_rows"), F.array(*non_null_counts).alias("filled")
        )
        .select("total_rows", F.inline("filled"))
        .select("column_name", "total_rows", "filled_rows")
        .withColumn("coverage", ratio("filled_rows", "total_rows"))
    )


def find_sparse_columns(df: DataFrame, min_coverage: float) -> list[str]:
    """Return columns whose non-null fraction is below `min_coverage`. An empty table has none."""
    sparse = compute_column_coverage(df).where(
        (F.col("total_rows") > 0) & (F.col("coverage") < min_coverage)
    )
    sparse_names = {row.column_name for row in sparse.collect()}
    return [name for name in df.columns if name in sparse_names]


def audit_users(events: DataFrame, rule: CrawlerRule) -> DataFrame:
    """Summarize each user's activity and classify the user as ordinary, heavy_buyer or crawler."""
    classification = (
        F.when(rule.matches(), "crawler")
        .when(F.col("browses") > rule.browse_limit, "heavy_buyer")
        .otherwise("ordinary")
    )
    totals = events.groupBy("user_id").agg(
        *count_behaviors(),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("event_day").cast("int").alias("active_days"),
    )
    return totals.withColumn("verdict", classification)


def evaluate_crawler_rules(
    events: DataFrame, rules: Sequence[CrawlerRule]
) -> DataFrame:
    """Count the users, events, buys and pairs each rule would drop in one pass over user totals."""
    pair_totals = events.groupBy(*PAIR).agg(
        F.count("*").alias("events"), *count_behaviors()
    )
    user_totals = pair_totals.groupBy("user_id").agg(
        F.lit(1).alias("users"),
        F.count("*").alias("pairs"),
        *(F.sum(column).alias(column) for column in ("events", "browses", "buys")),
    )
    rule_metrics = [
        F.struct(
            F.lit(rule.browse_limit).alias("browse_limit"),
            F.lit(rule.buy_limit).alias("buy_limit"),
            *(
                F.expr(
                    f"coalesce(sum(IF({rule.sql}, {name}, 0)), 0L) AS {name}_dropped"
                )
                for name in ("users", "events", "buys", "pairs")
            ),
        )
        for rule in rules
    ]
    return (
        user_totals.agg(
            F.array(*rule_metrics).alias("effects"),
            F.expr("coalesce(sum(events), 0) AS total"),
        )
        .select(F.inline("effects"), "total")
        .withColumn("event_share", ratio("events_dropped", "total"))
        .drop("total")
    )


def aggregate_subset_traffic(events: DataFrame, subset: DataFrame) -> DataFrame:
    """Count total events, subset events and subset pairs per day, hour and behaviour."""
    group_keys = ["event_day", "event_hour", "behavior_type"]
    pair_counts = events.groupBy(*group_keys, *PAIR).agg(F.count("*").alias("events"))
    subset_counts = (
        restrict_to_subset(pair_counts, subset)
        .groupBy(*group_keys)
        .agg(F.sum("events").alias("subset_events"), F.count("*").alias("subset_pairs"))
    )
    return (
        events.groupBy(*group_keys)
        .agg(F.count("*").alias("event_count"))
        .join(subset_counts, group_keys, "left")
        .fillna(0, ["subset_events", "subset_pairs"])
        .withColumn("subset_share", ratio("subset_events", "event_count"))
    )


def build_daily_profile(events: DataFrame) -> DataFrame:
    """Compute daily volume, exact distinct counts and top-user volume; zero-fill missing days."""
    ids = ("user_id", "item_id", "item_category")
    levels = {
        "users": ids[:1],
        "items": ids[1:2],
        "categories": ids[2:],
        "pairs": ids[:2],
    }
    level_filters = {
        name: " AND ".join(f"{c} IS {'NOT NULL' if c in keys else 'NULL'}" for c in ids)
        for name, keys in levels.items()
    }
    grouping_sets = [["event_day", *keys] for keys in levels.values()]
    entity_counts = events.groupingSets(grouping_sets, "event_day", *ids).agg(
        F.count("*").alias("events"), F.count_if(is_buy()).alias("buys")
    )
    daily_stats = entity_counts.groupBy("event_day").agg(
        F.expr(f"sum(events) FILTER (WHERE {level_filters['users']}) AS event_count"),
        F.expr(f"sum(buys) FILTER (WHERE {level_filters['users']}) AS buys"),
        *(
            F.expr(f"count_if({predicate}) AS distinct_{name}")
            for name, predicate in level_filters.items()
        ),
        F.expr(
            f"max(events) FILTER (WHERE {level_filters['users']}) AS top_user_events"
        ),
    )
    daily_stats = checkpoint_rows(daily_stats)
    calendar = daily_stats.selectExpr(
        "explode(sequence(min(event_day), max(event_day))) AS event_day"
    )
    return calendar.join(daily_stats, "event_day", "left").fillna(0)


def find_category_conflicts(log: DataFrame, subset: DataFrame) -> DataFrame:
    """Return one row per item and category for items with multiple categories across the inputs."""
    combined = log.select("item_id", "item_category", "event_time").unionByName(
        subset.select("item_id", "item_category"), allowMissingColumns=True
    )
    item_categories = combined.groupBy("item_id", "item_category").agg(
        F.count("event_time").alias("log_rows"),
        F.expr("count_if(event_time IS NULL) AS subset_rows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    category_count = F.count("*").over(Window.partitionBy("item_id"))
    return (
        item_categories.withColumn("others", category_count - 1)
        .where("others > 0")
        .drop("others")
    )

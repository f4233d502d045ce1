"""Filter out crawler traffic and restrict items to the product subset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.functions.behavior import count_behaviors
from buycast.operators.joins import (
    get_broadcast_limit,
    join_lookup,
    estimate_lookup_bytes,
)
from buycast.operators.rollups import to_count_rows
from buycast.settings import CrawlerRule


def user_totals(events: DataFrame) -> DataFrame:
    """Count browses, favourites, cart adds and buys per user."""
    return events.groupBy("user_id").agg(*count_behaviors())


def find_crawlers(counts: DataFrame, rule: CrawlerRule) -> DataFrame:
    """Return the `user_id` of each user whose total behaviour counts match the crawler rule."""
    return (
        counts.groupBy("user_id")
        .agg(*crawler_totals())
        .where(rule.matches())
        .select("user_id")
    )


def crawler_totals() -> list[Column]:
    """Return the aggregates that sum browses and buys for crawler detection."""
    return [F.sum("browses").alias("browses"), F.sum("buys").alias("buys")]


def crawler_changes(
    counts: DataFrame, new_counts: DataFrame, rule: CrawlerRule
) -> DataFrame:
    """Return users flagged on all counts (`is_crawler`) or without `new_counts` (`was_crawler`)."""
    df = counts.selectExpr(
        "user_id", "browses", "buys", "0L AS new_browses", "0L AS new_buys"
    )
    df = df.union(new_counts.selectExpr("user_id", "0L", "0L", "browses", "buys"))
    return (
        df.groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in df.columns[1:]))
        .withColumn("is_crawler", rule.matches())
        .withColumns(
            {name: F.expr(f"{name} - new_{name}") for name in ("browses", "buys")}
        )
        .select("user_id", "is_crawler", rule.matches().alias("was_crawler"))
        .where("is_crawler OR was_crawler")
    )


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows that belong to the given users."""
    return join_lookup(df, users, ["user_id"], "left_anti")


def filter_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only rows that belong to the given users."""
    return join_lookup(df, users, ["user_id"], "left_semi")


def drop_crawlers(
    events: DataFrame,
    rule: CrawlerRule = CrawlerRule(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Drop all events from crawlers: users with very many browses and few buys.

    Users are classified on `history`, which defaults to `events`. Pass the full log when `events`
    is a slice of it, or only the days up to a cutoff to avoid leaking later behaviour.
    """
    counts = to_count_rows(events if history is None else history)
    return exclude_users(events, find_crawlers(counts, rule))


def restrict_to_subset(
    df: DataFrame, subset: DataFrame, row_count: int = 0
) -> DataFrame:
    """Keep rows whose item is in the product subset. Repeated subset items do not duplicate rows.

    Apply this after aggregating: Spark pushes a broadcast join down to the scan, while a shuffle
    join only shuffles the aggregated rows, with the partition count derived from `row_count`.
    """
    items = subset.select("item_id")
    estimated_bytes = estimate_lookup_bytes(items)
    size_hint = (
        estimated_bytes
        if estimated_bytes <= get_broadcast_limit(df.sparkSession)
        else None
    )
    return join_lookup(
        df, items.distinct(), ["item_id"], "left_semi", size_hint, row_count
    )


def subset_items(subset: DataFrame) -> DataFrame:
    """Aggregate the subset, which lists each item once per location, to one row per item."""
    return subset.groupBy("item_id").agg(
        F.min("item_category").alias("item_category"),
        F.count_distinct("item_category").alias("categories"),
        F.count("*").alias("source_rows"),
        F.count_distinct(F.nullif("item_geohash", F.lit(""))).alias("places"),
    )

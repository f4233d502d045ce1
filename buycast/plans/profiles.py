"""Profiling reports on the raw inputs, for choosing label days, thresholds and cluster sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.operators import profiling, sketches
from buycast.operators.catalog import WINDOWS
from buycast.operators.cleaning import user_totals
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS, CrawlerRule, Settings
from buycast.sources.inputs import Inputs
from buycast.sources.schemas import BEHAVIOR_LOG, PRODUCT_SUBSET


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-null rate of every column in the behaviour log and the product subset."""
    inputs = Inputs(spark, data_dir)
    log_coverage, subset_coverage = (
        profiling.compute_column_coverage(inputs.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (BEHAVIOR_LOG, PRODUCT_SUBSET)
    )
    return log_coverage.unionByName(subset_coverage)


def daily_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, distinct entity counts and skew to detect gaps and sale days."""
    return profiling.build_daily_profile(Shop(spark, data_dir).events)


def subset_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product subset's share of traffic by day, hour and behaviour type."""
    shop = Shop(spark, data_dir)
    return profiling.aggregate_subset_traffic(shop.events, shop.subset)


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items mapped to multiple categories, within or across the two inputs."""
    shop = Shop(spark, data_dir)
    return profiling.find_category_conflicts(shop.events, shop.subset)


def user_crawler_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate events per user and classify each user as ordinary, heavy buyer or crawler."""
    return profiling.audit_users(Shop(spark, data_dir).events, settings.crawler_rule)


def crawler_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    browse_limits: Sequence[int] = (500, 5_000, 50_000, 500_000),
    buy_limits: Sequence[int] = (10, 50, 250),
) -> DataFrame:
    """Count the users, events, purchases and pairs dropped over a grid of crawler thresholds."""
    rules = [
        CrawlerRule(browses, buys) for browses in browse_limits for buys in buy_limits
    ]
    return profiling.evaluate_crawler_rules(Shop(spark, data_dir).events, rules)


def approx_user_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (250, 500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of per-user activity; the upper tail suggests a browse limit."""
    return sketches.estimate_activity_quantiles(
        user_totals(Shop(spark, data_dir).events), permilles
    )


def approx_heavy_browsers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find each day's heavy hitters by share of browse events, to flag possible crawlers."""
    return sketches.find_heavy_browsers(Shop(spark, data_dir).events, share, tolerance)


def approx_candidate_volume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    spans: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Estimate user, item and pair counts per lookback window, to size feature and scoring jobs."""
    return sketches.estimate_lookback_volumes(
        Shop(spark, data_dir).events, settings.feature_days, spans
    )

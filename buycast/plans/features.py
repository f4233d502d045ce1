"""Per-entity feature tables and their underlying daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buycast.operators import catalog
from buycast.operators.features import build_feature_table, trailing_measures
from buycast.operators.rollups import (
    to_count_rows,
    daily_counts,
    aggregate_daily_counts_by_entity,
)
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS, Settings
from buycast.sources.workspace import Workspace


def _lookback_events(shop: Shop) -> DataFrame:
    return shop.clean_events(
        shop.settings.feature_days.widened(before=catalog.LOOKBACK_DAYS - 1)
    )


def _store_features(
    entity: catalog.Entity, shop: Shop, output_dir: str | None
) -> DataFrame:
    features = catalog.standard_block(entity).features
    counts = to_count_rows(_lookback_events(shop))
    features_df = build_feature_table(
        counts, entity.keys, features, shop.settings.feature_days
    )
    table = Workspace(shop.spark, output_dir).table(
        f"{entity.name}_features", "label_day"
    )
    return table.replace(features_df).read()


def user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write user rolling counts, ratios, hourly counts, active days, means and peak/quiet hours."""
    return _store_features(catalog.USER, Shop(spark, data_dir, settings), output_dir)


def item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write item rolling counts, ratios, hourly counts, active days and daily means."""
    return _store_features(catalog.ITEM, Shop(spark, data_dir, settings), output_dir)


def category_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write category rolling counts, ratios, hourly counts, active days and daily means."""
    return _store_features(
        catalog.CATEGORY, Shop(spark, data_dir, settings), output_dir
    )


def user_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write user-item rolling counts, ratios, hourly counts and peak/quiet hours."""
    return _store_features(
        catalog.USER_ITEM, Shop(spark, data_dir, settings), output_dir
    )


def user_category_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write user-category rolling counts, ratios, hourly counts and peak/quiet hours."""
    return _store_features(
        catalog.USER_CATEGORY, Shop(spark, data_dir, settings), output_dir
    )


def daily_entity_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write daily behaviour counts for all five entities, partitioned by entity and day."""
    counts = aggregate_daily_counts_by_entity(
        Shop(spark, data_dir, settings).clean_events()
    )
    table = Workspace(spark, output_dir).table(
        "daily_entity_counts", "entity", "event_day"
    )
    return table.replace(counts).read()


def rolling_counts_silent_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling counts per user, including label days on which the user is inactive.

    `idle_days` is the number of days since the user's latest event.
    """
    keys = catalog.USER.keys
    return trailing_measures(
        daily_counts(_lookback_events(Shop(spark, data_dir, settings)), keys),
        keys,
        catalog.rolling_counts(),
        settings.feature_days,
        aggregates=["min(age) AS idle_days"],
    )

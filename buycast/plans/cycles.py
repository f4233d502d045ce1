"""Time-to-purchase (interest cycle) statistics and the lookback windows derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buycast.operators import cycles
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.rollups import daily_counts
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS, DayRange, Settings
from buycast.sources.schemas import PAIR


def item_interest_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the days from first interaction to purchase for each item."""
    events = Shop(spark, data_dir, settings).clean_events()
    return cycles.cycles_by_item(cycles.interest_cycles(events))


def category_interest_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the days from first interaction to purchase for each category."""
    events = Shop(spark, data_dir, settings).clean_events()
    return cycles.cycles_by_category(cycles.interest_cycles(events))


def adaptive_lookback_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each candidate pair's behaviours over a window sized by its item's interest cycle."""
    shop = Shop(spark, data_dir, settings)
    pair_counts = restrict_to_subset(
        daily_counts(shop.clean_events(), PAIR), shop.subset
    )
    return cycles.adaptive_counts(pair_counts, DayRange.ending(settings.last_day)).drop(
        "label_day"
    )

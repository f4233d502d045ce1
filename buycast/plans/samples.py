"""Sample labelling, downsampling and bagging jobs, with reports for tuning their settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.functions.hashing import hash_bag, modulo_bag
from buycast.operators import samples, sampling
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.evaluation import true_buys
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS, Settings
from buycast.sources.schemas import SAMPLE
from buycast.sources.workspace import Workspace, checkpoint_rows


def _supervised_set(shop: Shop) -> DataFrame:
    return shop.samples(shop.settings.label_days)


def build_supervised_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label every user-item pair active on a label day by whether it has a next-day purchase.

    Only the `supervised_set` partitions from `settings.first_label_day` to
    `settings.last_label_day` are overwritten, so a single day can be rerun. Returns the full table.
    """
    samples_df = _supervised_set(Shop(spark, data_dir, settings))
    table = Workspace(spark, output_dir).table("supervised_set", "label_day")
    return table.replace_partitions(samples_df, settings.label_days).read()


def recent_pair_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build labelled samples for all pairs active in each label day's lookback window."""
    events = Shop(spark, data_dir, settings).clean_events()
    return samples.build_recent_samples(events, settings.label_days)


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the class imbalance and negative sampling rate, per label day and overall."""
    samples_df = _supervised_set(Shop(spark, data_dir, settings))
    return sampling.summarize_balance_by_day(
        samples_df, settings.negatives_per_positive
    )


def downsample_negatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly downsample negatives, seeded for reproducibility, and keep all positives."""
    samples_df = checkpoint_rows(
        _supervised_set(Shop(spark, data_dir, settings)).select(*SAMPLE, "label")
    )
    return sampling.sample_negatives(
        samples_df, settings.negatives_per_positive, settings.seed
    )


def assign_item_bags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Distribute items evenly across bags by item id hash, matching the training set."""
    events = Shop(spark, data_dir, settings).clean_events()
    item_counts = events.groupBy("item_id").agg(F.count("*").alias("event_count"))
    return item_counts.withColumn("bag", hash_bag(settings.bag_count))


def bag_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each bag's size and class balance when splitting by item id modulo the bag count."""
    samples_df = _supervised_set(Shop(spark, data_dir, settings))
    bagged_df = samples_df.withColumn("bag", modulo_bag(settings.bag_count))
    return sampling.summarize_balance_by_bag(bagged_df, settings.bag_count)


def candidate_recall_ceiling(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    spans: Sequence[int] = (1, 2, 3, 5, 10, 20),
) -> DataFrame:
    """Report the candidate count and maximum achievable recall for each lookback window.

    Candidates are the product subset pairs active within the window. Purchases by crawlers count
    as false negatives.
    """
    shop = Shop(spark, data_dir, settings)
    label_days = settings.label_days
    interactions = restrict_to_subset(
        shop.contacts(label_days, max(spans)), shop.subset
    )
    histogram = samples.build_recency_histogram(interactions, label_days)
    ground_truth = true_buys(shop.events, shop.subset)
    return samples.compute_recall_ceilings(histogram, ground_truth, label_days, spans)


def buy_rate_by_recency(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    span_days: int = 20,
) -> DataFrame:
    """Report the next-day purchase rate by recency and type of a pair's last interaction."""
    interactions = Shop(spark, data_dir, settings).contacts(
        settings.label_days, span_days
    )
    return samples.compute_buy_rates(
        samples.build_recency_histogram(interactions, settings.label_days)
    )

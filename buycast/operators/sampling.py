"""Negative downsampling and class balance summaries by day and item bag."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.functions.hashing import uniform_hash
from buycast.functions.scores import ratio
from buycast.sources.schemas import SAMPLE

_CLASS_COUNTS = ("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")


class ClassCounts(NamedTuple):
    """Counts of positive and negative samples."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, samples: DataFrame) -> ClassCounts:
        """Count the samples by label."""
        return cls(*samples.selectExpr(*_CLASS_COUNTS).first())

    @property
    def total(self) -> int:
        """Total number of samples."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0


def downsampling_predicate(
    counts: ClassCounts, negatives_per_positive: int, seed: int
) -> Column:
    """Build a filter that keeps all positives and samples negatives to about the target ratio.

    Selection is deterministic, based on a hash of the sample key and the seed.
    """
    target_negatives = negatives_per_positive * counts.positives
    if counts.negatives <= target_negatives:
        return F.lit(True)
    return (F.col("label") == 1) | (
        uniform_hash(SAMPLE, seed) < target_negatives / counts.negatives
    )


def sample_negatives(
    samples: DataFrame, negatives_per_positive: int, seed: int
) -> DataFrame:
    """Count the classes, then downsample the negatives. Scans `samples` twice."""
    return samples.where(
        downsampling_predicate(ClassCounts.of(samples), negatives_per_positive, seed)
    )


def sample_negatives_by(
    samples: DataFrame, group_column: str, negatives_per_positive: int, seed: int
) -> DataFrame:
    """Downsample negatives within each group, using that group's class counts.

    `group_column` should have low cardinality, such as `bag`.
    """
    predicate = F.lit(False)
    for group, *counts in (
        samples.groupBy(group_column).agg(*map(F.expr, _CLASS_COUNTS)).collect()
    ):
        group_predicate = downsampling_predicate(
            ClassCounts(*counts), negatives_per_positive, seed
        )
        predicate |= (F.col(group_column) == group) & group_predicate
    return samples.where(predicate)


def summarize_balance_by_day(
    samples: DataFrame, negatives_per_positive: int
) -> DataFrame:
    """Return class counts and keep rate per label day, plus a grand total row with a null day."""
    daily = samples.groupBy("label_day").agg(*map(F.expr, _CLASS_COUNTS))
    total = daily.selectExpr(
        "DATE(NULL)", "coalesce(sum(positives), 0L)", "coalesce(sum(negatives), 0L)"
    )
    return daily.union(total).selectExpr(
        "*",
        "try_divide(negatives, positives) AS negatives_per_positive",
        f"least(1D, try_divide({negatives_per_positive} * positives, negatives)) AS keep_rate",
    )


def summarize_balance_by_bag(samples: DataFrame, bag_count: int) -> DataFrame:
    """Return the size, class balance and sample share of every bag, including empty bags.

    `samples` must have a `bag` column.
    """
    bag_stats = samples.groupBy("bag").agg(
        F.count("*").alias("sample_count"),
        F.sum("label").alias("positives"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("user_id").alias("distinct_users"),
    )
    bags = samples.sparkSession.range(bag_count).selectExpr("INT(id) AS bag")
    return (
        bags.join(bag_stats, "bag", "left")
        .fillna(0)
        .selectExpr("collect_list(struct(*)) AS bags", "sum(sample_count) AS total")
        .selectExpr("inline(bags)", "total")
        .select(
            *bag_stats.columns, ratio("sample_count", "total").alias("sample_share")
        )
    )

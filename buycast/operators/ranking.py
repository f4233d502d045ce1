"""Exact ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buycast.functions.arrays import explode_literals
from buycast.operators.joins import join_lookup, get_rows_per_task
from buycast.sources.schemas import PAIR
from buycast.sources.workspace import checkpoint_rows, staged

# Log-scale bins grow by 0.4% each, so a group has a few thousand for any score distribution.
_SCORE_BAND = "rint(256 * signum(score) * log1p(abs(score) * 1e6))"


def ranking_order(tie_breakers: Sequence[str] = PAIR) -> list[Column]:
    """Return the sort order: score descending, then `tie_breakers` ascending."""
    return [F.desc("score"), *map(F.asc, tie_breakers)]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows whose score is null or NaN."""
    return scores.where("score IS NOT NULL AND NOT isnan(score)")


def deduplicate_scores(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Deduplicate pairs within each group, keeping the highest valid score."""
    return (
        filter_valid_scores(scores)
        .groupBy(*group_keys, *PAIR)
        .agg(F.max("score").alias("score"))
    )


def with_rank(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    rank_column: str = "pair_rank",
) -> DataFrame:
    """Add a 1-based rank per group, like `row_number`, without moving a whole group to one task.

    Range partitioning balances rows regardless of group sizes and ties. A row's rank is its
    position in its partition plus the group's row count in earlier partitions. The sorted rows are
    materialized so both steps see the same partitions, even after an executor is lost.
    """
    sorted_rows = staged(
        df.repartitionByRange(*group_keys, *order)
        .sortWithinPartitions(*group_keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = sorted_rows.groupBy(*group_keys, "slice").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*group_keys).orderBy("slice"))
    offsets = partition_stats.select(
        *group_keys, "slice", (last_rank - F.col("last_place")).alias("shift")
    )
    # Repartition because the scan combines several compressed partitions into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = join_lookup(
        sorted_rows.repartitionById(num_partitions, F.col("slice")),
        offsets,
        [*group_keys, "slice"],
    )
    return ranked.selectExpr(*df.columns, f"place + shift AS {rank_column}")


def prefilter_top_k(
    scores: DataFrame, group_keys: Sequence[str], k: int
) -> tuple[DataFrame, int]:
    """Return candidates containing each group's top `k` pairs, and the largest candidate count.

    Candidates are the distinct pairs at or above a score threshold. The threshold comes from a
    histogram, so low-scoring rows are scanned but never shuffled. The histogram is recomputed over
    deduplicated pairs only if duplicates leave a group with too few candidates.
    """
    scores = filter_valid_scores(scores)
    for histogram_input in (scores, deduplicate_scores(scores, group_keys)):
        lower_bounds = _score_lower_bounds(histogram_input, group_keys, 2 * k)
        filtered = join_lookup(scores, lower_bounds, group_keys).where("score >= floor")
        candidates = checkpoint_rows(
            deduplicate_scores(filtered, [*group_keys, "has_tail"])
        )
        sizes = candidates.groupBy(*group_keys, "has_tail").agg(
            F.count("*").alias("size")
        )
        max_size, needs_retry = sizes.selectExpr(
            "max(size)", f"any(has_tail AND size < {k})"
        ).first()
        if not needs_retry:
            break
    return candidates.drop("has_tail"), max_size or 0


def _score_lower_bounds(
    scores: DataFrame, group_keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Per group, find a threshold keeping at least `min_rows` rows (or all) and flag any tail."""
    histogram = scores.groupBy(*group_keys, F.expr(_SCORE_BAND)).agg(
        F.count("*").alias("size"), F.min("score").alias("lowest")
    )
    window = Window.partitionBy(*group_keys).orderBy(F.desc("lowest"))
    return (
        histogram.withColumn(
            "needed", F.sum("size").over(window) - F.col("size") < min_rows
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("min(IF(needed, lowest, NULL)) AS floor"),
            F.expr("any(!needed) AS has_tail"),
        )
    )


def select_top_k(scores: DataFrame, group_keys: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` pairs per group with their `pair_rank`; smaller groups are kept in full.

    Invalid scores are ignored, and duplicate pairs keep their highest score. Range-partitioned
    ranking is used when many ties or a very large `k` produce a large candidate set.
    """
    candidates, max_size = prefilter_top_k(scores, group_keys, k)
    if max_size <= min(4 * k, get_rows_per_task(scores.sparkSession)):
        window = Window.partitionBy(*group_keys).orderBy(*ranking_order())
        ranked = candidates.withColumn(
            "pair_rank", F.row_number().over(window).cast("long")
        )
    else:
        ranked = with_rank(candidates, group_keys, ranking_order())
    return ranked.where(F.col("pair_rank") <= k)


def compute_score_thresholds(
    scores: DataFrame, group_keys: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Return each group's score at each cutoff rank and the number of pairs at or above it."""
    candidates, _ = prefilter_top_k(scores, group_keys, max(cutoffs))
    rank_ranges = (
        with_rank(candidates, group_keys, ranking_order())
        .groupBy(*group_keys, "score")
        .agg(
            F.min("pair_rank").alias("first_rank"),
            F.max("pair_rank").alias("last_rank"),
        )
    )
    thresholds = (
        rank_ranges.withColumn("cutoff", explode_literals(cutoffs))
        .where("first_rank <= cutoff")
        .groupBy(*group_keys, "cutoff")
        .agg(F.min("score").alias("threshold"), F.max("last_rank").alias("admitted"))
    )
    pair_counts = (
        deduplicate_scores(scores, group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("listed"))
    )
    columns = [*group_keys, "cutoff", "listed", "threshold", "admitted"]
    return thresholds.join(pair_counts, list(group_keys)).select(*columns)

"""Evaluate predictions against actual buys: precision, recall, F1 and ROC AUC.

Predictions are joined to the ground truth on `label_day`, the day before the buy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.functions.arrays import explode_literals
from buycast.functions.behavior import is_buy
from buycast.functions.days import calendar
from buycast.functions.scores import f1_score, precision_recall_f1
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.joins import join_lookup
from buycast.operators.ranking import with_rank
from buycast.operators.voting import votes_by_cutoff
from buycast.settings import DayRange
from buycast.sources.schemas import PAIR, SAMPLE
from buycast.sources.workspace import checkpoint_rows

_IS_COMPLETE_PREDICTION = "user_id IS NOT NULL AND item_id IS NOT NULL"


def true_buys(events: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Return the distinct pairs bought the day after each `label_day`, optionally in `subset`."""
    buys = events.where(is_buy()).select(
        *PAIR, F.date_sub("event_day", 1).alias("label_day")
    )
    return (
        buys.distinct()
        if subset is None
        else restrict_to_subset(buys.distinct(), subset)
    )


def with_label(df: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add `label`: 1 if the row's pair is bought on the day after its `label_day`, else 0."""
    labelled = df.join(ground_truth.withColumn("label", F.lit(1)), list(SAMPLE), "left")
    return labelled.selectExpr(*df.columns, "coalesce(label, 0) AS label")


def with_actual(report: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add `actual`, the number of ground-truth buys for each `label_day`, to aggregated rows."""
    buy_counts = ground_truth.groupBy("label_day").agg(F.count("*").alias("actual"))
    joined = report.join(buy_counts, "label_day", "left")
    return joined.selectExpr(*report.columns, "coalesce(actual, 0L) AS actual")


def deduplicate_predictions(submissions: DataFrame) -> DataFrame:
    """Deduplicate predictions per run. Null-id rows are kept to show the run covered the day."""
    label_day = F.date_sub("predict_day", 1).alias("label_day")
    predictions = submissions.select("run_name", label_day, *PAIR).distinct()
    return predictions.withColumn(
        "guess", F.expr(f"IF({_IS_COMPLETE_PREDICTION}, 1L, 0L)")
    )


def evaluate_runs(submissions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each run and day with submitted rows."""
    counts = (
        with_label(deduplicate_predictions(submissions), ground_truth)
        .groupBy("run_name", "label_day")
        .agg(F.sum("guess").alias("predicted"), F.sum("label").alias("hits"))
    )
    predict_day = F.date_add("label_day", 1).alias("predict_day")
    return with_actual(counts, ground_truth).select(
        "run_name", predict_day, "predicted", "actual", "hits", *precision_recall_f1()
    )


def errors_by_category(
    submissions: DataFrame, ground_truth: DataFrame, items: DataFrame
) -> DataFrame:
    """Count hits, false positives and false negatives per run and category, looked up in `items`.

    False negatives are derived from buy counts per day and category, which avoids replicating the
    ground truth for every run.
    """
    predictions = with_label(deduplicate_predictions(submissions), ground_truth)
    outcomes = predictions.unionByName(
        ground_truth.withColumn("buy", F.lit(1)), allowMissingColumns=True
    )
    categories = items.select("item_id", "item_category")
    daily_counts = (
        join_lookup(outcomes, categories, ["item_id"], "left")
        .groupBy("run_name", "label_day", "item_category")
        .agg(*(F.sum(column).alias(column) for column in ("guess", "label", "buy")))
        .transform(checkpoint_rows)
    )
    runs = daily_counts.where("run_name IS NOT NULL")
    buys = daily_counts.where("run_name IS NULL").drop("run_name")
    buys_per_run = (
        runs.select("run_name", "label_day").distinct().join(buys, "label_day")
    )
    return (
        runs.unionByName(buys_per_run)
        .fillna(0, ["guess", "label", "buy"])
        .groupBy("run_name", "item_category")
        .agg(
            F.sum("label").alias("hits"),
            F.expr("sum(guess - label) AS wrong"),
            F.expr("sum(buy - label) AS missed"),
        )
        .where("hits + wrong + missed > 0")
        .select("*", f1_score("hits", "hits + wrong", "hits + missed"))
    )


def evaluate_votes(
    top_ranked: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int],
    vote_thresholds: Sequence[int],
) -> DataFrame:
    """Evaluate the ensemble vote for each label day, cutoff and minimum vote count."""
    votes = votes_by_cutoff(
        with_label(top_ranked, ground_truth), [*SAMPLE, "label"], cutoffs
    )
    counts = (
        votes.groupBy("label_day", "cutoff", "votes")
        .agg(F.count("*").alias("pairs"), F.sum("label").alias("bought"))
        .withColumn("min_votes", explode_literals(vote_thresholds))
        .groupBy("label_day", "cutoff", "min_votes")
        .agg(
            F.expr("sum(IF(votes >= min_votes, pairs, 0L)) AS predicted"),
            F.expr("sum(IF(votes >= min_votes, bought, 0L)) AS hits"),
        )
    )
    return with_actual(counts, ground_truth).select(
        "label_day",
        "cutoff",
        "min_votes",
        "predicted",
        "actual",
        "hits",
        *precision_recall_f1(),
    )


def ranking_quality(
    ranked: DataFrame, group_keys: Sequence[str], cutoff: int
) -> DataFrame:
    """Compute `listed`, `positives`, `hits` within `cutoff` and `roc_auc` for each group.

    Groups must be labelled and fully ranked. The AUC is exact: it is the Mann-Whitney statistic,
    with tied scores assigned their mean rank. It is null for a group with only one class.
    """
    ties = ranked.groupBy(*group_keys, "score").agg(
        F.count("*").alias("size"),
        F.sum("label").alias("positives"),
        F.expr(f"count_if(label = 1 AND pair_rank <= {cutoff}) AS hits"),
        F.expr("(min(pair_rank) + max(pair_rank)) / 2 AS mean_rank"),
    )
    totals = ties.groupBy(*group_keys).agg(
        F.sum("size").alias("listed"),
        F.sum("positives").alias("positives"),
        F.sum("hits").alias("hits"),
        F.expr("sum(positives * mean_rank) AS rank_sum"),
    )
    inversions = "rank_sum - DOUBLE(positives) * (positives + 1) / 2"
    roc_auc = f"1 - try_divide({inversions}, DOUBLE(positives) * (listed - positives)) AS roc_auc"
    return totals.selectExpr(*group_keys, "listed", "positives", "hits", roc_auc)


def best_cutoffs(
    ranked: DataFrame, ground_truth: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Find the smallest cutoff that maximises F1 for each fully ranked group.

    F1 only increases at a hit, so the only candidates are the ranks of the hits and rank 1.
    """
    hits = ranked.join(ground_truth, list(SAMPLE), "left_semi").select(
        *group_keys, "pair_rank", "score"
    )
    first_rows = ranked.where("pair_rank = 1").selectExpr(*hits.columns, "0L AS hits")
    candidates = with_rank(hits, group_keys, [F.asc("pair_rank")], "hits").unionByName(
        first_rows
    )
    buy_counts = ground_truth.groupBy("label_day").agg(F.count("*").alias("actual"))
    candidates = join_lookup(candidates, buy_counts, ["label_day"], "left").fillna(
        0, ["actual"]
    )
    result_sql = "struct(pair_rank AS best_cutoff, hits, actual, score AS cutoff_score, f1_score)"
    return (
        candidates.select("*", f1_score(predicted="pair_rank"))
        .groupBy(*group_keys)
        .agg(F.expr(f"max_by({result_sql}, struct(f1_score, -pair_rank)) AS best"))
        .select(*group_keys, "best.*")
    )


def best_vote_cutoff(labelled_votes: DataFrame, actual: int) -> tuple[int, float]:
    """Return the smallest cutoff that maximises F1 over `labelled_votes`, and that F1.

    F1 only increases at a hit. With hits sorted last among tied ranks, a hit's overall row number
    is the prediction count, and its row number among the hits is the cumulative hit count.
    """
    sort_order = [F.asc("deciding_rank"), F.asc("label")]
    df = labelled_votes.selectExpr("0 AS list", "deciding_rank", "label")
    hits = with_rank(df, ["list"], sort_order, "predicted").where("label = 1")
    hits = with_rank(hits, ["list"], [F.asc("predicted")], "hits")
    scores = hits.select("deciding_rank", f1_score(actual=f"{actual}L"))
    return tuple(
        scores.orderBy(F.desc("f1_score"), "deciding_rank").first() or (1, 0.0)
    )


def hits_by_hour(submissions: DataFrame, first_buys: DataFrame) -> DataFrame:
    """Compute each run's cumulative hits and F1 at the end of every hour.

    Both inputs must cover the same single day. `first_buys` has one row per bought pair, with the
    `event_hour` of its earliest buy.
    """
    buys = first_buys.withColumnRenamed("event_hour", "buy_hour")
    cumulative_buys = (
        buys.groupBy("buy_hour")
        .count()
        .withColumn("event_hour", F.expr("explode(sequence(buy_hour, 23))"))
        .groupBy("event_hour")
        .agg(F.sum("count").alias("actual"))
    )
    runs = (
        deduplicate_predictions(submissions)
        .join(buys, list(PAIR), "left")
        .groupBy("run_name", "buy_hour")
        .agg(F.sum("guess").alias("guesses"))
        .withColumn("event_hour", explode_literals(range(24)))
        .groupBy("run_name", "event_hour")
        .agg(
            F.sum("guesses").alias("predicted"),
            F.expr("sum(IF(buy_hour <= event_hour, guesses, 0L)) AS hits"),
        )
    )
    # Safe to broadcast: at most one row per hour of the day.
    joined = runs.join(F.broadcast(cumulative_buys), "event_hour", "left").fillna(
        0, ["actual"]
    )
    return joined.select(
        "run_name", "event_hour", "predicted", "actual", "hits", f1_score()
    )


def evaluate_days(
    predictions: DataFrame, ground_truth: DataFrame, label_days: DayRange
) -> DataFrame:
    """Compute precision, recall and F1 per label day. Predictions must already be deduplicated."""
    counts = (
        with_label(predictions, ground_truth)
        .groupBy("label_day")
        .agg(F.count("*").alias("predicted"), F.sum("label").alias("hits"))
    )
    days = (
        calendar(predictions.sparkSession, label_days)
        .join(counts, "label_day", "left")
        .fillna(0)
    )
    return with_actual(days, ground_truth).select(
        "label_day", "predicted", "actual", "hits", *precision_recall_f1()
    )


def calibration(
    labelled: DataFrame, group_keys: Sequence[str], bin_edges: Sequence[float]
) -> DataFrame:
    """Compare mean score with observed buy rate per group and `band` (count of edges <= score)."""
    band_sql = " + ".join(f"INT(score >= {edge!r}D)" for edge in bin_edges)
    return labelled.groupBy(*group_keys, F.expr(band_sql).alias("band")).agg(
        F.count("*").alias("listed"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("buy_rate"),
    )

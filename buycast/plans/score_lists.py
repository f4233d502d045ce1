"""Jobs that rank, ensemble and evaluate score lists from external models.

A score list is one model's rows for one label day. Null and NaN scores are ignored, pairs are
deduplicated by keeping the highest score, and ties are broken by ascending user id, then item id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buycast.functions.scores import f1_score
from buycast.models.stacking import stack_lists
from buycast.operators import evaluation, ranking, voting
from buycast.plans.shop import Shop
from buycast.session import run_concurrently
from buycast.settings import DEFAULTS, Settings
from buycast.sources.inputs import Inputs
from buycast.sources.schemas import MODEL_SCORES, PAIR
from buycast.sources.workspace import Workspace

LIST_KEYS = ("model_name", "label_day")
CUTOFFS = (100, 1_000, 35_000)


def _read_top_k(inputs: Inputs, cutoff: int) -> DataFrame:
    return ranking.select_top_k(inputs.read(MODEL_SCORES), LIST_KEYS, cutoff)


def _rank_all_scores(inputs: Inputs) -> DataFrame:
    scores = ranking.deduplicate_scores(inputs.read(MODEL_SCORES), LIST_KEYS)
    return ranking.with_rank(scores, LIST_KEYS, ranking.ranking_order())


def rank_top_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each list's pairs by score and keep the top `settings.cutoff`."""
    return _read_top_k(Inputs(spark, data_dir), settings.cutoff)


def vote_score_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select pairs by voting across each day's score lists and write them to `voted_pairs`.

    A pair must rank in the top `settings.cutoff` of at least `settings.min_votes` lists.
    """
    top_k = _read_top_k(Inputs(spark, data_dir), settings.cutoff)
    voted_df = voting.vote(top_k, ["label_day", *PAIR], settings.min_votes)
    return (
        Workspace(spark, output_dir)
        .table("voted_pairs", "label_day")
        .replace(voted_df)
        .read()
    )


def vote_cutoff_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (100, 1_000, 10_000, 35_000, 100_000),
    vote_limits: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Rank once, then evaluate voting over a grid of cutoffs and minimum vote counts."""
    shop = Shop(spark, data_dir)
    top_k, ground_truth = run_concurrently(
        spark, lambda: _read_top_k(shop.inputs, max(cutoffs)), shop.truth
    )
    return evaluation.evaluate_votes(top_k, ground_truth, cutoffs, vote_limits)


def model_agreement(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Measure the overlap between the models' top-k lists to assess whether voting can help."""
    return voting.list_overlaps(
        _read_top_k(Inputs(spark, data_dir), max(cutoffs)), cutoffs
    )


def score_list_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each score list's F1 at the cutoff and its exact ROC AUC."""
    shop = Shop(spark, data_dir)
    ranked_df, ground_truth = run_concurrently(
        spark, lambda: _rank_all_scores(shop.inputs), shop.truth
    )
    labelled_df = evaluation.with_label(ranked_df, ground_truth)
    metrics = evaluation.ranking_quality(labelled_df, LIST_KEYS, settings.cutoff)
    f1 = f1_score(predicted=f"least(listed, {settings.cutoff})")
    return evaluation.with_actual(metrics, ground_truth).select(
        *LIST_KEYS, "listed", "positives", "hits", "actual", f1, "roc_auc"
    )


def best_f1_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all possible cutoffs for the one that maximizes each score list's F1."""
    shop = Shop(spark, data_dir)
    ranked_df, ground_truth = run_concurrently(
        spark, lambda: _rank_all_scores(shop.inputs), shop.truth
    )
    return evaluation.best_cutoffs(ranked_df, ground_truth, LIST_KEYS)


def approx_score_cutoffs(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute each list's top-k score thresholds so that serving can filter instead of rank.

    A histogram prunes each list to its highest scores, from which the exact threshold is computed.
    With ties, more pairs than the cutoff may meet the threshold.
    """
    return ranking.compute_score_thresholds(
        Inputs(spark, data_dir).read(MODEL_SCORES), LIST_KEYS, cutoffs
    )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[float] = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3),
) -> DataFrame:
    """Compare each list's scores with the observed purchase rate in each score bin.

    Models trained on downsampled negatives overestimate purchase probability. This does not affect
    ranking, but matters when scores are averaged or interpreted as probabilities.
    """
    inputs = Inputs(spark, data_dir)
    scores = ranking.deduplicate_scores(inputs.read(MODEL_SCORES), LIST_KEYS)
    labelled_df = evaluation.with_label(scores, evaluation.true_buys(inputs.events()))
    return evaluation.calibration(labelled_df, LIST_KEYS, edges)


def stack_score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stacking model on the first day's score lists and score the pairs of later days."""
    inputs = Inputs(spark, data_dir)
    return stack_lists(inputs.read(MODEL_SCORES), evaluation.true_buys(inputs.events()))

"""Tests for ranking, voting and ranking metrics against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from buycast import Settings
from buycast.functions.arrays import create_small_dataframe
from buycast.operators import evaluation, ranking
from buycast.plans import score_lists, score_lists_sql
from tests.shops import december, write_shop
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    collect_sorted_rows,
    run_sql,
)

SCORES_SCHEMA = "model int, user_id bigint, item_id bigint, score double"


def make_random_score_lists(score_fn):
    """Return rows for three score lists of skewed sizes, each with unique user-item pairs."""
    rng = random.Random(3)
    sizes = enumerate([900, 1, 60])
    return [
        (model, n % 31 - 9, n // 31, score_fn(rng))
        for model, size in sizes
        for n in range(size)
    ]


def rank_in_python(rows, cutoff=None):
    ranked_rows = []
    for model in {row[0] for row in rows}:
        model_rows = sorted(
            (row for row in set(rows) if row[0] == model), key=lambda r: (-r[3], r[1:3])
        )
        ranked_rows += [
            (*row, rank) for rank, row in enumerate(model_rows[:cutoff], start=1)
        ]
    return sorted(ranked_rows)


SCORE_PATTERNS = {
    "distinct": lambda rng: rng.random(),
    "all tied": lambda rng: 0.5,
    "extreme": lambda rng: rng.choice([-1, 1])
    * rng.choice([1e-300, 3.0, 1e308, float("inf")]),
}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("pattern", SCORE_PATTERNS)
def test_ranks_are_consecutive_across_partitions(spark, pattern):
    rows = make_random_score_lists(SCORE_PATTERNS[pattern])
    scores_df = create_small_dataframe(spark, rows, SCORES_SCHEMA)
    assert collect_sorted_rows(
        ranking.with_rank(scores_df, ["model"], ranking.ranking_order())
    ) == (rank_in_python(rows))
    assert collect_sorted_rows(
        ranking.select_top_k(scores_df, ["model"], 25)
    ) == rank_in_python(rows, 25)


def test_top_k_prefilter_limits_rows_to_rank(spark):
    scores_df = create_small_dataframe(
        spark, make_random_score_lists(SCORE_PATTERNS["distinct"]), SCORES_SCHEMA
    )
    _, max_group_size = ranking.prefilter_top_k(scores_df, ["model"], 10)
    assert 10 <= max_group_size < 40


def test_top_k_deduplicates_pairs_before_cutoff(spark):
    rows = (
        make_random_score_lists(SCORE_PATTERNS["distinct"]) + [(0, 99, 99, 2.0)] * 500
    )
    top_k_df = ranking.select_top_k(
        create_small_dataframe(spark, rows, SCORES_SCHEMA), ["model"], 10
    )
    assert collect_sorted_rows(top_k_df) == rank_in_python(rows, 10)


def test_tied_scores_do_not_cause_partition_skew(spark, without_coalescing):
    scores_df = spark.range(8_000).selectExpr(
        "0 model", "1L user_id", "id item_id", "0.5D score"
    )
    ranked_df = ranking.with_rank(scores_df, ["model"], ranking.ranking_order())
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2_000
    )


def test_auc_gives_half_credit_for_ties(spark):
    rows = make_random_score_lists(lambda rng: rng.randrange(6) / 5)
    scores_df = create_small_dataframe(spark, rows, SCORES_SCHEMA).selectExpr(
        "*", "INT(user_id < 20 * score) AS label"
    )
    ranked_df = ranking.with_rank(scores_df, ["model"], ranking.ranking_order())
    metrics_df = evaluation.ranking_quality(ranked_df, ["model"], cutoff=5)
    auc_by_model = {row.model: row.roc_auc for row in metrics_df.collect()}
    assert auc_by_model[1] is None
    for model in (0, 2):
        label_score_pairs = [
            (int(user_id < 20 * score), score)
            for m, user_id, _, score in rows
            if m == model
        ]
        assert auc_by_model[model] == pytest.approx(
            brute_force_auc(*zip(*label_score_pairs))
        )


def test_voting_uses_cutoff_and_min_votes_from_settings(spark, tmp_path, output_dir):
    rankings = {"a": [1, 2, 3, 4], "b": [2, 1, 3, 4], "c": [2, 4, 3, 1]}
    scores = [
        (model, december(16), 7, item_id, 1 / rank)
        for model, item_ids in rankings.items()
        for rank, item_id in enumerate(item_ids, start=1)
    ]
    data_dir = write_shop(tmp_path, model_scores=scores)
    settings = Settings(cutoff=2, min_votes=2)
    score_lists.vote_score_lists(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        score_lists.vote_score_lists(spark, data_dir, output_dir, settings)
    ) == [
        (december(16), 7, 1, 2, 1, None),
        (december(16), 7, 2, 3, 1, 2),
    ]


def test_jobs_match_sql_when_ties_span_default_cutoff(spark, tmp_path):
    scores = [
        ("m", december(16), n % 300, n // 300, n % 70 / 70) for n in range(90_000)
    ]
    data_dir = write_shop(tmp_path, model_scores=scores)
    for job, sql in [
        (score_lists.rank_top_pairs, score_lists_sql.TOP_PAIRS),
        (score_lists.approx_score_cutoffs, score_lists_sql.SCORE_THRESHOLDS),
    ]:
        assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))

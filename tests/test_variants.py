"""Tests for model variants and the daily pipeline: training data, voting and restarts."""

import math
import random
from collections import defaultdict

import pytest

from buycast import DayRange, Settings
from buycast.functions.arrays import create_small_dataframe
from buycast.functions.behavior import BROWSE, BUY, CART
from buycast.models.learners import BoostedTrees
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.evaluation import best_vote_cutoff
from buycast.operators.samples import build_contact_samples
from buycast.plans import matrices_sql
from buycast.plans.shop import Shop
from buycast.sources.workspace import checkpoint_rows
from tests.shops import december, make_event, make_planted_signal_shop, write_shop
from tests.support import assert_same_rows, run_sql

SMALL_MODEL = BoostedTrees(tree_count=2, feature_share=1.0, min_leaf_rows=5)
# In the planted-signal dataset, 50 user-item pairs per day are added to cart and then purchased.
TOP_50_SETTINGS = Settings(cutoff=50)
PLANTED_BUYS = {row[1:3] for row in make_planted_signal_shop()["behavior_updates"]}


def chosen_pairs(rows):
    return {(row.user_id, row.item_id) for row in rows if row.chosen}


def assert_rows_match_matrix(df, data_dir, sql):
    join_keys = df.select("user_id", "item_id", "label_day").toArrow()
    filtered_sql = f"FROM ({sql}) SEMI JOIN kept USING (user_id, item_id, label_day)"
    expected = run_sql(data_dir, filtered_sql, kept=join_keys)
    assert_same_rows(df.select(*expected.column_names), expected)


def assert_third_ranks_match_scores(rows):
    ranks_by_pair = defaultdict(list)
    for bag in range(5):
        sorted_rows = sorted(
            rows, key=lambda row: (-row.scores[bag], row.user_id, row.item_id)
        )
        for rank, row in enumerate(sorted_rows, start=1):
            ranks_by_pair[row[:2]].append(rank)
    assert rows and all(
        row.third_rank == sorted(ranks_by_pair[row[:2]])[2] for row in rows
    )


def test_inactive_sample_features_match_recent_inference_set(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    days = DayRange.ending(december(18), 3)
    pairs_df = restrict_to_subset(
        build_contact_samples(shop.contacts(days, 999), days), shop.subset
    )
    features_df = shop.with_features(checkpoint_rows(pairs_df), days).where(
        "label_day = '2024-12-18'"
    )
    expected = run_sql(odd_dir, matrices_sql.RECENT_INFERENCE_SET)
    assert_same_rows(
        features_df.where("idle_days < 10").select(*expected.column_names), expected
    )
    stale_rows = features_df.where("idle_days >= 10").collect()
    assert stale_rows and all(
        not any(row.ui_features) and any(row.c_features) for row in stale_rows
    )


@pytest.fixture(scope="module")
def slow_dir(tmp_path_factory):
    """Write a dataset where 20 pairs per day are added to cart and purchased three days later."""
    pair_ids = iter(random.Random(3).sample(range(100 * 200), 2_400))
    events = []
    for day in range(-5, 19):
        for i in range(100):
            user_id, item_id = divmod(next(pair_ids), 200)
            events.append(make_event(user_id, item_id, CART if i < 20 else BROWSE, day))
            if i < 20 and day + 3 < 19:
                events.append(make_event(user_id, item_id, BUY, day + 3))
    subset = [(item_id, None, 1) for item_id in range(200)]
    return write_shop(
        tmp_path_factory.mktemp("slow"), behavior_log=events, product_subset=subset
    )


def test_best_vote_cutoff_counts_all_tied_pairs(spark):
    rank_label_pairs = [
        (1, 0),
        (2, 1),
        (3, 1),
        (3, 0),
        (3, 0),
        (3, 0),
        (3, 0),
        (3, 0),
        (9, 0),
    ]
    votes_df = create_small_dataframe(
        spark, rank_label_pairs, "deciding_rank bigint, label int"
    )
    assert best_vote_cutoff(votes_df, actual=4) == (2, 1 / 3)
    assert best_vote_cutoff(votes_df.where("label = 0"), actual=4) == (1, 0)

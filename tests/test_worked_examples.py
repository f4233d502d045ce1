"""Tests on small synthetic datasets with hand-computed expected results."""

import pytest

from buycast import Settings
from buycast.functions.behavior import BROWSE, BUY, CART, FAV
from buycast.plans import cycles, evaluation, matrices, samples, score_lists
from tests.shops import december, make_event, write_shop
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    events = [
        # Item 1 is purchased after 3 and 0 days; a repeat purchase does not start a new cycle.
        make_event(1, 1, BROWSE, 2),
        make_event(1, 1, CART, 4),
        make_event(1, 1, BUY, 5),
        make_event(1, 1, BUY, 9),
        make_event(2, 1, CART, 4, hour=8),
        make_event(2, 1, BUY, 4, hour=9),
        # Item 2 is purchased by one user after 1 day; item 3 is never purchased.
        make_event(2, 2, FAV, 4, category=2),
        make_event(2, 2, BUY, 5, category=2),
        make_event(3, 3, CART, 4, category=2),
        *(make_event(4, 1, BROWSE, day) for day in (15, 16, 18, 18)),
        *(make_event(4, 3, FAV, day, category=2) for day in (8, 9, 18)),
    ]
    predicted_pairs = [(1, 1), (1, 1), (3, 3), (5, 9), (None, 1)]
    scores_by_model = {
        "a": [(1, 1, 0.9), (3, 3, 0.5), (2, 2, 0.2)],
        "b": [(2, 2, 0.8), (1, 1, 0.1)],
    }
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        behavior_log=events,
        product_subset=[(1, None, 1), (2, None, 2), (3, None, 2)],
        submitted_pairs=[("run", december(5), *pair) for pair in predicted_pairs],
        model_scores=[
            (model, december(4), *row)
            for model, rows in scores_by_model.items()
            for row in rows
        ],
    )


def test_interest_cycles(spark, shop_dir):
    assert collect_sorted_rows(cycles.item_interest_cycle(spark, shop_dir)) == [
        (1, 2, 1, 1.5, 3),
        (2, 1, 0, 1.0, 1),
    ]
    assert collect_sorted_rows(cycles.category_interest_cycle(spark, shop_dir)) == [
        (1, 2, 1.5, 0, 3),
        (2, 1, 1.0, 1, 1),
    ]


def test_adaptive_lookbacks(spark, shop_dir):
    assert collect_sorted_rows(cycles.adaptive_lookback_features(spark, shop_dir)) == [
        (4, 1, 3, 3, 0, 0, 0),
        (4, 3, 10, 0, 2, 0, 0),
    ]


def test_prediction_metrics_and_error_breakdown(spark, shop_dir):
    metrics = collect_sorted_rows(evaluation.evaluate_predictions(spark, shop_dir))
    assert metrics == [("run", december(5), 3, 2, 1, 1 / 3, 0.5, 0.4)]
    errors = set(
        map(tuple, evaluation.category_error_breakdown(spark, shop_dir).collect())
    )
    assert errors == {
        ("run", 1, 1, 0, 0, 1),
        ("run", 2, 0, 1, 1, 0),
        ("run", None, 0, 1, 0, 0),
    }


def test_cart_rule_baseline(spark, shop_dir):
    daily_metrics = collect_sorted_rows(
        evaluation.cart_rule_baseline(spark, shop_dir).where("predicted > 0")
    )
    assert daily_metrics == [(december(4), 2, 2, 1, 0.5, 0.5, 0.5)]


def test_best_f1_cutoffs(spark, shop_dir):
    assert collect_sorted_rows(
        score_lists.best_f1_cutoff(spark, shop_dir).drop("label_day")
    ) == [
        ("a", 3, 2, 2, 0.2, 0.8),
        ("b", 2, 2, 2, 0.1, 1.0),
    ]


def test_model_agreement(spark, shop_dir):
    agreement_df = score_lists.model_agreement(spark, shop_dir, cutoffs=(1, 2)).drop(
        "label_day"
    )
    assert collect_sorted_rows(agreement_df) == [
        (1, "a", "b", 0, 2, 0),
        (2, "a", "b", 1, 3, 1 / 3),
    ]


def test_score_calibration(spark, shop_dir):
    bins_df = score_lists.score_calibration(spark, shop_dir, edges=[0.5]).where(
        "model_name = 'a'"
    )
    assert [row[2:] for row in collect_sorted_rows(bins_df)] == [
        (0, 1, 1, 0.2, 1),
        (1, 2, 1, 0.7, 0.5),
    ]


def test_buy_rates_by_recency(spark, shop_dir):
    two_day_settings = Settings(first_label_day=december(3), last_label_day=december(4))
    assert collect_sorted_rows(
        samples.buy_rate_by_recency(spark, shop_dir, two_day_settings)
    ) == [
        (0, FAV, 1, 1, 1),
        (0, CART, 2, 1, 0.5),
        (0, BUY, 1, 0, 0),
        (1, BROWSE, 1, 0, 0),
    ]


def test_drift_and_profile_include_share_features(spark, shop_dir):
    settings = Settings(first_label_day=december(15), feature_set="extended")
    drift = {
        row[0]: row[1:]
        for row in matrices.feature_drift(spark, shop_dir, settings).collect()
    }
    # Baseline values are (0, 0) and last-day values are (0, 1); the overall stddev is sqrt(3) / 4.
    assert drift["ui_fav_1d"] == pytest.approx((0, 0.5, 2 / 3**0.5))
    profile = {
        row[0]: row
        for row in matrices.feature_profile(spark, shop_dir, settings).collect()
    }
    assert profile["ui_share_of_u"].mean_value == pytest.approx((1 / 3 + 2 / 4) / 2)
    assert len(drift) == len(profile) == 436

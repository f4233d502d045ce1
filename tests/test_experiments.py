"""Test that holdout experiments meet accuracy targets and convex fits converge to the optimum."""

import threading
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from buycast.models.learners import BoostedTrees
from buycast.models.model import Trial, fit_models, with_scores
from buycast.operators.catalog import FeatureLayout
from buycast.plans import samples_sql
from buycast.plans.score_lists import stack_score_lists
from tests.shops import write_shop
from tests.support import run_sql


@pytest.fixture(scope="module")
def held_out_samples(medium_dir):
    sql = f"""SELECT user_id, item_id, label_day, label FROM ({samples_sql.SUPERVISED_SET})
        WHERE label_day >= DATE '2024-12-15'"""
    return run_sql(medium_dir, sql)


def assert_valid_report(report_df, held_out_samples, min_auc):
    rows = sorted(report_df.collect())
    positives = sum(held_out_samples["label"].to_pylist())
    for row in rows:
        assert (row.holdout_samples, row.holdout_positives) == (
            len(held_out_samples),
            positives,
        )
        assert row.roc_auc >= min_auc and 0 <= row.top_f1 <= 1
    return rows


def test_model_is_independent_of_cluster_size(spark):
    layout = FeatureLayout(blocks=(), given=("a", "b", "c"))
    df = spark.range(60_000).selectExpr(
        "id AS user_id",
        "0L AS item_id",
        "DATE '2024-12-01' AS label_day",
        "transform(array(1, 2, 3), n -> hash(id, n) / 1e9) AS given_features",
        "INT(given_features[0] + hash(id) / 1e9 > 2) AS label",
    )

    def fit_and_score(cores):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            (model,) = fit_models(
                df.repartition(cores), layout, [Trial(BoostedTrees(3))], 1
            )
        return (
            with_scores(df, layout, {"score": model})
            .toArrow()
            .sort_by("user_id")["score"]
        )

    np.testing.assert_allclose(fit_and_score(2), fit_and_score(7), rtol=0, atol=1e-12)


def newton_optimum(features, labels, penalties):
    """Fit L2-regularised logistic regression with Newton's method.

    Minimises the summed log loss plus `sum(penalties * weights**2) / 2` and returns the
    weights, with the intercept last.
    """
    features = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalties * weights
        )
    return weights


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stacked_scores_match_newton_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = run_sql(data_dir, "FROM model_scores WHERE NOT isnan(score)").to_pandas()
    keys = ["label_day", "user_id", "item_id"]
    features = scores.pivot_table("score", keys, "model_name", "max")
    is_train = features.index.get_level_values(0) == scores.label_day.min()
    features = features[features[is_train].dropna(axis=1, how="all").columns].fillna(0)
    sql = "SELECT event_time::DATE - 1, user_id, item_id FROM behavior_log WHERE behavior_type = 4"
    labels = features.index[is_train].isin(
        set(zip(*run_sql(data_dir, sql).to_pydict().values()))
    )
    weights = newton_optimum(features[is_train], labels, np.ones(features.shape[1] + 1))
    expected = 1 / (1 + np.exp(-features[~is_train] @ weights[:-1] - weights[-1]))
    actual = {row[:3]: row[3] for row in stack_score_lists(spark, data_dir).collect()}
    assert actual == pytest.approx(expected.to_dict(), rel=1e-6)

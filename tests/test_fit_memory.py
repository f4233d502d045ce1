"""Test that model fitting stays within the executors' cache capacity."""

from unittest import mock

import numpy as np
import pytest

from buycast.functions.packing import pack_columns
from buycast.models.learners import BoostedTrees, RandomForest
from buycast.models.model import ModelInput, Trial, fit_models
from buycast.operators.catalog import FeatureLayout
from buycast.sources.schemas import SAMPLE
from tests.support import session_conf

LAYOUT = FeatureLayout(blocks=(), given=("a", "b", "c"))


@pytest.fixture
def rows(spark):
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS user_id",
        "id AS item_id",
        "DATE '2024-12-01' AS label_day",
        "array(DOUBLE(id % 2), id % 3 / 7, id % 5 * 300D) AS given_features",
        "INT(id % 5 = 4) AS label",
    )


@pytest.fixture
def running_fits(spark, monkeypatch):
    """Record the number of concurrent fits as each one starts, under a tiny cache budget."""
    estimator_cls = type(BoostedTrees().estimator(0))
    running = []
    concurrent_counts = []
    original_fit = estimator_cls.fit

    def record_concurrency(estimator, train_df):
        running.append(estimator)
        concurrent_counts.append(len(running))
        try:
            return original_fit(estimator, train_df)
        finally:
            running.remove(estimator)

    monkeypatch.setattr(estimator_cls, "fit", record_concurrency)
    with session_conf(spark, {"spark.buycast.fitCacheBytes": "1000"}):
        yield concurrent_counts


def test_trials_run_sequentially_when_cache_budget_is_exceeded(rows, running_fits):
    fit_models(rows, LAYOUT, [Trial(BoostedTrees(count)) for count in (1, 2)], seed=1)
    assert running_fits == [1, 1]


@pytest.mark.parametrize("log_scale", [False, True])
def test_sparse_training_vectors_omit_only_zeros(rows, log_scale):
    model_input = ModelInput(("c", "a", "b"), log_scale)
    expected = [
        vector.toArray()
        for (vector,) in rows.select(model_input.vector(LAYOUT)).collect()
    ]
    actual = (
        pack_columns(rows, LAYOUT.widths)
        .select(model_input.vector_of_packed(LAYOUT))
        .collect()
    )
    np.testing.assert_allclose(
        [vector.toArray() for (vector,) in actual], expected, rtol=1e-15
    )
    assert sum(len(vector.values) for (vector,) in actual) == np.count_nonzero(expected)


def test_training_rows_are_cached_as_blocks_in_memory_only(rows):
    df_cls = type(rows)
    with mock.patch.object(
        df_cls, "persist", autospec=True, side_effect=df_cls.persist
    ) as persist_spy:
        fit_models(rows, LAYOUT, [Trial(BoostedTrees(1))], seed=1)
    cached_df, *storage_levels = persist_spy.call_args.args
    assert cached_df.count() == 2 and [level.useDisk for level in storage_levels] == [
        False
    ]


def test_fit_receives_all_rows_partitioned_and_sorted_by_key(rows, monkeypatch):
    estimator_cls = type(BoostedTrees().estimator(0))
    actual = []
    original_fit = estimator_cls.fit

    def record_rows(estimator, train_df):
        actual.extend(
            train_df.selectExpr("spark_partition_id()", "features", "label").collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(estimator_cls, "fit", record_rows)
    monkeypatch.setattr(BoostedTrees, "partitions", lambda learner, rows: 3)
    monkeypatch.setattr("buycast.models.model.VECTOR_ROWS", 70)
    rows = rows.union(rows.where("user_id < 9")).replace(5, None, "user_id")
    fit_models(rows, LAYOUT, [Trial(BoostedTrees(1))], seed=1)
    expected_df = rows.repartition(3, *SAMPLE).sortWithinPartitions(*SAMPLE)
    expected_df = expected_df.withColumn(
        "features", ModelInput(("a", "b", "c"), False).vector(LAYOUT)
    )
    assert (
        actual
        == expected_df.selectExpr("spark_partition_id()", "features", "label").collect()
    )


def test_label_metadata_lets_random_forest_skip_class_count_scan(
    spark, rows, monkeypatch
):
    estimator_cls = type(RandomForest().estimator(0))
    sc = spark.sparkContext
    job_counts = {}
    original_fit = estimator_cls.fit

    def record_job_counts(estimator, train_df):
        for job_group, df in {
            "bare": train_df.withMetadata("label", {}),
            "given": train_df,
        }.items():
            sc.setJobGroup(job_group, "a forest's fit")
            model = original_fit(estimator, df)
            sc._jsc.sc().listenerBus().waitUntilEmpty()
            job_counts[job_group] = len(sc.statusTracker().getJobIdsForGroup(job_group))
        return model

    monkeypatch.setattr(estimator_cls, "fit", record_job_counts)
    fit_models(rows, LAYOUT, [Trial(RandomForest(2))], seed=1)
    assert job_counts["given"] < job_counts["bare"]

"""Test that long jobs limit disk usage by cleaning up shuffle files and compressing output."""

import time
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from buycast.models.learners import BoostedTrees
from buycast.models.model import Trial, fit_models
from buycast.operators.catalog import FeatureLayout
from buycast.sources.tables import StoredTable
from buycast.sources.workspace import staged
from tests.support import session_conf


@pytest.fixture
def checkpointed_columns(spark, monkeypatch):
    """Record all checkpointed columns. Checkpoints are row-based and larger than Parquet."""
    df_cls, columns = type(spark.range(0)), set()
    original_checkpoint = df_cls.checkpoint

    def record_columns(df):
        columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_cls, "checkpoint", record_columns)
    return columns


def list_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in block_manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*")
    }


def shuffle_files_left_by(spark, materialize):
    existing_files = list_shuffle_files(spark)
    df = spark.range(2_500_000).selectExpr("xxhash64(id) AS key").repartition(4, "key")
    materialized_df = materialize(df)
    deadline = time.monotonic() + 20
    while (
        remaining := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert materialized_df.count() == 2_500_000
    return remaining


def test_staging_cleans_up_shuffle_files(spark):
    assert not shuffle_files_left_by(spark, staged)


def test_table_write_cleans_up_shuffle_files(spark, output_dir):
    table = StoredTable(spark, output_dir)
    assert not shuffle_files_left_by(spark, lambda df: table.replace(df).read())


def test_tables_are_written_with_zstandard(spark, output_dir):
    StoredTable(spark, output_dir).replace(spark.range(9, numPartitions=1))
    (file,) = Path(output_dir).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def files_remaining_after_cleanup(files):
    deadline = time.monotonic() + 20
    while (
        remaining := set(filter(Path.exists, files))
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def fit_trees(spark, monkeypatch, fit_wrapper, trial_count):
    """Fit small boosted-tree trials sequentially, routing each fit through `fit_wrapper`."""
    estimator_cls = type(BoostedTrees().estimator(0))
    original_fit = estimator_cls.fit
    monkeypatch.setattr(
        estimator_cls, "fit", lambda *args: fit_wrapper(original_fit, *args)
    )
    train_df = spark.range(600, numPartitions=2).selectExpr(
        "id AS user_id",
        "id AS item_id",
        "DATE '2024-12-01' AS label_day",
        "array(DOUBLE(id % 5)) AS given_features",
        "INT(id % 5 = 4) AS label",
    )
    layout = FeatureLayout(blocks=(), given=("a",))
    trials = [Trial(BoostedTrees(1))] * trial_count
    with session_conf(spark, {"spark.buycast.fitCacheBytes": "1000"}):
        fit_models(train_df, layout, trials, seed=1)


def test_training_data_shuffle_is_cleaned_up_after_fitting(spark, monkeypatch):
    existing_files = list_shuffle_files(spark)
    file_sizes = {}
    strong_refs = []

    def record_shuffle_files(fit, estimator, train_df):
        for file in list_shuffle_files(spark) - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        strong_refs.append(train_df)
        return fit(estimator, train_df)

    fit_trees(spark, monkeypatch, record_shuffle_files, 1)
    assert not files_remaining_after_cleanup([max(file_sizes, key=file_sizes.get)])


def test_large_fit_shuffles_are_cleaned_up_before_next_fit(spark, monkeypatch):
    created_files, remaining_per_fit = set(), []

    def record_shuffle_files(fit, estimator, train_df):
        remaining_per_fit.append(files_remaining_after_cleanup(created_files))
        existing_files = list_shuffle_files(spark)
        model = fit(estimator, train_df)
        created_files.update(list_shuffle_files(spark) - existing_files)
        return model

    monkeypatch.setattr("buycast.session.LARGE_STEP_BYTES", 1)
    fit_trees(spark, monkeypatch, record_shuffle_files, 2)
    assert created_files and remaining_per_fit == [set(), set()]

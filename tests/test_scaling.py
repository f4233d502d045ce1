"""Tests for query plans and partition balance: pushdown, broadcast thresholds and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from buycast.jobs import JOBS
from buycast.operators import joins
from buycast.operators.catalog import STANDARD_LAYOUT, USER, standard_block
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.entity_features import EntityFeatures
from buycast.operators.features import build_feature_table
from buycast.operators.matrix import build_candidate_matrix
from buycast.operators.ranking import ranking_order, with_rank
from buycast.operators.rollups import to_count_rows
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS
from tests.support import physical_plan, collect_sorted_rows, session_conf


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_rows(spark):
    return spark.range(40_000, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, 1, id % 4001) AS key"
    )


def test_small_lookup_is_broadcast(spark):
    joined_df = joins.join_lookup(
        make_skewed_rows(spark), spark.range(9).toDF("key"), ["key"]
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_lookup_size_estimate_includes_string_bytes(spark):
    assert (
        joins.estimate_lookup_bytes(
            spark.range(10).selectExpr("repeat('é', 500) AS name")
        )
        > 10_000
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_identical_hot_key_rows_and_preserves_counts(spark):
    skewed_df = make_skewed_rows(spark)
    lookup_df = spark.range(3_000).toDF("key")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert largest_task_share(joined_df) < 0.25
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected_count = skewed_df.join(lookup_df, "key", how).count()
        assert (
            joins.join_lookup(skewed_df, lookup_df, ["key"], how).count()
            == expected_count
        )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_category_is_distributed_across_partitions(spark):
    events_df = spark.range(8_000).selectExpr(
        "id % 4001 AS user_id",
        "id AS item_id",
        "IF(id % 2 = 0, 1, id % 1009) AS item_category",
        "1 AS behavior_type",
        "DATE '2024-12-05' AS event_day",
        "0 AS event_hour",
    )
    features = EntityFeatures.sliding(
        to_count_rows(events_df), DEFAULTS.label_days, STANDARD_LAYOUT
    )
    assert largest_task_share(features.matrix()) < 0.35


def simulate_shuffle_loss(spark):
    """Unregister all shuffle map outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("as_if_huge")
def test_ranks_are_stable_after_executor_loss(spark):
    scores_df = spark.range(5_000).selectExpr(
        "id", "id % 2 AS model", "id % 7 AS score"
    )
    ranked_df = with_rank(scores_df, ["model"], ranking_order(["id"]))
    rows_before_loss = collect_sorted_rows(ranked_df)
    simulate_shuffle_loss(spark)
    assert collect_sorted_rows(ranked_df) == rows_before_loss
    assert sorted(row[-1] for row in rows_before_loss) == sorted([*range(1, 2_501)] * 2)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_scan_uses_date_filter_pushdown_and_column_pruning(
    spark, odd_dir, capsys, broadcast_bytes
):
    with session_conf(spark, {joins.BROADCAST_BYTES_CONF: broadcast_bytes}):
        JOBS["class_balance"](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(event_time,2024-12-01T00:00)" in plan
    assert "LessThan(event_time,2024-12-19T00:00)" in plan
    assert "user_geohash" not in plan


def test_entity_windows_share_one_sort_after_partial_aggregation(spark, small_dir):
    counts_df = to_count_rows(Shop(spark, small_dir).events)
    features_df = build_feature_table(
        counts_df, USER.keys, standard_block(USER).features, DEFAULTS.feature_days
    )
    operators = re.findall(
        r"- (Window|Sort|Exchange|HashAggregate)\b", physical_plan(features_df)
    )
    assert operators == [
        "Window",
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "crawler_limit_sweep",
        "candidate_recall_ceiling",
        "approx_candidate_volume",
        "model_agreement",
        "vote_cutoff_sweep",
        "category_error_breakdown",
    ],
)
def test_grid_jobs_avoid_cross_joins_and_python_udfs(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", ["subset_hourly_traffic", "candidate_recall_ceiling"])
def test_log_is_aggregated_before_joining_large_subset(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(Shop, "clean_events", lambda shop, days=None: shop.events)
    plan_lines = physical_plan(JOBS[name](spark, odd_dir)).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if re.search("FileScan.*event_time", line)
    ]
    for scan_index in scan_indices:
        operators_above_scan = re.findall(
            r"- (Exchange|HashAggregate)\b", "\n".join(plan_lines[:scan_index])
        )
        assert operators_above_scan[-1] == "HashAggregate"
    assert scan_indices


def test_subset_broadcast_size_is_estimated_after_deduplication(spark):
    subset_df = spark.range(10_000).selectExpr("id % 5 AS item_id")
    with session_conf(spark, {joins.BROADCAST_BYTES_CONF: "1000"}):
        filtered_df = restrict_to_subset(spark.range(9).toDF("item_id"), subset_df)
    assert (
        "BroadcastHashJoin" in physical_plan(filtered_df) and filtered_df.count() == 5
    )


@pytest.mark.usefixtures("as_if_huge")
def test_logs_when_hot_keys_exceed_salting_limit(spark, monkeypatch, caplog):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    joins.find_hot_keys(spark.range(3).selectExpr("id", "1000 AS size"), ["id"], "size")
    assert "stay hotter" in caplog.text


def test_matrices_are_sorted_by_partition_column_before_unpacking(spark, planted_dir):
    shop = Shop(spark, planted_dir)
    days = DEFAULTS.label_days
    by_day_df = shop.labelled_features().sorted_by("label_day").matrix()
    by_bag_df = shop.with_features(
        shop.samples(days).withColumn("bag", F.expr("item_id % 2")), days
    )
    for column, df in {"label_day": by_day_df, "bag": by_bag_df}.items():
        assert re.search(rf"ArrowEvalPython .*\n.*Sort \[{column}#", physical_plan(df))


@pytest.mark.usefixtures("as_if_huge")
def test_candidate_subset_join_partitions_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 10)
    events_df = spark.range(120).selectExpr(
        "id AS user_id",
        "id AS item_id",
        "id AS item_category",
        "1 AS behavior_type",
        f"DATE '{DEFAULTS.last_day}' AS event_day",
        "0 AS event_hour",
    )
    matrix_df = build_candidate_matrix(
        to_count_rows(events_df), spark.range(30).toDF("item_id"), DEFAULTS.last_day
    )
    partition_counts = re.findall(
        r"hashpartitioning\(item_id#\w+, salt#\w+, (\d+)\)", physical_plan(matrix_df)
    )
    assert partition_counts == ["12", "12"] and matrix_df.count() == 30

"""Tests that negative downsampling and bagging are uniform and deterministic."""

import math
from collections import Counter
from buycast.functions.hashing import hash_bag
from buycast.operators.sampling import sample_negatives
from buycast.plans import samples_sql
from buycast.plans.samples import assign_item_bags, downsample_negatives
from buycast.plans.shop_sql import CLEAN_EVENTS, LOG_EVENTS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_sample_grid(spark, positive_interval):
    return spark.range(60_000).selectExpr(
        "id % 3 AS user_id",
        "id DIV 15 AS item_id",
        "date_add(DATE '2024-12-01', INT(id % 5)) AS label_day",
        f"INT(id % {positive_interval} = 1) AS label",
    )


def is_within_tolerance(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 1


def test_downsampling_is_uniform_across_days_and_users(spark):
    sampled_rows = sample_negatives(make_sample_grid(spark, 600), 50, seed=1).collect()
    assert sum(row.label for row in sampled_rows) == 100
    for column, num_groups in [("label_day", 5), ("user_id", 3)]:
        sizes = Counter(row[column] for row in sampled_rows if row.label == 0)
        assert len(sizes) == num_groups and all(
            is_within_tolerance(n, 5_000 / num_groups) for n in sizes.values()
        )


def test_downsampling_depends_on_seed_but_not_partitioning(spark):
    samples_df = make_sample_grid(spark, 600)
    sampled_rows = collect_sorted_rows(sample_negatives(samples_df, 50, seed=1))
    assert (
        collect_sorted_rows(sample_negatives(samples_df.repartition(13), 50, seed=1))
        == sampled_rows
    )
    assert collect_sorted_rows(sample_negatives(samples_df, 50, seed=2)) != sampled_rows


def test_keeps_all_negatives_below_ratio_and_none_without_positives(spark):
    assert sample_negatives(make_sample_grid(spark, 10), 50, seed=1).count() == 60_000
    assert sample_negatives(make_sample_grid(spark, 1), 50, seed=1).count() == 0


def test_downsampling_keeps_all_positives_and_fifty_negatives_per_positive(
    spark, medium_dir
):
    sql = (
        f"SELECT user_id, item_id, label_day, label FROM ({samples_sql.SUPERVISED_SET})"
    )
    all_rows = {tuple(row.values()) for row in run_sql(medium_dir, sql).to_pylist()}
    positives = {row for row in all_rows if row[-1]}
    sampled_rows = collect_sorted_rows(downsample_negatives(spark, medium_dir))
    assert (
        len(sampled_rows) == len(set(sampled_rows))
        and positives <= set(sampled_rows) < all_rows
    )
    assert is_within_tolerance(len(sampled_rows) - len(positives), 50 * len(positives))


def test_bags_are_balanced_when_ids_are_multiples_of_bag_count(spark):
    items_df = spark.range(-25_000, 25_000, 5).withColumnRenamed("id", "item_id")
    sizes = dict(collect_sorted_rows(items_df.groupBy(hash_bag(5)).count()))
    assert sorted(sizes) == [0, 1, 2, 3, 4] and all(
        is_within_tolerance(n, 2_000) for n in sizes.values()
    )


def test_each_item_in_clean_log_is_assigned_one_bag(spark, odd_dir):
    sql = f"""WITH {LOG_EVENTS}, {CLEAN_EVENTS}
        SELECT item_id, count(*) AS event_count FROM clean GROUP BY item_id"""
    bagged_df = assign_item_bags(spark, odd_dir).where("bag BETWEEN 0 AND 4")
    assert_same_rows(bagged_df.drop("bag"), run_sql(odd_dir, sql))

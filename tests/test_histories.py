"""Test that features stay packed during shuffles and are independent of batch boundaries."""

import re
import subprocess
import sys
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from buycast.functions.arrays import create_small_dataframe
from buycast.functions.days import day_and_hour
from buycast.functions.packing import pack, unpack
from buycast.operators import catalog, entity_features, histories, joins
from buycast.operators.catalog import EXTENDED_LAYOUT, STANDARD_LAYOUT
from buycast.operators.entity_features import EntityFeatures
from buycast.operators.feature_stats import profile_features
from buycast.operators.rollups import to_count_rows
from buycast.settings import DEFAULTS
from buycast.sources.schemas import BEHAVIOR_LOG
from buycast.sources.workspace import staged
from tests.shops import make_edge_case_shop
from tests.support import physical_plan, collect_sorted_rows, session_conf


@pytest.fixture(scope="module")
def counts(spark):
    log_df = create_small_dataframe(
        spark, make_edge_case_shop()["behavior_log"][2200:2900], BEHAVIOR_LOG.ddl
    )
    return to_count_rows(log_df.withColumns(day_and_hour()))


def test_packing_is_lossless_and_stores_small_counts_in_one_byte():
    edge_values = [254, 255, 256, 0.1, -1, 2.0**53, np.inf, np.nan, 1 / 3]
    values = np.array([edge_values, range(9), edge_values[::-1]])
    packed = pack(values)
    np.testing.assert_array_equal(unpack(packed, 9), values)
    np.testing.assert_array_equal(unpack(packed[1:], 9), values[1:])
    assert len(packed[1].as_py()) == 16
    assert unpack(pack(values[:0]), 9).shape == (0, 9)


def test_all_entities_share_one_shuffle(counts):
    with mock.patch.object(entity_features, "staged", side_effect=staged) as staged_spy:
        EntityFeatures.sliding(counts, DEFAULTS.label_days, STANDARD_LAYOUT)
    assert physical_plan(staged_spy.call_args.args[0]).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_features_are_unpacked_after_the_last_join(counts):
    features = EntityFeatures.sliding(counts, DEFAULTS.label_days, STANDARD_LAYOUT)
    operators = re.findall(
        "ArrowEvalPython|SortMergeJoin", physical_plan(features.matrix())
    )
    assert operators == ["ArrowEvalPython", *["SortMergeJoin"] * 4]


def test_features_are_independent_of_batch_boundaries(spark, counts, monkeypatch):
    def collect_matrix():
        df = counts.union(counts).coalesce(3)
        return collect_sorted_rows(
            EntityFeatures.sliding(df, DEFAULTS.label_days, EXTENDED_LAYOUT).matrix()
        )

    expected = collect_matrix()
    monkeypatch.setattr(histories, "COMBINED_ROWS", 100)
    monkeypatch.setattr(histories, "SLICE_ROWS", 17)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert expected and collect_matrix() == expected


def test_join_partitions_scale_with_row_count(spark):
    df = spark.range(9, numPartitions=2).selectExpr("id % 3 AS key")
    joined_df = joins.shuffle_join(df, df, ["key"], row_count=50 * joins.PARTITION_ROWS)
    assert re.findall(
        r"hashpartitioning\(key#\w+, (\d+)\)", physical_plan(joined_df)
    ) == ["50", "50"]


def test_task_code_unpickles_without_package_installed():
    feature_funcs = [feature.of_history for feature in EXTENDED_LAYOUT.features]
    payload = cloudpickle.dumps((pack, unpack, histories.History, feature_funcs))
    script = "import pickle, sys; sys.modules['buycast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_large_joins_set_partition_count_to_avoid_aqe_coalescing(spark):
    cores = spark.sparkContext.defaultParallelism
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(100 * cores)}):
        assert joins.further_partitions(spark, cores * joins.PARTITION_ROWS) is None
        assert (
            joins.further_partitions(spark, 3 * cores * joins.PARTITION_ROWS)
            == 3 * cores
        )


@pytest.mark.usefixtures("as_if_huge")
def test_join_partitions_scale_with_row_width(counts):
    features = EntityFeatures.sliding(counts, DEFAULTS.label_days, STANDARD_LAYOUT)
    with mock.patch.object(
        joins, "further_partitions", return_value=None
    ) as partitions_mock:
        features.matrix()
    assert (
        min(call.args[1] for call in partitions_mock.call_args_list)
        > 1.5 * features.pairs().count()
    )


def test_daily_counts_shuffle_as_few_blocks_and_bucketing_preserves_results(
    counts, monkeypatch
):
    def collect_matrix():
        df = counts.coalesce(1)
        return collect_sorted_rows(
            EntityFeatures.sliding(df, DEFAULTS.label_days, STANDARD_LAYOUT).matrix()
        )

    expected = collect_matrix()
    monkeypatch.setattr(histories, "further_partitions", lambda spark, row_count: 3)
    with mock.patch.object(
        entity_features, "feature_rows", wraps=histories.feature_rows
    ) as feature_rows_spy:
        assert expected and collect_matrix() == expected
    blocks = feature_rows_spy.call_args.args[0].blocks.collect()
    assert 5 < len(blocks) <= 15
    assert 3 * sum(len(row.block) for row in blocks) < sum(row.size for row in blocks)


def test_features_are_profiled_without_exploding_arrays(counts):
    features = EntityFeatures.sliding(counts, DEFAULTS.label_days, EXTENDED_LAYOUT)
    profile_df = profile_features(features)
    matrix_df = features.matrix().select(*EXTENDED_LAYOUT.columns)
    assert "posexplode" not in physical_plan(profile_df)
    values = np.array([np.concatenate(row) for row in matrix_df.collect()])
    stats = profile_df.toPandas().set_index("feature").loc[EXTENDED_LAYOUT.names]
    assert set(stats.sample_count) == {len(values)}
    np.testing.assert_array_equal(stats.zero_count, (values == 0).sum(axis=0))
    np.testing.assert_array_equal(stats.max_value, values.max(axis=0))
    np.testing.assert_allclose(stats.mean_value, values.mean(axis=0), rtol=1e-9)
    np.testing.assert_allclose(
        stats.std_value, values.std(axis=0), rtol=1e-9, atol=1e-12
    )


def test_user_and_user_category_joins_share_one_shuffle(spark, counts):
    features = EntityFeatures.sliding(counts, DEFAULTS.label_days, STANDARD_LAYOUT)
    expected = collect_sorted_rows(features.matrix())
    with session_conf(spark, {joins.BROADCAST_BYTES_CONF: "0"}):
        matrix_df = features.matrix()
        assert physical_plan(matrix_df).count("Exchange") == 7
        assert expected and collect_sorted_rows(matrix_df) == expected


@pytest.mark.parametrize("row_count", [0, 20 * joins.PARTITION_ROWS])
def test_nested_join_matches_two_joins_on_null_missing_and_duplicate_keys(
    spark, row_count
):
    keys = [(a, b) for a in (None, 1, 2, 3) for b in (None, 1, 2, 3)]
    df = create_small_dataframe(spark, keys, "a int, b int").selectExpr(
        "*", "explode(array(NULL, 7)) AS n"
    )
    outer = create_small_dataframe(
        spark, [(None, "none"), (1, "one"), (3, "three")], "a int, x string"
    )
    inner = [(a, b, f"{a} {b}") for a, b in keys if b != 2]
    df = df.union(df)
    inner = create_small_dataframe(spark, inner, "a int, b int, y string")
    joined_df = joins.nested_join(df, outer, inner, ["a"], "b", row_count)
    expected = (
        df.join(outer, "a").join(inner, ["a", "b"]).select(*joined_df.columns).collect()
    )
    assert len(expected) == 16 and Counter(joined_df.collect()) == Counter(expected)


def test_unused_hours_are_pruned_before_shuffle(counts):
    def collect_blocks(df, layout):
        feature_rows_spy = mock.Mock(wraps=histories.feature_rows)
        with mock.patch.object(entity_features, "feature_rows", feature_rows_spy):
            EntityFeatures.sliding(df.coalesce(1), DEFAULTS.label_days, layout)
        return collect_sorted_rows(feature_rows_spy.call_args.args[0].blocks)

    ratio_layout = catalog.uniform_layout(catalog.buy_ratios(catalog.WINDOWS))
    shifted_df = counts.withColumn("event_hour", F.expr("(event_hour + 1) % 24"))
    assert collect_blocks(counts, ratio_layout) == collect_blocks(
        shifted_df, ratio_layout
    )
    for family in (
        catalog.hourly_profile,
        catalog.extreme_hours,
        catalog.last_active_hours,
    ):
        assert catalog.uniform_layout(family()).reads_hours

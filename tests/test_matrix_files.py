"""Tests for the Parquet layout of feature arrays."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq

from buycast.functions.packing import pack_columns, unpack_columns
from buycast.session import LEGACY_PARQUET_CONF, legacy_parquet_format
from buycast.sources.tables import StoredTable
from tests.support import collect_sorted_rows


def test_feature_arrays_use_legacy_two_level_list_encoding(spark, output_dir):
    features_df = spark.range(3, numPartitions=1).selectExpr(
        "array(id / 7, id * 300D) AS features"
    )
    matrix_df = unpack_columns(
        pack_columns(features_df, {"features": 2}), {"features": 2}
    )
    stored_df = StoredTable(spark, output_dir).replace(matrix_df).read()
    (parquet_path,) = Path(output_dir).rglob("*.parquet")
    assert pq.read_metadata(parquet_path).schema.column(0).path == "features.array"
    assert pq.ParquetFile(parquet_path).read()[0].to_pylist() == [
        [n / 7, n * 300] for n in range(3)
    ]
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(features_df)
    assert spark.conf.get(LEGACY_PARQUET_CONF) == "false"


def test_parquet_conf_is_restored_when_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with legacy_parquet_format(spark):
            stack.enter_context(legacy_parquet_format(spark))
        assert spark.conf.get(LEGACY_PARQUET_CONF) == "true"
    assert spark.conf.get(LEGACY_PARQUET_CONF) == "false"

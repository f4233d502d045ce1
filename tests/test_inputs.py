"""Tests for reading and validating input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from buycast import DayRange, Settings
from buycast.functions.behavior import BROWSE
from buycast.plans import ingest
from buycast.plans.shop import Shop
from buycast.sources.inputs import Inputs
from buycast.sources.schemas import BEHAVIOR_LOG, PRODUCT_SUBSET, SchemaError
from buycast.sources.workspace import Workspace
from tests.shops import LINES, december, make_event, write_shop
from tests.support import physical_plan, collect_sorted_rows, interrupt_at_publish


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = spark.sql("SELECT '1' AS item_id, 'abc' AS item_geohash")
    invalid_df.write.parquet(str(tmp_path / "product_subset.parquet"))
    with pytest.raises(
        SchemaError, match="item_id is string, .*item_category is missing"
    ):
        ingest.load_product_subset(spark, str(tmp_path))


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="product_subset.parquet"):
        Inputs(spark, str(tmp_path)).read(PRODUCT_SUBSET)


@pytest.mark.parametrize("job", [ingest.clean_behavior_log])
def test_nulls_in_required_columns_fail_job_before_write(
    spark, tmp_path, output_dir, job
):
    events = [make_event(1, None, BROWSE, 1), make_event(1, 1, BROWSE, 1)]
    data_dir = write_shop(tmp_path, behavior_log=events)
    with pytest.raises(SchemaError, match="item_id is null in 1 rows"):
        job(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_reads_same_rows_across_file_formats(spark, planted_dir, tmp_path, file_format):
    log_df = Inputs(spark, planted_dir).read(BEHAVIOR_LOG)
    writer = log_df.write.format(file_format).options(
        header=True, timestampNTZFormat="yyyy-MM-dd HH"
    )
    writer.save(str(tmp_path / f"behavior_log.{file_format}"))
    assert collect_sorted_rows(
        Inputs(spark, str(tmp_path)).read(BEHAVIOR_LOG)
    ) == collect_sorted_rows(log_df)


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    (tmp_path / "product_subset.csv").write_text(
        "item_category,item_geohash,item_id\n1,,2\n"
    )
    with pytest.raises(Exception, match="header"):
        Inputs(spark, str(tmp_path)).read(PRODUCT_SUBSET).collect()


def test_lines_are_ingested_or_quarantined_exactly_once_after_restart(
    spark, odd_dir, output_dir
):
    with interrupt_at_publish("ingested_events", 1):
        ingest.ingest_behavior_log(spark, odd_dir, output_dir)
    ingested_df = ingest.ingest_behavior_log(spark, odd_dir, output_dir)
    quarantined_df = Workspace(spark, output_dir).table("quarantined_lines").read()
    valid_df = ingested_df.selectExpr("line_id", "'valid'")
    outcomes_df = valid_df.union(quarantined_df.select("line_id", "reason"))
    assert collect_sorted_rows(outcomes_df) == [
        (line_id, outcome) for line_id, (_, outcome) in enumerate(LINES)
    ]
    for row in quarantined_df.collect():
        assert row.raw_line == LINES[row.line_id][0] and row.file_name.endswith(".csv")


@pytest.mark.parametrize(
    ("min_coverage", "dropped"), [(0.3, ""), (0.31, "item_geohash")]
)
def test_drops_columns_only_below_min_coverage(spark, tmp_path, min_coverage, dropped):
    subset = [(item_id, "" if item_id < 3 else None, 1) for item_id in range(10)]
    data_dir = write_shop(tmp_path, product_subset=subset)
    report_df = ingest.drop_sparse_columns(spark, data_dir, min_coverage=min_coverage)
    assert collect_sorted_rows(
        report_df.select("table_name", "dropped_columns", "written_rows")
    ) == [
        ("behavior_log", "", 0),
        ("product_subset", dropped, 10),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_subset_load_fails_when_one_file_is_missing_a_column(
    spark, tmp_path, file_format
):
    complete_df = spark.sql(
        "SELECT 1L AS item_id, 'abc' AS item_geohash, 2L AS item_category"
    )
    for df in (complete_df, complete_df.drop("item_category")):
        df.write.save(
            str(tmp_path / f"product_subset.{file_format}"), file_format, "append"
        )
    with pytest.raises(SchemaError, match="item_category is (null in 1 rows|missing)"):
        ingest.load_product_subset(spark, str(tmp_path))


def test_stored_log_matches_raw_log_and_supports_partition_pruning(
    spark, planted_dir, empty_dir, output_dir
):
    ingest.clean_behavior_log(spark, planted_dir, output_dir)
    stored_log_shop = Shop(
        spark, empty_dir, Settings(stored_log=f"{output_dir}/clean_log")
    )
    assert collect_sorted_rows(stored_log_shop.events) == collect_sorted_rows(
        Shop(spark, planted_dir).events
    )
    single_day_df = stored_log_shop.clean_events(DayRange.ending(december(3)))
    assert "PartitionFilters: [isnotnull(event_day" in physical_plan(single_day_df)

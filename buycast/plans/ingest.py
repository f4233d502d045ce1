"""Ingestion jobs: parse raw exports, load the product subset and clean the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.functions.behavior import behavior_name
from buycast.operators.catalog import LOOKBACK_DAYS
from buycast.operators.cleaning import subset_items
from buycast.operators.lines import (
    parse_lines,
    select_rejected_lines,
    select_valid_events,
)
from buycast.operators.profiling import find_sparse_columns
from buycast.operators.rollups import ID_COLUMNS
from buycast.plans.shop import Shop
from buycast.session import map_concurrently
from buycast.settings import DEFAULTS, DayRange, Settings
from buycast.sources.inputs import Inputs
from buycast.sources.schemas import (
    BEHAVIOR_LINES,
    BEHAVIOR_LOG,
    PRODUCT_SUBSET,
    InputTable,
)
from buycast.sources.workspace import Workspace, checkpoint_rows


def ingest_behavior_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text exports, write valid events partitioned by day and quarantine all other lines.

    Every line is written exactly once, to either `ingested_events` or `quarantined_lines`. The
    latter includes the file name and rejection reason. Returns the ingested events.
    """
    parsed_lines = checkpoint_rows(
        parse_lines(Inputs(spark, data_dir).read(BEHAVIOR_LINES))
    )
    workspace = Workspace(spark, output_dir)
    workspace.table("quarantined_lines").replace(select_rejected_lines(parsed_lines))
    return (
        workspace.table("ingested_events", "event_day")
        .replace(select_valid_events(parsed_lines))
        .read()
    )


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by validation outcome, to find broken deliveries early."""
    return (
        parse_lines(Inputs(spark, data_dir).read(BEHAVIOR_LINES))
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def load_product_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `subset_items`, with one row per item whose purchases are to be predicted.

    Fails before writing if the item ID or category is missing in any file.
    """
    subset = Inputs(spark, data_dir).read(PRODUCT_SUBSET)
    PRODUCT_SUBSET.check_filled(subset)
    return (
        Workspace(spark, output_dir)
        .table("subset_items")
        .replace(subset_items(subset))
        .read()
    )


def clean_behavior_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cleaned log to `clean_log`, partitioned by day.

    Drops crawlers and the geohash, and splits the event time into day and hour. Fails before
    writing if any column other than the geohash contains a null.
    """
    shop = Shop(spark, data_dir, settings)
    shop.check_log()
    events = shop.clean_events().select(
        *ID_COLUMNS, "behavior_type", "event_day", "event_hour"
    )
    return (
        Workspace(spark, output_dir)
        .table("clean_log", "event_day")
        .replace(events)
        .read()
    )


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_coverage: float = 0.3,
) -> DataFrame:
    """Rewrite the log and the product subset without their sparse columns.

    Imputing a column populated in less than `min_coverage` of the rows would only add noise.
    Writes `dense_behavior_log` and `dense_product_subset`, and returns a summary row for each.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def write_dense_table(table: InputTable) -> DataFrame:
        df = inputs.read(table)
        sparse_columns = find_sparse_columns(df, min_coverage)
        dense_df = (
            workspace.table(f"dense_{table.name}")
            .replace(df.drop(*sparse_columns))
            .read()
        )
        return dense_df.select(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(dense_df.columns)).alias("kept_columns"),
            F.lit(",".join(sparse_columns)).alias("dropped_columns"),
            F.count("*").alias("written_rows"),
        )

    log_summary, subset_summary = map_concurrently(
        spark, write_dense_table, [BEHAVIOR_LOG, PRODUCT_SUBSET]
    )
    return log_summary.unionByName(subset_summary)


def lookback_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the raw events in the last label day's lookback window, with decoded behaviours.

    `days_before` is the number of days from the event to the prediction day (label day + 1).
    """
    lookback_days = DayRange.ending(settings.label_days.last, LOOKBACK_DAYS)
    return (
        Inputs(spark, data_dir)
        .events()
        .where(lookback_days.holds("event_day"))
        .select(
            *ID_COLUMNS,
            behavior_name().alias("behavior_name"),
            "event_day",
            "event_hour",
            (F.datediff(F.lit(lookback_days.last), "event_day") + 1).alias(
                "days_before"
            ),
        )
    )

"""Incrementally update tables from deliveries of new, late-arriving and duplicate events.

The first run in an output directory builds a job's tables from the base log; later runs reject a
different log. Every run lands the deduplicated delivery in `delivered_events` and appends only the
affected rows to its tables. Each table commits the last landing version it processed together with
its rows, so runs are idempotent and can be retried after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.functions.behavior import COUNT_COLUMNS, is_buy
from buycast.functions.days import label_days_in_window
from buycast.operators.catalog import LOOKBACK_DAYS, USER, rolling_counts
from buycast.operators.cleaning import (
    crawler_changes,
    drop_crawlers,
    find_crawlers,
    filter_to_users,
    user_totals,
)
from buycast.operators.features import build_feature_table
from buycast.operators.joins import join_lookup, estimate_lookup_bytes
from buycast.operators.rollups import to_count_rows, daily_counts
from buycast.operators.samples import build_labelled_samples, emit_label_markers
from buycast.session import run_concurrently
from buycast.settings import DEFAULTS, CrawlerRule, DayRange, Settings
from buycast.sources import deliveries
from buycast.sources.inputs import Inputs
from buycast.sources.layers import Layers, Sums, Upserts
from buycast.sources.schemas import PAIR, SAMPLE
from buycast.sources.workspace import Workspace, checkpoint_rows


class _Delivery:
    """A batch of events, validated and written to the output directory's landing table."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self._inputs = Inputs(spark, data_dir)
        self.workspace = Workspace(spark, output_dir)
        events = deliveries.checked_delivery(self._inputs)
        deliveries.tie_to_log(self.workspace, self._inputs)
        self._landed = self.workspace.table("delivered_events", "event_day")
        self.landing = deliveries.land_records(self._landed, events).version

    def log(self) -> DataFrame:
        """Read the base log for a table's initial load."""
        return self._inputs.events()

    def unapplied(self, layers: Layers) -> DataFrame:
        """Return the landed events that the table has not processed yet."""
        return self._landed.read(after_version=layers.table.notes["landing"])

    def daily_counts(self, table_name: str, keys: Sequence[str]) -> Sums:
        """Update and return the stored counts per key and day. Only the initial load reads the log.

        `log_browses` and `log_buys` cover only the base log, and are null where it has no row.
        """
        counts = Sums(
            self.workspace.table(table_name, "event_day"), [*keys, "event_day"]
        )
        if not counts.table.exists():
            lineage_exprs = (
                "browses AS log_browses",
                "buys AS log_buys",
                "0L AS deliveries",
            )
            base_counts = daily_counts(self.log(), keys).selectExpr("*", *lineage_exprs)
            counts.start(base_counts, {"landing": 0})
        lineage_exprs = (
            "BIGINT(NULL) AS log_browses",
            "BIGINT(NULL) AS log_buys",
            "1L AS deliveries",
        )
        new_counts = daily_counts(self.unapplied(counts), keys).selectExpr(
            "*", *lineage_exprs
        )
        counts.add(new_counts, {"landing": self.landing})
        return counts


class _SlidingWindowTable:
    """A table over a sliding window of label days that tracks its date range and crawler rule.

    Attributes:
        days: The target label days: the initial range extended by one day.
        covered: The days currently stored. Empty if the crawler rule has changed.
        kept_days, new_days: The `days` that are already covered, and those that are not.
        earlier_closing_day: The last day that the previous run attributed to the base log.
        new_events: The landed events that the table has not processed yet.
    """

    def __init__(
        self,
        delivery: _Delivery,
        layers: Upserts,
        rule: CrawlerRule,
        initial_days: DayRange,
        build_initial_rows: Callable[[], DataFrame],
    ) -> None:
        self._layers = layers
        self._rule = rule
        self._landing = delivery.landing
        self._closing_day = initial_days.last
        if not layers.table.exists():
            layers.start(build_initial_rows(), self._notes(initial_days, landing=0))
        metadata = layers.table.notes
        self.days = initial_days.widened(after=1)
        self.covered = []
        if metadata["crawler_rule"] == str(rule):
            self.covered = list(
                DayRange(*map(date.fromisoformat, metadata["label_days"]))
            )
        self.kept_days = [day for day in self.days if day in self.covered]
        self.new_days = [day for day in self.days if day not in self.covered]
        self.earlier_closing_day = date.fromisoformat(metadata["closing_day"])
        self.new_events = delivery.unapplied(layers)

    def crawlers(self, user_counts: DataFrame) -> DataFrame:
        """Compute and checkpoint the `crawler_changes` caused by the new events."""
        return checkpoint_rows(
            crawler_changes(user_counts, user_totals(self.new_events), self._rule)
        )

    def publish(self, rows: DataFrame, crawlers: DataFrame) -> DataFrame:
        """Upsert `rows`, delete rows of new crawlers and expired days, and return the table."""
        flagged = join_lookup(rows, crawlers, ["user_id"], "left").fillna(False)
        flagged = flagged.where("NOT (is_crawler AND was_crawler)")
        rows = flagged.selectExpr(*rows.columns, "is_crawler AS withdrawn")
        metadata = self._notes(self.days, self._landing)
        if self.covered:
            self._layers.add(
                rows, metadata, retired=set(self.covered).difference(self.days)
            )
        else:
            self._layers.start(rows, metadata)
        return self._layers.read()

    def _notes(self, days: DayRange, landing: int) -> dict[str, object]:
        return {
            "crawler_rule": str(self._rule),
            "label_days": [str(days.first), str(days.last)],
            "closing_day": str(self._closing_day),
            "landing": landing,
        }


def _users_with_changed_crawler_flag(crawlers: DataFrame) -> DataFrame:
    return crawlers.where("is_crawler != was_crawler").select("user_id")


def merge_behavior_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the day-partitioned `merged_log` table and return daily statistics.

    Each record adds one event to its event day, however late it arrives. Merged events keep their
    `record_id`, which is used to deduplicate redeliveries. Other jobs read the table when
    `Settings.stored_log` points to it.
    """
    inputs = Inputs(spark, data_dir)
    log = deliveries.stored_log(Workspace(spark, output_dir), inputs)
    merged = deliveries.merge_delivery(log, inputs).read()
    return merged.groupBy("event_day").agg(
        F.expr("count_if(record_id IS NULL) AS events_before"),
        F.count("record_id").alias("events_added"),
        F.count("*").alias("events_after"),
        F.count_if(is_buy()).alias("buys_after"),
        F.count_distinct(*PAIR).alias("pairs_after"),
    )


def upsert_daily_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into `daily_pair_counts` without rescanning the log.

    `row_state` is `unchanged` for rows with only base log events, `inserted` for rows with only
    delivered events, and `updated` otherwise.
    """
    counts = _Delivery(spark, data_dir, output_dir).daily_counts(
        "daily_pair_counts", PAIR
    )
    state_expr = (
        "IF(deliveries = 0, 'unchanged', IF(log_buys IS NULL, 'inserted', 'updated'))"
    )
    return counts.read().selectExpr(
        *counts.keys, *COUNT_COLUMNS, f"{state_expr} AS row_state"
    )


def refresh_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Advance `user_rolling_counts` to the prediction day and update rows affected by late events.

    Rows are recomputed from stored daily counts, and only for new label days, the ten days starting
    on a new event's day, and users whose crawler flag changed with the delivery.
    """
    delivery = _Delivery(spark, data_dir, output_dir)
    rule = settings.crawler_rule
    keys = [*USER.keys, "label_day"]

    def build_initial_rows() -> DataFrame:
        counts = to_count_rows(drop_crawlers(delivery.log(), rule))
        return build_feature_table(
            counts, USER.keys, rolling_counts(), settings.feature_days
        )

    layers = Upserts(delivery.workspace.table("user_rolling_counts", "label_day"), keys)
    table, user_counts = run_concurrently(
        spark,
        lambda: _SlidingWindowTable(
            delivery, layers, rule, settings.feature_days, build_initial_rows
        ),
        lambda: delivery.daily_counts("daily_user_counts", USER.keys).table.read(),
    )
    crawlers = table.crawlers(user_counts)
    affected_day = F.explode(label_days_in_window(table.days, LOOKBACK_DAYS)).alias(
        "label_day"
    )
    to_rebuild = user_counts.where(F.col("event_day").isin(table.new_days))
    to_rebuild = to_rebuild.union(
        filter_to_users(user_counts, _users_with_changed_crawler_flag(crawlers))
    ).select("user_id", "event_day")
    affected_keys = checkpoint_rows(
        table.new_events.select("user_id", affected_day).union(to_rebuild).distinct()
    )
    history = filter_to_users(user_counts, affected_keys.select("user_id").distinct())
    rows = build_feature_table(history, USER.keys, rolling_counts(), table.days)
    return table.publish(
        join_lookup(
            rows, affected_keys, keys, "semi", estimate_lookup_bytes(affected_keys)
        ),
        crawlers,
    )


def backfill_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label the last day's pairs once the next day's events arrive, and correct earlier samples.

    Labels are recomputed from stored daily counts, and only for new label days, the day of a new
    event, the day before a new purchase, and users whose crawler flag changed with the delivery.
    `previous_label` is the sample's label in the base log's supervised set, or null if absent.
    """
    delivery = _Delivery(spark, data_dir, output_dir)
    rule = settings.crawler_rule

    def build_initial_rows() -> DataFrame:
        samples = build_labelled_samples(
            drop_crawlers(delivery.log(), rule), settings.label_days
        )
        return samples.selectExpr(*SAMPLE, "label", "label AS previous_label")

    layers = Upserts(
        delivery.workspace.table("backfilled_samples", "label_day"), SAMPLE
    )
    table, user_counts, pair_counts = run_concurrently(
        spark,
        lambda: _SlidingWindowTable(
            delivery, layers, rule, settings.label_days, build_initial_rows
        ),
        lambda: delivery.daily_counts("daily_user_counts", USER.keys).table.read(),
        lambda: delivery.daily_counts("daily_pair_counts", PAIR).table.read(),
    )

    def build_markers(days: list[date]) -> DataFrame:
        rows = pair_counts.where(
            F.col("event_day").isin(days + [day + timedelta(1) for day in days])
        )
        return emit_label_markers(rows, F.col("buys") > 0).where(
            F.col("label_day").isin(days)
        )

    # Days between the old and new window end gain or lose `previous_label`, so rebuild them fully.
    low, high = sorted([table.earlier_closing_day, settings.label_days.last])
    rebuild_days = table.new_days + [
        day for day in table.kept_days if low < day <= high
    ]
    affected_keys = emit_label_markers(table.new_events, is_buy()).select(*SAMPLE)
    affected_keys = checkpoint_rows(
        affected_keys.where(F.col("label_day").isin(table.kept_days)).distinct()
    )
    affected_day_markers = build_markers(
        deliveries.distinct_days(affected_keys, "label_day")
    )
    crawlers = table.crawlers(user_counts)
    samples = (
        build_markers(rebuild_days)
        .union(
            join_lookup(
                affected_day_markers,
                affected_keys,
                SAMPLE,
                "semi",
                estimate_lookup_bytes(affected_keys),
            )
        )
        .union(
            filter_to_users(
                build_markers(table.kept_days),
                _users_with_changed_crawler_flag(crawlers),
            )
        )
        .groupBy(*SAMPLE)
        .agg(
            F.max("label").alias("label"),
            F.expr("any(label = 0) AS seen"),
            F.expr("any(label = 0 AND log_buys IS NOT NULL) AS seen_in_log"),
            F.expr("max(IF(log_buys > 0, label, 0)) AS log_label"),
        )
        .where("seen")
    )
    log_counts = user_counts.selectExpr(
        "user_id", "log_browses AS browses", "log_buys AS buys"
    )
    log_crawlers = find_crawlers(log_counts, rule).withColumn(
        "log_crawler", F.lit(True)
    )
    was_sample = (
        f"seen_in_log AND log_crawler IS NULL AND label_day < DATE '{table.days.last}'"
    )
    rows = join_lookup(samples, log_crawlers, ["user_id"], "left").selectExpr(
        *SAMPLE, "label", f"IF({was_sample}, log_label, NULL) AS previous_label"
    )
    return table.publish(rows, crawlers)

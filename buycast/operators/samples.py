"""Generate candidate user-item samples per label day and label them by next-day purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buycast.functions.arrays import explode_literals
from buycast.functions.behavior import BUY, CART, is_buy
from buycast.functions.days import calendar, label_days_in_window
from buycast.functions.scores import ratio
from buycast.operators.catalog import LOOKBACK_DAYS
from buycast.settings import DayRange
from buycast.sources.schemas import PAIR, SAMPLE


def emit_label_markers(df: DataFrame, is_purchase: Column) -> DataFrame:
    """Emit each row with `label` 0 on its event day, and purchases also with 1 on the previous day.

    Aggregating the markers by `label_day` labels samples without a self-join, in any arrival order.
    """
    markers = df.withColumn(
        "label", F.explode(F.when(is_purchase, F.lit([0, 1])).otherwise(F.lit([0])))
    )
    return markers.withColumn("label_day", F.date_sub("event_day", "label"))


def build_labelled_samples(events: DataFrame, label_days: DayRange) -> DataFrame:
    """Return one row per pair and label day with an event, labelled 1 if purchased the next day.

    `item_category` is the minimum over the pair's events on that day.
    """
    return (
        emit_label_markers(
            events.where(label_days.widened(after=1).holds("event_day")), is_buy()
        )
        .where(label_days.holds("label_day"))
        .groupBy(*SAMPLE)
        .agg(
            F.expr("min(IF(label = 0, item_category, NULL)) AS item_category"),
            F.max("label").alias("label"),
        )
        .where("item_category IS NOT NULL")
    )


def find_open_carts(events: DataFrame, label_days: DayRange) -> DataFrame:
    """Return pairs added to the cart on a label day and not bought that hour or later that day."""
    return (
        events.where(
            label_days.holds("event_day") & F.col("behavior_type").isin(CART, BUY)
        )
        .groupBy(*PAIR, F.col("event_day").alias("label_day"))
        .agg(
            F.expr(f"max(IF(behavior_type = {CART}, event_hour, -1)) AS last_cart"),
            F.expr(f"max(IF(behavior_type = {BUY}, event_hour, -1)) AS last_buy"),
        )
        .where("last_cart > last_buy")
        .select(*SAMPLE)
    )


def contacts(events: DataFrame, label_days: DayRange, span_days: int) -> DataFrame:
    """Aggregate events into contacts: one row per user-item pair and day with an event.

    `reach` is the number of days until the next contact, capped at `span_days`. `buy_eve` is the
    day before the next contact if that contact includes a purchase. It is the only label day on
    which the row is positive.
    """
    pair_window = Window.partitionBy(*PAIR).orderBy("event_day")
    days_to_next = F.datediff(F.lead("event_day").over(pair_window), "event_day")
    day_before_buy = F.lead(F.when(F.col("bought"), F.date_sub("event_day", 1))).over(
        pair_window
    )
    return (
        events.where(
            label_days.widened(before=span_days - 1, after=1).holds("event_day")
        )
        .groupBy(*PAIR, "event_day")
        .agg(
            F.max("behavior_type").alias("top_behavior"),
            F.min("item_category").alias("item_category"),
            F.bool_or(is_buy()).alias("bought"),
        )
        .withColumns(
            {
                "reach": F.least(days_to_next, F.lit(span_days)),
                "buy_eve": day_before_buy,
            }
        )
    )


def _explode_label_days(latest_contacts: DataFrame, label_days: DayRange) -> DataFrame:
    return latest_contacts.withColumn(
        "label_day", F.explode(label_days_in_window(label_days, "reach"))
    ).selectExpr(
        "*",
        "datediff(label_day, event_day) AS idle_days",
        "IF(label_day = buy_eve, 1, 0) AS label",
    )


def build_contact_samples(
    latest_contacts: DataFrame, label_days: DayRange
) -> DataFrame:
    """Return one labelled row per pair and label day within the `reach` of its latest contact.

    Each contact covers only the days until the next one, so there are no duplicate samples.
    """
    samples = _explode_label_days(latest_contacts, label_days)
    return samples.select(*SAMPLE, "item_category", "idle_days", "label")


def build_recent_samples(
    events: DataFrame, label_days: DayRange, span_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one labelled row per label day and pair with an event in the lookback window."""
    samples = build_contact_samples(contacts(events, label_days, span_days), label_days)
    return samples.drop("item_category")


def build_recency_histogram(
    latest_contacts: DataFrame, label_days: DayRange
) -> DataFrame:
    """Count `cases` and `positives` by label day, idle days and top behaviour.

    Equivalent to aggregating `build_contact_samples`, but pre-aggregates contacts before exploding
    them over label days to avoid materialising many samples per contact.
    """
    grouped_contacts = latest_contacts.groupBy(
        "event_day", "top_behavior", "reach", "buy_eve"
    )
    return (
        _explode_label_days(
            grouped_contacts.agg(F.count("*").alias("pairs")), label_days
        )
        .groupBy("label_day", "idle_days", "top_behavior")
        .agg(F.sum("pairs").alias("cases"), F.expr("sum(pairs * label) AS positives"))
    )


def compute_buy_rates(histogram: DataFrame) -> DataFrame:
    """Compute the next-day purchase rate by idle days and top behaviour across all label days."""
    return (
        histogram.groupBy("idle_days", "top_behavior")
        .agg(F.sum("cases").alias("case_count"), F.sum("positives").alias("positives"))
        .withColumn("buy_rate", ratio("positives", "case_count"))
    )


def compute_recall_ceilings(
    histogram: DataFrame,
    ground_truth: DataFrame,
    label_days: DayRange,
    spans: Sequence[int],
) -> DataFrame:
    """Compute the maximum recall per label day and lookback span.

    Also returns the counts of candidates, actual purchases and their overlap.
    """
    actual_counts = ground_truth.groupBy("label_day").agg(F.count("*").alias("actual"))
    return (
        calendar(histogram.sparkSession, label_days)
        .unionByName(histogram, allowMissingColumns=True)
        .unionByName(actual_counts, allowMissingColumns=True)
        .where(label_days.holds("label_day"))
        .withColumn("span_days", explode_literals(spans))
        .groupBy("label_day", "span_days")
        .agg(
            F.expr("sum(IF(idle_days < span_days, cases, 0L)) AS candidates"),
            F.expr("coalesce(sum(actual), 0L) AS actual"),
            F.expr("sum(IF(idle_days < span_days, positives, 0L)) AS reachable"),
        )
        .withColumn("recall_ceiling", ratio("reachable", "actual"))
    )

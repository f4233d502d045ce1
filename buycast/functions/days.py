"""Date expressions. Event times are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.settings import DayRange


def day_and_hour(time_column: str = "event_time") -> dict[str, Column]:
    """Derive `event_day` and `event_hour` from a timestamp, for `DataFrame.withColumns`."""
    return {
        "event_day": F.col(time_column).cast("date"),
        "event_hour": F.hour(time_column),
    }


def calendar(spark: SparkSession, days: DayRange) -> DataFrame:
    """Build a date spine with one row per `label_day`, so reports include days without events."""
    offsets_df = spark.range(len(days), numPartitions=1)
    return offsets_df.selectExpr(f"date_add(DATE '{days.first}', INT(id)) AS label_day")


def label_days_in_window(label_days: DayRange, window_days: int | str) -> Column:
    """Return an array of the label days in the window that starts on a row's `event_day`.

    `window_days` is the window length, given as a number or a column name.
    """
    first = f"greatest(event_day, DATE '{label_days.first}')"
    last = f"least(date_add(event_day, {window_days} - 1), DATE '{label_days.last}')"
    return F.expr(f"IF({first} <= {last}, sequence({first}, {last}), array())")

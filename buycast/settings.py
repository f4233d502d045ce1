"""Date ranges and thresholds shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} lies after the last day {self.last}"
            )

    @classmethod
    def ending(cls, last: date, num_days: int = 1) -> DayRange:
        """Create a range of `num_days` days ending on `last`."""
        return cls(last - timedelta(num_days - 1), last)

    def widened(self, before: int = 0, after: int = 0) -> DayRange:
        """Return this range extended by the given number of days at each end."""
        return DayRange(self.first - timedelta(before), self.last + timedelta(after))

    def holds(self, column: str) -> Column:
        """Return a range predicate on a date column that can be pushed down to the scan."""
        return F.expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))


@dataclass(frozen=True)
class CrawlerRule:
    """Flags users with more than `browse_limit` browses and fewer than `buy_limit` purchases."""

    browse_limit: int = 50_000
    buy_limit: int = 50

    @property
    def sql(self) -> str:
        """The rule as a SQL predicate on a user's `browses` and `buys` totals."""
        return f"browses > {self.browse_limit} AND buys < {self.buy_limit}"

    def matches(self) -> Column:
        """Return the rule as a boolean column expression."""
        return F.expr(self.sql)


@dataclass(frozen=True)
class Settings:
    """Configuration for a prediction run.

    Attributes:
        prediction_day: Day to predict purchases for. The log ends on the previous day.
        first_label_day: First day with labelled samples. Defaults to a 17-day label window.
        last_label_day: Last labelled day. Defaults to the day before the log ends.
        holdout_day_count: Number of trailing label days held out from training in experiments.
        browse_limit: Browse count above which a user may be flagged as a crawler.
        buy_limit: Minimum purchase count that exempts a user from being flagged as a crawler.
        feature_set: Features to train on: `standard` (265 features) or `extended` (436).
        negatives_per_positive: Target class ratio for negative downsampling.
        bag_count: Number of item bags; one model is trained per bag.
        cutoff: Rank threshold; a model votes for pairs at this rank or better.
        min_votes: Minimum number of votes for a pair to be predicted.
        seed: Random seed for downsampling and model training.
        files_per_batch: Maximum number of input files per micro-batch.
        poll_seconds: Streaming trigger interval. With 0, process the available files and stop.
        stored_log: Path of an event table written by a job, such as `<output>/merged_log`, to
            read instead of the log in the data directory.
    """

    prediction_day: date = date(2024, 12, 19)
    first_label_day: date | None = None
    last_label_day: date | None = None
    holdout_day_count: int = 3
    browse_limit: int = CrawlerRule.browse_limit
    buy_limit: int = CrawlerRule.buy_limit
    feature_set: str = "standard"
    negatives_per_positive: int = 50
    bag_count: int = 5
    cutoff: int = 35_000
    min_votes: int = 3
    seed: int = 7
    files_per_batch: int = 1_000
    poll_seconds: int = 0
    stored_log: str = ""

    def __post_init__(self) -> None:
        if self.feature_set not in ("standard", "extended"):
            raise ValueError(
                f"feature_set must be standard or extended, not {self.feature_set}"
            )
        fields = (
            "holdout_day_count",
            "negatives_per_positive",
            "bag_count",
            "cutoff",
            "min_votes",
        )
        for name in fields:
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )

    @classmethod
    def observed_through(cls, last_day: date, **overrides: Any) -> Settings:
        """Create settings for a log that ends on `last_day`."""
        return cls(prediction_day=last_day + timedelta(1), **overrides)

    @property
    def last_day(self) -> date:
        """The last observed day, whose user-item pairs are the prediction candidates."""
        return self.prediction_day - timedelta(1)

    @property
    def label_days(self) -> DayRange:
        """The days whose user-item pairs are labelled with next-day purchases."""
        last = self.last_label_day or self.last_day - timedelta(1)
        if self.first_label_day:
            return DayRange(self.first_label_day, last)
        return DayRange.ending(last, 17)

    @property
    def feature_days(self) -> DayRange:
        """The days that need features: from the first label day to the last observed day."""
        return DayRange(self.label_days.first, self.last_day)

    @property
    def holdout_days(self) -> DayRange:
        """The label days held out for model evaluation in experiments."""
        return DayRange.ending(self.label_days.last, self.holdout_day_count)

    @property
    def training_days(self) -> DayRange:
        """The label days before the holdout period."""
        return DayRange(self.label_days.first, self.holdout_days.first - timedelta(1))

    @property
    def crawler_rule(self) -> CrawlerRule:
        """The crawler detection rule built from `browse_limit` and `buy_limit`."""
        return CrawlerRule(self.browse_limit, self.buy_limit)


DEFAULTS = Settings()

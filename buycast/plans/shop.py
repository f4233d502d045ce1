"""Shared access to the shop's input data and the datasets that jobs derive from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.operators.catalog import LAYOUTS, FeatureLayout
from buycast.operators.cleaning import crawler_totals, find_crawlers
from buycast.operators.entity_features import EntityFeatures
from buycast.operators.evaluation import true_buys
from buycast.operators.joins import (
    join_lookup,
    estimate_lookup_bytes,
    estimate_row_bytes,
)
from buycast.operators.rollups import to_count_rows
from buycast.operators.samples import contacts, build_labelled_samples
from buycast.settings import DEFAULTS, DayRange, Settings
from buycast.sources.inputs import Inputs, to_log_schema
from buycast.sources.schemas import BEHAVIOR_LOG, PRODUCT_SUBSET, InputTable
from buycast.sources.tables import StoredTable
from buycast.sources.workspace import checkpoint_rows


class Shop:
    """Loads a data directory's behaviour log and product subset using the given settings."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        given_features: Sequence[str] = (),
        log_version: int | None = None,
    ) -> None:
        """Set up the inputs, pinning any stored log to `log_version` (default: current version)."""
        self.spark = spark
        self.settings = settings
        self.layout = replace(
            LAYOUTS[settings.feature_set], given=tuple(given_features)
        )
        self.inputs = Inputs(spark, data_dir)
        self._log = (
            StoredTable(spark, settings.stored_log) if settings.stored_log else None
        )
        if self._log and not self._log.exists():
            raise FileNotFoundError(f"no log has been stored at {self._log.path}")
        self.log_version = log_version or (self._log and self._log.version)
        self._crawler_lock = Lock()

    @cached_property
    def events(self) -> DataFrame:
        """The full behaviour log, with event day and hour columns."""
        if self._log:
            return to_log_schema(self._log.read_version(self.log_version))
        return self.inputs.events()

    def check_log(self) -> None:
        """Raise if the log is missing a required value, and detect crawlers in the same scan."""
        has_nulls_expr = F.expr(f"any({BEHAVIOR_LOG.gap_sql}) AS has_gaps")
        user_stats = (
            to_count_rows(self.events)
            .groupBy("user_id")
            .agg(*crawler_totals(), has_nulls_expr)
        )
        user_stats = checkpoint_rows(
            user_stats.where(f"has_gaps OR {self.settings.crawler_rule.sql}")
        )
        flagged_count, has_nulls = user_stats.selectExpr(
            "count(*)", "any(has_gaps)"
        ).first()
        if has_nulls:
            BEHAVIOR_LOG.check_filled(self.events)
        self._crawlers = user_stats.select(
            "user_id"
        ), flagged_count * estimate_row_bytes(1)

    @cached_property
    def subset(self) -> DataFrame:
        """The raw product subset, including duplicate items."""
        return self.inputs.read(PRODUCT_SUBSET)

    def clean_events(self, days: DayRange | None = None) -> DataFrame:
        """Return the events for `days` (default: all), excluding crawlers found in the full log."""
        events = self.events.where(days.holds("event_day")) if days else self.events
        with self._crawler_lock:
            crawlers, size_bytes = self._crawlers
        return join_lookup(events, crawlers, ["user_id"], "left_anti", size_bytes)

    @cached_property
    def _crawlers(self) -> tuple[DataFrame, int]:
        """The crawlers and their estimated size in bytes, computed once for all stages of a job."""
        crawlers = checkpoint_rows(
            find_crawlers(to_count_rows(self.events), self.settings.crawler_rule)
        )
        return crawlers, estimate_lookup_bytes(crawlers)

    def clean_counts(self, days: DayRange) -> DataFrame:
        """Return the clean events for `days` as count rows, the feature operators' input format."""
        return to_count_rows(self.clean_events(days))

    def labelled_features(self, layout: FeatureLayout | None = None) -> EntityFeatures:
        """Compute features and labels for the label days, defaulting to the configured layout."""
        layout = layout or self.layout
        label_days = self.settings.label_days
        counts = self.clean_counts(
            label_days.widened(before=layout.span_days - 1, after=1)
        )
        return EntityFeatures.sliding(counts, label_days, layout)

    def samples(self, label_days: DayRange) -> DataFrame:
        """Return the labelled user-item pairs active on `label_days`, without features."""
        return build_labelled_samples(
            self.clean_events(label_days.widened(after=1)), label_days
        )

    def contacts(self, label_days: DayRange, span_days: int) -> DataFrame:
        """Return each pair's interaction days within a `span_days` lookback of any label day."""
        return contacts(self.clean_events(), label_days, span_days)

    def with_features(
        self, samples: DataFrame, label_days: DayRange, **within: Column
    ) -> DataFrame:
        """Join all features to stored samples, using only events with matching `within` values.

        If the samples have a `bag` column, each partition is sorted by it for a partitioned write.
        """
        return self.sample_features(samples, label_days, **within).matrix()

    def sample_features(
        self, samples: DataFrame, label_days: DayRange, **within: Column
    ) -> EntityFeatures:
        """Compute the entity features that `with_features` joins, with `samples` as their pairs."""
        counts = self.clean_counts(label_days.widened(before=self.layout.span_days - 1))
        counts = counts.withColumns(within)
        features = EntityFeatures.of_samples(
            counts, samples, label_days, self.layout, *within
        )
        return features.sorted_by("bag") if "bag" in samples.columns else features

    def truth(self, later_events: DataFrame | None = None) -> DataFrame:
        """Return the ground truth: each day's purchased subset pairs, including crawlers' pairs."""
        events = self.events
        if later_events is not None:
            events = events.unionByName(later_events.select(*events.columns))
        return checkpoint_rows(true_buys(events, self.subset))

    def recipe(self, tables: Sequence[InputTable], *settings: str) -> dict[str, str]:
        """Return a stage's cache key: its input fingerprints and the named settings.

        A restart reuses the stage's output if the key is unchanged.
        """
        fingerprints = {table.name: self._fingerprint(table) for table in tables}
        return fingerprints | {
            name: str(getattr(self.settings, name)) for name in settings
        }

    def matrix_notes(
        self, tables: Sequence[InputTable], *settings: str
    ) -> dict[str, object]:
        """Return a stored feature matrix's metadata: its cache key and ordered feature names."""
        cache_key = self.recipe(tables, "crawler_rule", "feature_set", *settings)
        return {"recipe": cache_key, "feature_names": self.layout.names}

    def _fingerprint(self, table: InputTable) -> str:
        if self._log and table is BEHAVIOR_LOG:
            return self._log.fingerprint(self.log_version)
        return self.inputs.fingerprint(table)

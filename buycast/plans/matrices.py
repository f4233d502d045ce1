"""Feature matrix jobs for labelled samples and unlabelled prediction-day candidates."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from buycast.functions.hashing import modulo_bag
from buycast.operators import catalog, matrix
from buycast.operators.catalog import EXTENDED_LAYOUT
from buycast.operators.entity_features import EntityFeatures
from buycast.operators.feature_stats import mean_shifts, profile_features
from buycast.plans.shop import Shop
from buycast.session import map_concurrently
from buycast.settings import DEFAULTS, DayRange, Settings
from buycast.sources.schemas import BEHAVIOR_LOG, PRODUCT_SUBSET, SAMPLE
from buycast.sources.tables import StoredTable
from buycast.sources.workspace import Workspace

TRAINING_SET = "training_set"
MAX_UNCLUSTERED_FILES = 4_000


def wide_table(
    workspace: Workspace, name: str, partition_column: str, values: int
) -> StoredTable:
    """Return a feature table partitioned by a column with `values` distinct values.

    Each task writes one file per partition value without a shuffle. Rows are rebalanced first
    only if that would produce too many files.
    """
    num_tasks = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    return workspace.table(
        name, partition_column, rebalance=num_tasks * values > MAX_UNCLUSTERED_FILES
    )


def _candidate_rows(shop: Shop, seen_within: int = 1) -> DataFrame:
    last_day = shop.settings.last_day
    counts = shop.clean_counts(DayRange.ending(last_day, shop.layout.span_days))
    matrix_df = matrix.build_candidate_matrix(
        counts, shop.subset, last_day, seen_within, shop.layout
    )
    return matrix_df.drop("day_events")


def get_or_build_inference_set(shop: Shop, workspace: Workspace) -> StoredTable:
    """Build the `inference_set` table, or reuse it if its inputs and settings are unchanged."""
    metadata = shop.matrix_notes([BEHAVIOR_LOG, PRODUCT_SUBSET], "last_day")
    return workspace.table("inference_set").ensure(
        metadata, lambda: _candidate_rows(shop)
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join all five entities' features to the labelled samples and write them by label day.

    The matrix is committed only after validating that it contains every sample exactly once.
    """
    features = Shop(spark, data_dir, settings).labelled_features()
    workspace = Workspace(spark, output_dir)
    table = wide_table(
        workspace, "feature_matrix", "label_day", len(settings.label_days)
    )
    return table.replace(
        features.sorted_by("label_day").matrix(),
        notes={"feature_names": features.layout.names},
        check=lambda written_df: matrix.check_same_samples(
            written_df, features.pairs()
        ),
    ).read()


def feature_matrix_436(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the extended features for every labelled sample as 436 named columns.

    Each entity has its standard features plus all other feature families: ratios over all windows,
    weekly and all-behaviour counts, recency and end-of-day activity. Six more features are
    cross-entity ratios.
    """
    matrix_df = (
        Shop(spark, data_dir, settings).labelled_features(EXTENDED_LAYOUT).matrix()
    )
    return matrix.expand_feature_arrays(matrix_df, EXTENDED_LAYOUT)


def conversion_ratios_all_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sample's browses, favourites and cart adds per purchase for all five entities.

    Each ratio column is an array covering the 10, 5, 3, 2 and 1 day windows.
    """
    layout = catalog.uniform_layout(catalog.buy_ratios(catalog.WINDOWS))
    num_windows = len(catalog.WINDOWS)
    ratio_exprs = [
        f"slice({block.column}, {start + 1}, {num_windows}) AS {block.names[start]}"
        for block in layout.blocks
        for start in range(0, len(block.features), num_windows)
    ]
    matrix_df = Shop(spark, data_dir, settings).labelled_features(layout).matrix()
    return matrix_df.selectExpr(*SAMPLE, "item_category", *ratio_exprs)


def bag_local_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the log by item id modulo the bag count and compute features within each bag.

    Each bag is written to a separate table under `bag_features`. Pending bags share one feature
    pass and are committed independently, so a restart builds only those still missing.
    """
    shop = Shop(spark, data_dir, settings)
    workspace = Workspace(spark, output_dir)
    metadata = shop.matrix_notes([BEHAVIOR_LOG], "label_days", "bag_count")
    tables = [
        workspace.table(f"bag_features/bag_{bag}") for bag in range(settings.bag_count)
    ]
    pending_bags = [
        bag for bag, table in enumerate(tables) if not table.has_notes(metadata)
    ]
    if pending_bags:
        label_days = settings.label_days
        counts = shop.clean_counts(
            label_days.widened(shop.layout.span_days - 1, after=1)
        )
        counts = counts.withColumn("bag", modulo_bag(settings.bag_count))
        counts = counts.where(counts["bag"].isin(pending_bags))
        features = EntityFeatures.sliding(counts, label_days, shop.layout, "bag")
        columns = [*SAMPLE, "item_category", "label", "bag", *shop.layout.columns]

        def write_bag(bag: int) -> None:
            bag_features = features.where(f"bag = {bag}")
            tables[bag].replace(bag_features.matrix().select(*columns), metadata)

        map_concurrently(spark, write_bag, pending_bags)
    return reduce(DataFrame.unionByName, (table.read() for table in tables))


def feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feature's sparsity, dispersion and correlation with the label."""
    return profile_features(Shop(spark, data_dir, settings).labelled_features())


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the training samples and the last observed day's pairs.

    `shift` is the difference between a feature's mean on the last day and on the label days, in
    standard deviations. A large value can indicate a sale day or a broken export.
    """
    drift_settings = replace(
        settings,
        first_label_day=settings.label_days.first,
        last_label_day=settings.last_day,
    )
    features = Shop(spark, data_dir, drift_settings).labelled_features()
    return mean_shifts(features, is_recent=f"label_day = DATE '{settings.last_day}'")


def build_inference_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature rows for the product subset pairs active on the last observed day.

    That is the day before `settings.prediction_day`; see also `Settings.observed_through`. Fails
    if the output directory contains a training set with different features or feature order.
    """
    shop = Shop(spark, data_dir, settings)
    workspace = Workspace(spark, output_dir)
    training_set = workspace.table(TRAINING_SET)
    if training_set.exists():
        stored_names = training_set.notes["feature_names"]
        matrix.check_same_features(stored_names, shop.layout.names, "the training set")
    return get_or_build_inference_set(shop, workspace).read()


def recent_pair_inference_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build feature rows for the product subset pairs active on any day of the lookback window."""
    return _candidate_rows(
        Shop(spark, data_dir, settings), seen_within=catalog.LOOKBACK_DAYS
    )

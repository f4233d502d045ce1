"""Evaluate submitted predictions and a rule-based baseline against purchases of subset items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buycast.operators.cleaning import restrict_to_subset, subset_items
from buycast.operators.evaluation import (
    errors_by_category,
    evaluate_days,
    evaluate_runs,
)
from buycast.operators.samples import find_open_carts
from buycast.plans.shop import Shop
from buycast.settings import DEFAULTS, Settings
from buycast.sources.schemas import BEHAVIOR_UPDATES, SUBMITTED_PAIRS


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on user-item pairs for each run and day.

    The ground truth includes all users' purchases in the log or its updates, whether or not a
    model could have seen the pair.
    """
    shop = Shop(spark, data_dir)
    ground_truth = shop.truth(shop.inputs.events(BEHAVIOR_UPDATES))
    return evaluate_runs(shop.inputs.read(SUBMITTED_PAIRS), ground_truth)


def category_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's true positives, false positives and false negatives by category.

    Predictions for items outside the product subset are grouped under a null category.
    """
    shop = Shop(spark, data_dir)
    ground_truth = shop.truth(shop.inputs.events(BEHAVIOR_UPDATES))
    return errors_by_category(
        shop.inputs.read(SUBMITTED_PAIRS), ground_truth, subset_items(shop.subset)
    )


def cart_rule_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the F1 baseline: predict that items left in the cart are bought the next day."""
    shop = Shop(spark, data_dir, settings)
    label_days = settings.label_days
    predictions = find_open_carts(shop.clean_events(label_days), label_days)
    return evaluate_days(
        restrict_to_subset(predictions, shop.subset), shop.truth(), label_days
    )

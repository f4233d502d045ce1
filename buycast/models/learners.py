"""The four classifier types and their hyperparameters. MLlib handles distributed training."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.ml import Estimator, Transformer, classification

# Each task sends its statistics once per tree level, so it needs enough rows to amortize that cost.
MIN_TASK_ROWS = 12_500
MAX_TASK_ROWS = 200_000


@dataclass(frozen=True)
class Learner(ABC):
    """Configuration for building an MLlib estimator.

    MLlib's random sampling depends on partitioning. The partition count is therefore configured
    through `task_count`, never derived from the cluster, so cluster size cannot affect the model.
    """

    kind: ClassVar[str]
    model_class: ClassVar[type]
    # Linear models use ln(1 + x) because best sellers have thousands of times the typical counts.
    log_scale: ClassVar[bool] = False
    # Random forests and SVMs ignore a 2% minority class unless the class weights are balanced.
    balanced: ClassVar[bool] = False
    gives_probability: ClassVar[bool] = True
    # Bytes that MLlib caches per feature per row during training: a bin index or the raw value.
    cached_feature_bytes: ClassVar[int] = 4

    task_count: int = field(default=8, kw_only=True)

    def partitions(self, row_count: int) -> int:
        """Return the partition count closest to `task_count` that keeps tasks reasonably sized."""
        capped_task_count = min(self.task_count, math.ceil(row_count / MIN_TASK_ROWS))
        return max(capped_task_count, math.ceil(row_count / MAX_TASK_ROWS))

    def has_converged(self, model: Transformer) -> bool:
        """Return whether a newly fitted model converged before reaching its iteration limit."""
        return True

    @abstractmethod
    def estimator(self, seed: int) -> Estimator:
        """Build an estimator that reads `features`, `label` and, if balanced, `weight`."""


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees, the model used for prediction."""

    kind = "boosted_trees"
    model_class = classification.GBTClassificationModel

    tree_count: int = 12
    max_depth: int = 3
    learning_rate: float = 0.3
    feature_share: float = 0.5
    min_leaf_rows: int = 50

    def estimator(self, seed: int) -> Estimator:
        return classification.GBTClassifier(
            maxIter=self.tree_count,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=seed,
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """A random forest."""

    kind = "random_forest"
    model_class = classification.RandomForestClassificationModel
    balanced = True

    tree_count: int = 30
    max_depth: int = 5
    feature_share: float = 0.15
    min_leaf_rows: int = 50

    def estimator(self, seed: int) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            weightCol="weight",
            seed=seed,
        )


@dataclass(frozen=True)
class LinearLearner(Learner):
    """An L2-regularized linear model.

    Training stops once the objective improves by less than `tolerance`, relative to its initial
    value, over 20 iterations. A fit that hits `max_iterations` first is reported as not converged.
    """

    log_scale = True
    cached_feature_bytes = 8

    penalty: float = 0.1
    max_iterations: int = 300
    tolerance: float = 1e-3

    def has_converged(self, model: Transformer) -> bool:
        summary = model.summary() if callable(model.summary) else model.summary
        return summary.totalIterations < self.max_iterations

    def _options(self) -> dict[str, float]:
        return {
            "regParam": self.penalty,
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
        }


@dataclass(frozen=True)
class LinearSvm(LinearLearner):
    """A linear support vector machine. Its score is a signed margin."""

    kind = "svm"
    model_class = classification.LinearSVCModel
    balanced = True
    gives_probability = False

    def estimator(self, seed: int) -> Estimator:
        return classification.LinearSVC(**self._options(), weightCol="weight")


@dataclass(frozen=True)
class Logistic(LinearLearner):
    """L2-regularized logistic regression."""

    kind = "logistic"
    model_class = classification.LogisticRegressionModel

    penalty: float = 0.05
    tolerance: float = 1e-6

    def estimator(self, seed: int) -> Estimator:
        return classification.LogisticRegression(**self._options())


LEARNERS = {cls.kind: cls for cls in (BoostedTrees, RandomForest, LinearSvm, Logistic)}

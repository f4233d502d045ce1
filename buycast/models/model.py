"""Model training and scoring on a feature matrix."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from buycast.functions.arrays import select_elements_sql
from buycast.functions.blocks import (
    BLOCK_SCHEMA,
    Batches,
    serialize_blocks,
    coalesce_batches,
    iter_sorted_buckets,
)
from buycast.functions.packing import is_packed, pack_columns, unpack
from buycast.models.learners import Learner
from buycast.models.memory import cache_limit, reserve_cache
from buycast.operators.catalog import FeatureLayout
from buycast.operators.matrix import FeatureMismatchError
from buycast.operators.sampling import ClassCounts
from buycast.session import map_concurrently, release_shuffle_files
from buycast.sources.schemas import SAMPLE
from buycast.sources.workspace import new_scratch_path

# MLlib caches a copy of the training data for each running fit, so large fits run sequentially.
CONCURRENT_FIT_ROWS = 2_000_000
# Cached bytes per row, excluding features: label, weight, error and object headers.
CACHED_ROW_BYTES = 200
# Rows per batch when a task buckets training data for the shuffle and when it builds vectors.
SHUFFLE_BATCH_ROWS = 100_000
VECTOR_ROWS = 2_000
# Without this label metadata, a random forest recomputes all vectors just to count the classes.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_LOG = logging.getLogger(__name__)
_copy_counter = count()


@dataclass(frozen=True)
class ModelInput:
    """A model's ordered input features, and whether to transform them with ln(1 + x).

    Sparse vectors omit the `ignored` features, which do not affect the model's scores.
    """

    names: tuple[str, ...]
    log_scale: bool
    ignored: frozenset[str] = frozenset()

    def vector(self, layout: FeatureLayout) -> Column:
        """Build an MLlib vector column from a feature matrix with the given layout."""
        array_exprs = [
            select_elements_sql(column, indices)
            for column, indices in self._places(layout)
        ]
        values_sql = f"concat({', '.join(array_exprs)})"
        if self.log_scale:
            values_sql = f"transform({values_sql}, value -> log1p(value))"
        return array_to_vector(F.expr(values_sql))

    def vector_of_packed(self, layout: FeatureLayout) -> Column:
        """Build a column with the same values as `vector` from packed feature arrays."""
        return F.arrow_udf(self.vectoriser(layout), VectorUDT())(*layout.columns)

    def vector_for(self, df: DataFrame, layout: FeatureLayout) -> Column:
        """Build the vector column directly from the features in `df`, packed or unpacked."""
        if is_packed(df, layout.columns):
            return self.vector_of_packed(layout)
        return self.vector(layout)

    def vectoriser(self, layout: FeatureLayout) -> Callable[..., pa.Array]:
        """Return an executor-side function that converts packed arrays to feature vectors.

        The vectors are sparse because MLlib copies and validates every stored value on each pass.
        """
        selections = self._places(layout)
        widths = layout.widths
        log_scale = self.log_scale
        is_used = np.array([name not in self.ignored for name in self.names])

        def to_sparse_vectors(*columns: pa.Array) -> pa.Array:
            arrays = dict(zip(widths, map(unpack, columns, widths.values())))
            matrix = np.hstack(
                [arrays[name].take(indices, axis=1) for name, indices in selections]
            )
            row_count, width = matrix.shape
            nonzero = np.flatnonzero((matrix != 0) & is_used)
            offsets = nonzero.searchsorted(np.arange(row_count + 1) * width)
            values = matrix.take(nonzero)
            fields = {
                "type": np.zeros(row_count, np.int8),
                "size": np.full(row_count, width, np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, (nonzero % width).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, np.log1p(values) if log_scale else values
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return to_sparse_vectors

    def _places(self, layout: FeatureLayout) -> list[tuple[str, list[int]]]:
        """Resolve the features to (array column, element indices) pairs, preserving their order."""
        missing = [name for name in self.names if name not in layout.places]
        if missing:
            raise FeatureMismatchError(
                f"the rows lack the features {', '.join(missing)}"
            )
        return [
            (column, [index for _, index in group])
            for column, group in groupby(
                map(layout.places.get, self.names), itemgetter(0)
            )
        ]


@dataclass(frozen=True)
class Trial:
    """A learner and the features to train it on. Defaults to all features in the layout."""

    learner: Learner
    feature_names: Sequence[str] = ()

    def input(self, layout: FeatureLayout) -> ModelInput:
        """Return the learner's model input for the given layout."""
        return ModelInput(
            tuple(self.feature_names or layout.names), self.learner.log_scale
        )


@dataclass(frozen=True)
class Model:
    """A fitted learner. Predicts a constant if the training data lacks either class."""

    learner: Learner
    input: ModelInput
    counts: ClassCounts
    fitted: Transformer | None
    converged: bool = True

    def cached_bytes(self) -> int:
        """Estimate how many bytes MLlib caches while fitting this model."""
        feature_bytes = len(self.input.names) * self.learner.cached_feature_bytes
        return self.counts.total * (CACHED_ROW_BYTES + feature_bytes)

    def importances(self) -> list[float]:
        """Return a tree model's normalized feature importances by gain; all 0 without splits."""
        if self.fitted is None:
            return [0.0] * len(self.input.names)
        return self.fitted.featureImportances.toArray().tolist()

    def split_input(self) -> ModelInput:
        """Return a tree model's input, marking features not used in any split as ignored."""
        importances = zip(self.input.names, self.importances())
        return replace(
            self.input,
            ignored=frozenset(name for name, gain in importances if not gain),
        )

    def apply(self, df: DataFrame, features_col: str, score_col: str) -> DataFrame:
        """Score the vectors in `features_col` and add the result as `score_col`."""
        if self.fitted is None:
            return df.withColumn(score_col, F.lit(float(self.counts.positives > 0)))
        output_col = (
            "probability" if self.learner.gives_probability else "rawPrediction"
        )
        score = vector_to_array(F.col(output_col))[1]
        if self.learner.balanced and self.learner.gives_probability:
            # Correct for the class weights so that probabilities are comparable across models.
            positives, negatives = self.counts
            score = score * positives / (score * positives + (1 - score) * negatives)
        scored_df = self.fitted.transform(
            df.withColumn("features", F.col(features_col))
        )
        return scored_df.select(*df.columns, score.alias(score_col))


def fit_models(
    df: DataFrame, layout: FeatureLayout, trials: Sequence[Trial], seed: int
) -> list[Model]:
    """Fit one model per trial on a labeled feature matrix, which should be materialized.

    Trials share a packed copy of the data and run concurrently as memory allows. The same data
    produces the same models regardless of row order, partitioning or cluster.
    """
    counts = ClassCounts.of(df)
    unfitted_models = [
        Model(trial.learner, trial.input(layout), counts, None) for trial in trials
    ]
    if not (unfitted_models and counts.has_both):
        return unfitted_models

    spark = df.sparkSession
    fit_bytes = max(model.cached_bytes() for model in unfitted_models)
    max_cached_fits = cache_limit(spark) // fit_bytes
    parallelism = max(
        1, min(len(trials), max_cached_fits, CONCURRENT_FIT_ROWS // counts.total)
    )
    with reserve_cache(spark, parallelism * fit_bytes):
        return _fit_on_shared_rows(df, layout, unfitted_models, seed, parallelism)


def _fit_on_shared_rows(
    df: DataFrame,
    layout: FeatureLayout,
    models: Sequence[Model],
    seed: int,
    parallelism: int,
) -> list[Model]:
    counts = models[0].counts
    partition_counts = dict.fromkeys(
        model.learner.partitions(counts.total) for model in models
    )
    df = pack_columns(df, layout.widths).select(*SAMPLE, "label", *layout.columns)
    # Caching to disk would only duplicate the shuffle files that evicted blocks are reread from.
    cached_dfs = {
        n: _partition_into_blocks(df, n).persist(StorageLevel.MEMORY_ONLY)
        for n in partition_counts
    }
    weight_sql = f"{counts.total} / 2 / IF(label = 1, {counts.positives}, {counts.negatives}) AS weight"

    def fit(model: Model) -> Model:
        blocks_df = cached_dfs[model.learner.partitions(counts.total)]
        train_df = _to_training_examples(
            blocks_df, df.schema, layout, model.input
        ).selectExpr("*", weight_sql)
        fitted = model.learner.estimator(seed).fit(train_df)
        if not (converged := model.learner.has_converged(fitted)):
            _LOG.warning("%s has not converged; raise max_iterations", model.learner)
        fitted = _strip_training_summary(df.sparkSession, fitted)
        # Each tree level or iteration leaves shuffle files from aggregating its statistics.
        release_shuffle_files(df.sparkSession, counts.total * len(model.input.names))
        return replace(model, fitted=fitted, converged=converged)

    rdds = []
    try:
        map_concurrently(df.sparkSession, DataFrame.count, cached_dfs.values())
        rdds = [cached_df.rdd for cached_df in cached_dfs.values()]
        return map_concurrently(df.sparkSession, fit, models, parallelism)
    finally:
        for cached_df in cached_dfs.values():
            cached_df.unpersist()
        for rdd in rdds:
            rdd.cleanShuffleDependencies()


def _strip_training_summary(spark: SparkSession, model: Transformer) -> Transformer:
    """Drop the training summary, if there is one, by saving and reloading the model.

    The summary references the session, which is not serializable once it has observed any metrics.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    return model.read().session(spark).load(path)


def _partition_into_blocks(df: DataFrame, partition_count: int) -> DataFrame:
    """Hash-partition packed rows into serialized blocks.

    The partitioning must be deterministic because MLlib's random sampling depends on it.
    """
    arrow_schema = to_arrow_schema(df.schema)
    batch_size = SHUFFLE_BATCH_ROWS

    def serialize_by_bucket(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, batch_size):
            batch = batch.sort_by("bucket")
            yield serialize_blocks(batch, arrow_schema, batch["bucket"].to_numpy())

    df = df.withColumn("bucket", F.pmod(F.hash(*SAMPLE), F.lit(partition_count)))
    blocks_df = df.mapInArrow(serialize_by_bucket, BLOCK_SCHEMA).repartitionById(
        partition_count, F.col("bucket")
    )
    # Make the plan unique. Identical plans would share a cache entry, so one thread could delete
    # shuffle files that another is still reading.
    return blocks_df.withColumn("copy", F.lit(next(_copy_counter)))


def _to_training_examples(
    blocks_df: DataFrame,
    schema: StructType,
    layout: FeatureLayout,
    model_input: ModelInput,
) -> DataFrame:
    """Deserialize blocks into `features` and `label` columns.

    The row order must be deterministic because MLlib's random sampling depends on it.
    """
    arrow_schema = to_arrow_schema(schema)
    batch_size = VECTOR_ROWS
    vectorize = model_input.vectoriser(layout)
    feature_cols = layout.columns

    def deserialize_examples(batches: Batches) -> Batches:
        for batch in iter_sorted_buckets(batches, arrow_schema, SAMPLE, batch_size):
            features = vectorize(*(batch[name] for name in feature_cols))
            yield pa.record_batch({"features": features, "label": batch["label"]})

    output_schema = StructType([StructField("features", VectorUDT()), schema["label"]])
    return blocks_df.mapInArrow(deserialize_examples, output_schema).withMetadata(
        "label", BINARY_LABEL_METADATA
    )


def with_scores(
    df: DataFrame, layout: FeatureLayout, models: Mapping[str, Model]
) -> DataFrame:
    """Replace the feature arrays with one score column per model, in a single pass."""
    passthrough_cols = [name for name in df.columns if name not in layout.columns]
    inputs = dict.fromkeys(model.input for model in models.values())
    vector_cols = {model_input: f"vectors_{i}" for i, model_input in enumerate(inputs)}
    vector_exprs = [
        model_input.vector_for(df, layout).alias(name)
        for model_input, name in vector_cols.items()
    ]
    df = df.select(*passthrough_cols, *vector_exprs)
    for name, model in models.items():
        df = model.apply(df, vector_cols[model.input], name)
    return df.selectExpr(*passthrough_cols, *models)


def score_lists(
    df: DataFrame, layout: FeatureLayout, models: Sequence[Model], index_col: str
) -> DataFrame:
    """Return one row per input row and model, with `score` and the model's index in `index_col`."""
    models_by_col = {f"score_{i}": model for i, model in enumerate(models)}
    explode_sql = (
        f"posexplode(array({', '.join(models_by_col)})) AS ({index_col}, score)"
    )
    return (
        with_scores(df, layout, models_by_col)
        .selectExpr("*", explode_sql)
        .drop(*models_by_col)
    )

"""Compute statistics for every column of a feature matrix without building the matrix.

An entity's features are identical across all its samples on a given day. Each entity table is
therefore weighted by sample count and aggregated separately, which avoids the wide joins. Only
cross-entity features require those joins.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.functions.arrays import create_small_dataframe
from buycast.functions.blocks import Batches
from buycast.functions.packing import pack_columns, unpack
from buycast.operators.catalog import USER_ITEM
from buycast.operators.entity_features import EntityFeatures
from buycast.operators.joins import shuffle_join

_WEIGHTS = ("rows", "marked")
_TOTALS = (
    *(weight + suffix for weight in _WEIGHTS for suffix in ("", "_sum", "_squares")),
    "zeros",
)


def _batch_sums(df: DataFrame, offset: int, width: int) -> DataFrame:
    """Aggregate packed `cells`, weighted by `_WEIGHTS`, per batch and `position` from `offset`."""
    names = ["position", *_TOTALS, "lowest", "highest"]

    def aggregate_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            values = unpack(batch["cells"], width)
            weights = [batch[name].fill_null(0).to_numpy() for name in _WEIGHTS]
            squares = values * values
            stats = [np.arange(offset, offset + width, dtype=np.int32)]
            for weight in weights:
                stats += [
                    np.full(width, weight.sum()),
                    weight @ values,
                    weight @ squares,
                ]
            stats += [
                weights[0] @ (values == 0),
                values.min(axis=0),
                values.max(axis=0),
            ]
            yield pa.record_batch(stats, names)

    schema = ", ".join(["position int", *(f"{name} double" for name in names[1:])])
    return df.select("cells", *_WEIGHTS).mapInArrow(aggregate_batches, schema)


def _partial_sums(features: EntityFeatures, marked: str) -> DataFrame:
    """Compute `_batch_sums` for every feature, over all pairs and those matching `marked`."""
    pairs, partials, offset = features.pairs(), [], 0
    pair_weights = "1D AS rows", f"DOUBLE({marked}) AS marked"
    for block in features.layout.blocks:
        if block.entity == USER_ITEM:
            df = pairs.selectExpr(block.column, *pair_weights)
        else:
            keys = [*block.entity.keys, *features.scope]
            weights = pairs.groupBy(*keys).agg(
                F.expr("DOUBLE(count(*)) AS rows"),
                F.expr(f"DOUBLE(count_if({marked})) AS marked"),
            )
            df = shuffle_join(weights, features.table(block.entity), keys)
        df = df.withColumnRenamed(block.column, "cells")
        partials.append(_batch_sums(df, offset, len(block.features)))
        offset += len(block.features)
    if extra_columns := features.layout.columns[len(partials) :]:
        width = len(features.layout.names) - offset
        df = features.matrix().selectExpr(
            f"concat({', '.join(extra_columns)}) AS cells", *pair_weights
        )
        partials.append(_batch_sums(pack_columns(df, {"cells": width}), offset, width))
    return reduce(DataFrame.union, partials)


def _sums(features: EntityFeatures, marked: str) -> DataFrame:
    """Compute count, sum and sum of squares per `feature`, for all pairs and `marked` pairs."""
    sums = (
        _partial_sums(features, marked)
        .groupBy("position")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTALS),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    names = enumerate(features.layout.names)
    feature_lookup = create_small_dataframe(
        sums.sparkSession, names, "position int, feature string"
    )
    stddev = "sqrt(greatest(rows * rows_squares - rows_sum * rows_sum, 0)) / rows"
    return feature_lookup.join(sums, "position", "left").selectExpr(
        "*",
        f"IF(lowest = highest, 0D, {stddev}) AS std_value",
        "try_divide(marked_sum, marked) AS marked_mean",
        "try_divide(rows_sum - marked_sum, rows - marked) AS other_mean",
    )


def profile_features(features: EntityFeatures) -> DataFrame:
    """Compute each feature's sparsity, population stddev and Pearson correlation with the label."""
    label_stddev = "sqrt(marked * (rows - marked)) / rows"
    return _sums(features, marked="label = 1").selectExpr(
        "feature",
        "BIGINT(coalesce(rows, 0)) AS sample_count",
        "BIGINT(coalesce(zeros, 0)) AS zero_count",
        "rows_sum / rows AS mean_value",
        "std_value",
        "highest AS max_value",
        f"try_divide((marked_mean - other_mean) * {label_stddev}, std_value) AS label_corr",
    )


def mean_shifts(features: EntityFeatures, is_recent: str) -> DataFrame:
    """Compare each feature's mean between earlier and recent pairs.

    `shift` is the difference in units of standard deviation. It is null if the feature is constant
    or either group is empty.
    """
    return _sums(features, marked=is_recent).selectExpr(
        "feature",
        "other_mean AS earlier_mean",
        "marked_mean AS recent_mean",
        "try_divide(marked_mean - other_mean, std_value) AS shift",
    )

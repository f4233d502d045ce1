"""Feature matrices: user-item pairs with one feature array for each of the five entities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame

from buycast.operators.catalog import STANDARD_LAYOUT, USER_ITEM, FeatureLayout
from buycast.operators.cleaning import restrict_to_subset
from buycast.operators.entity_features import EntityFeatures
from buycast.sources.schemas import SAMPLE


class FeatureMismatchError(ValueError):
    """Raised when feature names or their order do not match the expected features."""


class SampleMismatchError(RuntimeError):
    """Raised when joining features drops or duplicates a sample."""


def build_candidate_matrix(
    counts: DataFrame,
    subset: DataFrame,
    day: date,
    seen_within: int = 1,
    layout: FeatureLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build features as of `day` for subset pairs seen in the `seen_within` days ending on it.

    Features use all counts, including those of items outside the subset. An entity that is
    inactive on `day` retains its earlier counts.
    """
    features = EntityFeatures.on_day(counts, day, layout, seen_within)
    pair_count = features.sizes[USER_ITEM].rows
    return features.attach(restrict_to_subset(features.pairs(), subset, pair_count))


def expand_feature_arrays(matrix: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace the feature arrays with one named column per feature."""
    passthrough_columns = [
        name for name in matrix.columns if name not in layout.columns
    ]
    feature_exprs = [f"{layout.element_sql(name)} AS {name}" for name in layout.names]
    return matrix.selectExpr(*passthrough_columns, *feature_exprs)


def check_same_samples(matrix: DataFrame, samples: DataFrame) -> None:
    """Raise unless the matrix contains each sample once, based on row count and key checksum."""
    digest_exprs = (
        "count(*) AS samples",
        f"bit_xor(xxhash64({', '.join(SAMPLE)})) AS checksum",
    )
    actual, expected = (
        df.selectExpr(*digest_exprs).first() for df in (matrix, samples)
    )
    if actual != expected:
        raise SampleMismatchError(
            f"the matrix has {actual}, its samples have {expected}"
        )


def check_same_features(
    actual: Sequence[str], expected: Sequence[str], source_name: str
) -> None:
    """Raise at the first position where the actual and expected feature names differ."""
    for position, (name, expected_name) in enumerate(zip_longest(actual, expected)):
        if name != expected_name:
            raise FeatureMismatchError(
                f"{source_name} has {name} as feature {position}, expected {expected_name}"
            )

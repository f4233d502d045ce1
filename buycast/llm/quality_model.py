"""An interpretable quality classifier that scores text by summing lookup table entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.llm.additive import AdditiveModel, BoostingConfig
from buycast.llm.batches import make_arrow_udf, to_struct_array
from buycast.llm.frames import ScratchSpace, is_sampled, nest_columns, unnest_columns
from buycast.llm.signals import count_signals

# Each feature is a (numerator, denominator) ratio of text signals. A denominator of None means 1.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "exclamation": ("n_exclaims", "n_words"),
    "pauses": ("n_pauses", "n_words"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "short_words": ("n_short_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

MIN_SCORE = 0.3


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute features for a batch of whole texts. All features are 0 for null or empty text."""
    signals = count_signals(texts)
    return {
        name: signals[numerator] / np.maximum(signals.get(denominator, 1), 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


@dataclass(frozen=True)
class QualityModel:
    """An additive model over text features, in `FEATURES` order."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting: BoostingConfig = BoostingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Train on at most `max_examples` labelled documents, sampled by a hash of their ids.

        Labels other than 0 and 1, and labels with null or unmatched ids, are ignored. Duplicate
        rows count once. With no training examples, every score is 0.5.
        """
        texts = docs.select(id_column, text_column).toDF("id", "text")
        valid_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
            "id", "label"
        )
        valid_labels = valid_labels.where("label IN (0, 1)").distinct()
        features_udf = make_arrow_udf(
            lambda batch: to_struct_array(text_features(batch)),
            ", ".join(f"{name} double" for name in FEATURES),
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            valid_labels = scratch.table(
                valid_labels.join(texts.select("id").distinct().hint("merge"), "id")
            )
            id_hash = F.xxhash64("id")
            sampled_labels = valid_labels.rows.where(
                is_sampled(id_hash, max_examples, F.lit(valid_labels.count))
            )
            examples = scratch.table(sampled_labels).onto(texts, "id")
            examples = examples.select(
                "id", "label", features_udf("text").alias("features")
            )
            examples = examples.select("id", "label", "features.*").distinct()
            sample = (
                examples.orderBy(id_hash, *examples.columns)
                .limit(max_examples)
                .toArrow()
            )
        features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
        return cls(AdditiveModel.fit(features, sample["label"].to_numpy(), boosting))

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Null is scored as empty text."""
        additive = self.additive

        def score(texts: pa.Array) -> pa.Array:
            features = np.column_stack(list(text_features(texts).values()))
            return pa.array(additive.probabilities(features))

        return make_arrow_udf(score, "double")(text)

    def classify(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Add or replace the columns `score` and `predicted` (1 if `score >= min_score`, else 0).

        Preserves duplicate rows and requires no shuffle.
        """
        score = F.col("score")
        return unnest_columns(
            nest_columns(docs, score=self.probability(text_column)),
            {"score": score, "predicted": (score >= min_score).cast("int")},
        )

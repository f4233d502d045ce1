"""Language identification using a small convolutional network over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import lengths_to_offsets, string_buffers
from buycast.llm.batches import make_arrow_udf, to_struct_array
from buycast.llm.frames import is_sampled, with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 64
PADDING = 0xFF  # Never occurs in valid UTF-8
WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network hyperparameters and training sample limits.

    At most `max_languages * texts_per_language * windows_per_text` windows are collected.

    Attributes:
        texts_per_language: Distinct labelled texts sampled per language.
        windows_per_text: Evenly spaced windows extracted from each sampled text.
        max_languages: Maximum distinct labels. More suggests a wrong column and raises an error.
        widths: Convolution kernel widths, in bytes.
        filters_per_width: Number of filters per kernel width.
        embedding_size: Dimension of the byte embedding.
        steps_per_language: Gradient steps per language.
    """

    texts_per_language: int = 1_000
    windows_per_text: int = 4
    max_languages: int = 500
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 12
    embedding_size: int = 8
    steps_per_language: int = 200
    learning_rate: float = 0.02
    seed: int = 7


@dataclass
class ByteNetwork:
    """A byte-level CNN: embedding, multi-width convolutions, max pooling, ReLU and softmax.

    Filters are stored as columns of one matrix, with narrower filters zero-padded, so a single
    matrix multiplication applies them all.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window."""
        return self._classify((self._patches(windows) @ self.filters).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter, in field order."""
        patches = self._patches(windows)
        feature_maps = patches @ self.filters
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        # Max pooling only propagates the gradient to the argmax position.
        max_idx = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        grad_filters = np.einsum(
            "wfp,wf->pf", patches[max_idx, window_idx], grad_hidden
        )
        byte_ids = self._padded(windows)[
            window_idx[..., None], max_idx[..., None] + range(self._width)
        ]
        grad_patches = (grad_hidden[..., None] * self.filters.T).reshape(
            byte_ids.size, -1
        )
        grad_embedding = np.stack(
            [np.bincount(byte_ids.ravel(), grad, 256) for grad in grad_patches.T], 1
        )
        return [
            grad_embedding,
            grad_filters,
            grad_hidden.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    @property
    def _width(self) -> int:
        return len(self.filters) // self.embedding.shape[1]

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [windows, np.full((len(windows), self._width - 1), PADDING, np.uint8)]
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded convolution input patches, indexed by position and window."""
        embedded = self.embedding.take(self._padded(windows), axis=0).reshape(
            len(windows), -1
        )
        patches = sliding_window_view(embedded, len(self.filters), axis=1)
        return patches[:, :: self.embedding.shape[1]].transpose(1, 0, 2)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, config: LanguageTrainingConfig
) -> ByteNetwork:
    """Train a network with Adam, randomly truncating windows so it also handles short texts."""
    rng = np.random.default_rng(config.seed)
    num_classes = labels.max() + 1
    fan_in = np.repeat(config.widths, config.filters_per_width) * config.embedding_size
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_params = [
        rng.normal(0, 1, (256, config.embedding_size)),
        rng.normal(0, fan_in**-0.5, filter_mask.shape) * filter_mask,
        np.zeros(len(fan_in)),
        rng.normal(0, 0.01, (len(fan_in), num_classes)),
        np.zeros(num_classes),
    ]
    params = [param.astype(np.float32) for param in initial_params]
    network = ByteNetwork(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    num_steps = config.steps_per_language * num_classes
    for step in range(1, num_steps + 1):
        batch_idx = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        lengths = rng.integers(3, 2 * WINDOW_BYTES, size=(WINDOWS_PER_STEP, 1))
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch_idx], np.uint8(PADDING)
        )
        step_size = config.learning_rate * (1 - step / (num_steps + 1))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        grads = network.gradients(batch, labels[batch_idx])
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        network.filters *= filter_mask
    return network


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with the count per text (at least one)."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    lengths = pc.binary_length(texts).to_numpy()
    window_counts = np.maximum(-(-lengths // WINDOW_BYTES), 1)
    padding = pc.binary_repeat(
        bytes([PADDING]), pa.array(window_counts * WINDOW_BYTES - lengths)
    )
    data, _ = string_buffers(pc.binary_join_element_wise(texts, padding, b""))
    return data.reshape(-1, WINDOW_BYTES), window_counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and the language label for each class."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        config: LanguageTrainingConfig = LanguageTrainingConfig(),
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageModel:
        """Train on a bounded sample of labelled rows whose text contains at least one letter.

        Rows are sampled by text hash, so duplicates and partitioning do not affect the sample.
        """
        df = labelled_df.select(F.col(language_column).cast("string"), text_column)
        sample = _sample_training_windows(df.toDF("language", "text"), config)
        if not sample.num_rows:
            return cls((), None)
        languages, labels = np.unique(
            sample["language"].to_numpy(), return_inverse=True
        )
        windows, _ = byte_windows(sample["window"].combine_chunks())
        return cls(tuple(languages), train_network(windows, labels, config))

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return `docs` with `lang_pred` and its probability `score` added or overwritten.

        Predictions are averaged over all windows of a text, weighted by byte length. Ties go to
        the language that sorts first. Null texts and texts with no letters get `und` and a score
        of 0, as do all texts if the training set was empty. Preserves duplicate rows and requires
        no shuffle.
        """
        class_names = np.array([UNDETERMINED, *self.languages])
        network = self.network

        def predict(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(class_names)))
            if network:
                has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
                scores[:, 1:] = (
                    _text_probabilities(network, texts) * np.array(has_letter)[:, None]
                )
            return to_struct_array(
                {"lang_pred": class_names[scores.argmax(1)], "score": scores.max(1)}
            )

        return with_struct_fields(
            docs, make_arrow_udf(predict, "lang_pred string, score double")(text_column)
        )


def _text_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    windows, window_counts = byte_windows(texts)
    batches = np.split(windows, range(WINDOWS_PER_STEP, len(windows), WINDOWS_PER_STEP))
    weights = np.maximum((windows != PADDING).sum(axis=1, keepdims=True), 1)
    weighted_probs = (
        np.vstack([network.probabilities(batch) for batch in batches]) * weights
    )
    sums = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
    return sums / sums.sum(axis=1, keepdims=True)


def _sample_training_windows(df: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    df = df.where("language IS NOT NULL")
    language_counts = (
        df.groupBy("language").count().limit(config.max_languages + 1).collect()
    )
    if len(language_counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    if not language_counts:
        return pa.table({})
    total = F.create_map(*(F.lit(value) for row in language_counts for value in row))[
        F.col("language")
    ]
    count_sql = (
        f"least(int(ceil(length(bytes) / {WINDOW_BYTES})), {config.windows_per_text})"
    )
    windows_sql = f"""transform(sequence(0, {count_sql} - 1),
        i -> substring(bytes, 1 + i * int(length(bytes) / {count_sql}), {WINDOW_BYTES})) AS windows"""
    sampled_df = (
        df.where(is_sampled(F.xxhash64("text"), config.texts_per_language, total))
        .where(F.col("text").rlike(r"\p{L}"))
        .selectExpr("language", "xxhash64(text) AS draw", "binary(text) AS bytes")
        .selectExpr("language", "draw", windows_sql)
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY language ORDER BY draw) AS place"
        )
        .where(f"place <= {config.texts_per_language}")
    )
    sample = sampled_df.selectExpr("language", "explode(windows) AS window").toArrow()
    return sample.sort_by([("language", "ascending"), ("window", "ascending")])

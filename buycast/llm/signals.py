"""Document-level text statistics used by both quality filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buycast.llm.arrays import covered, mix64, to_binary_array
from buycast.llm.batches import make_arrow_udf, to_struct_array
from buycast.llm.frames import with_struct_fields
from buycast.llm.words import CASE_SENSITIVE_TABLE, NEWLINE, Words

REPEAT_WINDOW = 5

# Each non-ASCII character is counted as one letter, using its UTF-8 leading byte.
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(b for b in range(0x80) if not bytes([b]).isspace()) + _LETTERS,
    "n_symbols": b"#*$%&|<>",
    "n_letters": _LETTERS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclaims": b"!?",
    "n_pauses": b".,;:",
}

SIGNALS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_short_words",
    "n_letterless_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the `SIGNALS` count columns to `docs`, overwriting columns of the same name.

    Words are split on ASCII whitespace and compared case-sensitively. `word_chars` counts their
    code points, `n_short_words` counts words of up to three bytes, `n_top_word` counts occurrences
    of the most frequent word, and `n_repeat_words` counts words covered by 5-grams that occur more
    than once in the text. Blank lines are ignored, and `n_dup_lines` counts lines that duplicate an
    earlier line. All counts are 0 for null or empty text. Duplicate rows are preserved, and no
    shuffle is needed.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals_udf = make_arrow_udf(
        lambda texts: to_struct_array(count_signals(texts)), schema
    )
    return with_struct_fields(docs, signals_udf(text_column))


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the signals for a batch of texts, keyed by signal name."""
    words = Words(texts, CASE_SENSITIVE_TABLE)
    data = words.data.tobytes()

    def byte_mask(char_class: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(b in char_class for b in range(256))), np.uint8
        )

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[selected_words], minlength=len(texts))

    signals = {"n_words": words.counts}
    for name, char_class in _CHARACTER_CLASSES.items():
        counts = np.add.reduceat(
            byte_mask(char_class), words.byte_bounds[:-1], dtype=np.uint32
        )
        signals[name] = counts.astype(np.int64)
    signals["n_short_words"] = count_per_text(words.ends - words.starts <= 3)
    has_letter = np.logical_or.reduceat(byte_mask(_LETTERS).view(bool), words.starts)
    signals["n_letterless_words"] = count_per_text(~has_letter)

    word_indices = np.arange(len(words))
    frequencies = _count_occurrences_per_text(words, word_indices, words.hashes)
    distinct_counts = np.bincount(words.text_of, 1 / frequencies, len(texts))
    signals["n_distinct_words"] = np.rint(distinct_counts).astype(np.int64)
    signals["n_top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(signals["n_top_word"], words.text_of, frequencies)

    starts = words.windows(REPEAT_WINDOW)
    starts = starts[
        _count_occurrences_per_text(
            words, starts, words.span_hashes(starts, REPEAT_WINDOW)
        )
        > 1
    ]
    signals["n_repeat_words"] = count_per_text(
        covered(starts, starts + REPEAT_WINDOW, len(words))
    )

    starts, counts = words.lines()
    line_bounds = np.append(0, np.flatnonzero(words.data == NEWLINE) + 1)
    line_codes = (
        to_binary_array(words.data, line_bounds).dictionary_encode().indices.to_numpy()
    )
    starts = starts[counts > 0]
    line_codes = line_codes[counts > 0]
    _, unique_indices = np.unique(
        words.text_of[starts] * len(counts) + line_codes, return_index=True
    )
    signals["n_lines"] = count_per_text(starts)
    signals["n_dup_lines"] = signals["n_lines"] - count_per_text(starts[unique_indices])
    return signals


def _count_occurrences_per_text(
    words: Words, word_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return how often the hash at each word index occurs within the same text."""
    keys = hashes + mix64(words.text_of[word_indices].view(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]

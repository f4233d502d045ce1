"""Test batch tokenisation against regular expressions, and hashing against value equality."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm.batches import iter_slices
from buycast.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_SENSITIVE_TABLE,
    LOWERCASE_TABLE,
    ShingleSets,
    Words,
)
from tests.llm.corpora import (
    alphanumeric_words,
    lowercase_words,
    shingle_set,
    split_on_whitespace,
    windows,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\x00",
    "é",
    "É",
    "_",
    "1",
    "x" * 8,
    "y" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


def is_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@pytest.mark.parametrize(
    ("spelling", "split"),
    [
        (CASE_SENSITIVE_TABLE, split_on_whitespace),
        (LOWERCASE_TABLE, lowercase_words),
        (ALPHANUMERIC_TABLE, alphanumeric_words),
    ],
    ids=["as written", "lower-cased", "alphanumeric"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_hashes_map_one_to_one_to_words_and_ngrams(spelling, split, texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], spelling)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    for width in (1, 3):
        ngrams = [ngram for text in texts for ngram in windows(split(text), width)]
        assert is_one_to_one(
            words.span_hashes(words.windows(width), width).tolist(), ngrams
        )
    shingles = ShingleSets(words, words.bounds[:-1], words.counts, 5)
    assert shingles.sizes.tolist() == [len(shingle_set(split(text))) for text in texts]


@settings(deadline=None)
@given(texts=TEXTS, gram=st.integers(1, 3), more=st.integers(0, 6))
def test_winnowing_selects_minimum_hash_per_window(texts, gram, more):
    words = Words(pa.array(texts, pa.string()), CASE_SENSITIVE_TABLE)
    fingerprints = words.winnow(gram + more, gram)
    starts = words.windows(gram + more)
    min_hashes = [
        words.span_hashes(start + np.arange(more + 1), gram).min() for start in starts
    ]
    assert np.repeat(fingerprints.value, fingerprints.count).tolist() == min_hashes


def test_slices_cover_each_text_once_and_have_bounded_size():
    texts = pa.array([None, "a" * 5_000, *["b" * 300] * 50])
    batches = [texts[batch_slice] for batch_slice in iter_slices(texts, 2_000)]
    assert pa.concat_arrays(batches) == texts and max(map(len, batches)) <= 4
    assert not list(iter_slices(texts[:0]))

"""Vectorized word tokenization of text batches, with 64-bit hashes of arbitrary word spans."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buycast.llm.arrays import (
    lengths_to_offsets,
    string_buffers,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
)

SPACE, NEWLINE = b" \n"

# Byte translation tables for normalizing text. Each maps all word delimiters to a space.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else SPACE for b in range(256)
).lower()

_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Fingerprints(NamedTuple):
    """Winnowed hashes, each the minimum of `count` consecutive windows starting at word `first`."""

    value: np.ndarray
    first: np.ndarray
    count: np.ndarray


class Words:
    """Tokenized texts, with words indexed across the whole batch. Null texts have no words.

    Attributes:
        data: UTF-8 bytes of all texts, each terminated by a newline.
        byte_bounds: Byte offset of each text in `data`.
        starts, ends: Start and end byte offsets of each word in `data`.
        bounds: Index of each text's first word.
        counts: Word count of each text.
        text_of: Index of the text containing each word.
        hashes: Hash of each normalized word.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.byte_bounds = string_buffers(terminated)
        normalized = self.data.tobytes().translate(translation_table)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
        )
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = parent_indices(self.counts)
        self.hashes = word_hashes(normalized, self.starts, self.ends - self.starts)
        weighted = self.hashes * _powers(_BASE, len(self))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._inverses = _powers(pow(_BASE, -1, 2**64), len(self))

    def __len__(self) -> int:
        return len(self.starts)

    def position(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to zero-based positions within their texts."""
        return (word_indices - self.bounds[self.text_of[word_indices]]).astype(np.int32)

    def span_hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash each word span in constant time using polynomial prefix sums."""
        return mix64(
            (self._sums[first + length] - self._sums[first]) * self._inverses[first]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the word count of each line."""
        ends = np.searchsorted(self.starts, np.flatnonzero(self.data == NEWLINE))
        counts = np.diff(ends, prepend=0)
        return ends - counts, counts

    def shingles(
        self, first: np.ndarray, length: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of the given word spans and the shingle count per span.

        A span shorter than `width` words yields one shingle, and an empty span yields none.
        """
        counts = np.maximum(length - width + 1, np.minimum(length, 1))
        widths = np.repeat(np.minimum(length, width), counts)
        return self.span_hashes(concat_ranges(first, counts), widths), counts

    def winnow(self, window_size: int, ngram_size: int) -> Fingerprints:
        """Select the minimum n-gram hash in each sliding window of `window_size` words.

        Identical windows have the same minimum, so texts that share a window share a fingerprint.
        """
        first = self.windows(window_size)
        minima = self.span_hashes(np.arange(len(self) - ngram_size + 1), ngram_size)
        width = ngram_size
        while width < window_size:
            step = min(width - ngram_size + 1, window_size - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minima = minima[first]
        runs = run_starts(minima, self.text_of[first])
        return Fingerprints(minima[runs], first[runs], np.diff(runs, append=len(first)))


class ShingleSets:
    """The deduplicated shingle hashes of each word span, sorted in ascending order."""

    def __init__(
        self, words: Words, first: np.ndarray, length: np.ndarray, width: int
    ) -> None:
        hashes, counts = words.shingles(first, length, width)
        for shingles in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            shingles.sort()
        span_indices = parent_indices(counts)
        unique_indices = run_starts(hashes, span_indices)
        self.hashes = hashes[unique_indices]
        self.owners = span_indices[unique_indices]
        self.sizes = np.bincount(self.owners, minlength=len(first))

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit digest of each set."""
        sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(self.hashes + seed))]
        )
        return np.diff(sums[lengths_to_offsets(self.sizes)]).view(np.int64)

    def lists(self) -> pa.Array:
        """Return the sets as an Arrow list array of signed 64-bit integers."""
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes), self.hashes.view(np.int64)
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte blocks, falling back to xxHash for the rare long words."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(
        mix64(lengths.view(np.uint64))
        ^ blocks[starts] & _BYTE_MASKS[lengths.clip(0, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & _BYTE_MASKS[remaining_bytes.clip(0, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for word_index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[word_index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes

"""Batched byte-level BPE tokenisation, using a vocabulary loaded from a rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from buycast.llm.arrays import lengths_to_offsets, string_buffers, to_binary_array
from buycast.llm.words import SPACE

# The standard pre-tokenisation regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_WHITESPACE_CHARS = 2**14

# Match long whitespace runs with the same boundaries as the split pattern. Exclude 0x1C to 0x1F,
# which only Python treats as whitespace.
_BLANK = r"[^\S\x1c-\x1f]"
_VISIBLE = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<!{_BLANK})({_BLANK}{{{LONG_WHITESPACE_CHARS},}})(?!{_VISIBLE})"
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokeniser with `tokens` in rank order. The next free id is the end-of-document id.

    The split pattern always starts a new match at a space followed by non-whitespace. Texts are
    split into words at those points, and each distinct word in a batch is encoded only once.
    Pre-tokens are never split, however long, so the ids match those from encoding each text whole.
    """

    tokens: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | Path) -> BytePairTokenizer:
        """Load a file with one Base64 token and its rank per line.

        The vocabulary is sent to executors in the task closure.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        token_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(tuple(token_by_rank[rank] for rank in range(len(token_by_rank))))

    @property
    def end_id(self) -> int:
        """The end-of-document token id."""
        return len(self.tokens)

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype that holds every token id."""
        return "<u2" if self.end_id < 2**16 else "<u4"

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Texts must be non-null."""
        encodings, word_ids, text_offsets = self._by_word(texts)
        return np.diff(
            lengths_to_offsets(encodings.value_lengths().to_numpy()[word_ids])[
                text_offsets
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and the text offsets."""
        encodings, word_ids, text_offsets = self._by_word(texts)
        token_lists = encodings.take(word_ids)
        return (
            token_lists.values.to_numpy(),
            token_lists.offsets.to_numpy()[text_offsets],
        )

    @cached_property
    def _library(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        return self._encoding(SPLIT_PATTERN), np.array(list(map(len, self.tokens)))

    @cached_property
    def _one_piece(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _by_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into words and encode each distinct word once.

        Returns the token ids of the distinct words, the dictionary index of each word, and the
        offset of each text's first word.
        """
        data, text_offsets = string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            _safe_split_points(data, text_offsets)
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encodings = self._encode_words(words.dictionary)
        return (
            encodings,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one text, split only where the pattern could match across words."""
        (encoding, token_lengths), (data, offsets) = self._library, string_buffers(
            words
        )
        split_points = np.setdiff1d(
            offsets, _safe_split_points(data, offsets), assume_unique=True
        )
        chunks = (
            to_binary_array(data, np.union1d(split_points, [0]))
            .cast(pa.string())
            .to_pylist()
        )
        if np.diff(offsets).max(initial=0) < LONG_WHITESPACE_CHARS:
            ids = [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        else:
            ids = [
                part for chunk in chunks for part in self._encode_around_blanks(chunk)
            ]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        word_offsets = np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        return pa.ListArray.from_arrays(word_offsets, ids.astype(self.dtype))

    def _encode_around_blanks(self, text: str) -> Iterator[np.ndarray]:
        """Encode text, bypassing the split pattern for long whitespace runs.

        These runs would overflow the regex engine's stack. The token ids are unaffected.
        """
        for index, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            encoding = self._one_piece if index % 2 else self._library[0]
            yield encoding.encode_to_numpy(part, disallowed_special=())


def _safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces followed by non-whitespace within the same string."""
    is_space = data == SPACE
    is_space[offsets[offsets > 0] - 1] = False
    space_offsets = np.flatnonzero(is_space)
    return space_offsets[~_MAY_BE_WHITESPACE[data[space_offsets + 1]]]

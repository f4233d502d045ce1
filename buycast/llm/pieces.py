"""SentencePiece encoding and decoding of whole documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import (
    lengths_to_offsets,
    string_buffers,
    find_in_sorted,
    to_binary_array,
)
from buycast.llm.batches import make_arrow_udf, to_struct_array
from buycast.llm.frames import with_struct_fields
from buycast.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from buycast.llm.viterbi import SharedPrefixViterbi
from buycast.llm.words import SPACE, word_hashes

ENCODE_BATCH_BYTES = 2**21
WORD_CACHE_BYTES = 2**25
UNKNOWN_SURFACE = " ⁇ "


def encode_texts(
    docs: DataFrame, model: PieceModel, verify: bool = False, text_column: str = "text"
) -> DataFrame:
    """Tokenise `docs` without a shuffle, adding or replacing `token_ids` and `n_tokens`.

    With `verify`, `round_trip` indicates whether the ids decode to the original text. It is false
    if normalisation changes the text or the text contains the word boundary marker. Null text gets
    null ids, empty text gets an empty array, and both have 0 tokens. Duplicate rows are preserved.
    """
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model) if verify else None

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )
        results = {"token_ids": id_lists, "n_tokens": np.diff(offsets)}
        if decoder:
            results["round_trip"] = pc.equal(decoder.decode(id_lists), texts).fill_null(
                True
            )
        return to_struct_array(results)

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    text = F.make_valid_utf8(text_column)
    return with_struct_fields(
        docs, make_arrow_udf(encode, schema, ENCODE_BATCH_BYTES)(text)
    )


def decode_tokens(
    docs: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode token ids into `text_column`, replacing the column if it exists.

    A null array decodes to null and an empty array to an empty string. Control pieces are skipped,
    null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    decode = make_arrow_udf(PieceDecoder(model).decode, "string")
    return docs.withColumn(
        text_column, decode(docs[ids_column].try_cast("array<long>"))
    )


class _WordCache:
    """Per-task cache of segmented words, looked up by hash and checked for equality."""

    def __init__(self, model: PieceModel) -> None:
        self._viterbi = SharedPrefixViterbi(model)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    @property
    def size(self) -> int:
        """Size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._ids.nbytes

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, sorting and segmenting cache misses in one batch."""
        data, offsets = string_buffers(words)
        hashes = word_hashes(data.tobytes(), offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        cache_indices = np.full(len(words), -1)
        hits, positions = find_in_sorted(self._hashes, hashes[order])
        is_match = pc.equal(
            words.take(order[hits]), self._words.take(self._places[positions])
        )
        cache_indices[order[hits]] = np.where(is_match, self._places[positions], -1)

        misses = order[cache_indices[order] < 0]
        in_trie_order = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[in_trie_order] = len(self._words) + np.arange(len(misses))
        words = words.take(in_trie_order)
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._ids = pa.concat_arrays([self._ids, self._viterbi.segment(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._places = np.insert(self._places, positions, cache_indices[misses])
        return self._ids.take(cache_indices)


class PieceEncoder:
    """Encodes batches of texts within one task, caching the segmentation of each distinct word."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._lexicon: _WordCache | None = None
        self._merged_id = (
            -1 if BYTE in model.piece_kinds else model.piece_kinds.index(UNKNOWN)
        )
        # It is safe to split after a character that appears in no piece, such as a line break.
        vocab_bytes = set("".join(model.ids_of(NORMAL)).encode())
        self._ends_word = np.array(
            [byte < 0x80 and byte not in vocab_bytes for byte in range(256)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = string_buffers(self._model.normalise(texts))
        is_space = data == SPACE
        starts_word = np.zeros(len(data) + 1, bool)
        starts_word[1:] = self._ends_word.take(data)
        starts_word[1:-1] |= is_space[1:] & ~is_space[:-1]
        starts_word[text_offsets] = True
        word_offsets = np.flatnonzero(starts_word)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_lists = self._ids_of(words.dictionary).take(words.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._with_unknowns_merged(ids, offsets.astype(np.int64))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self._lexicon or self._lexicon.size > WORD_CACHE_BYTES:
            self._lexicon = _WordCache(self._model)
        return self._lexicon.ids_of(words)

    def _with_unknowns_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive unknown tokens, even across words, if there is no byte fallback."""
        unknown_idx = np.flatnonzero(ids == self._merged_id)
        drop_idx = np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], offsets)
        if not len(drop_idx):
            return ids, offsets
        return np.delete(ids, drop_idx), offsets - np.searchsorted(drop_idx, offsets)


class PieceDecoder:
    """Decodes batches of id lists by looking up and concatenating the pieces' bytes."""

    def __init__(self, model: PieceModel) -> None:
        converters = {
            NORMAL: str.encode,
            BYTE: lambda piece: bytes([int(piece[1:-1], 16)]),
            UNKNOWN: lambda piece: UNKNOWN_SURFACE.encode(),
            CONTROL: lambda piece: b"",
        }
        surfaces = [
            converters[kind](piece)
            for piece, kind in zip(model.pieces, model.piece_kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array(model.piece_kinds, np.int8)
        self._unknown_id = model.piece_kinds.index(UNKNOWN)
        has_leading_space = np.array([piece.startswith(" ") for piece in model.pieces])
        self._has_prefix = (
            has_leading_space & (self._kinds == NORMAL) & model.adds_prefix
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._kinds)), self._unknown_id, ids)
        data, piece_offsets = string_buffers(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = to_binary_array(data, offsets)
        first_piece_idx = np.searchsorted(piece_offsets, offsets[:-1], side="right") - 1
        has_prefix = self._has_prefix[np.append(ids, self._unknown_id)[first_piece_idx]]
        texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(map(_decode_utf8, texts.to_pylist()), pa.string())
        return pc.if_else(id_lists.is_null(), None, texts)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))

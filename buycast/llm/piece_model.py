"""Load the vocabulary and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

WORD_MARK = "▁"

# Enum values and field numbers from the model file's protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_COLLAPSES_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary indexed by id, with word boundary markers replaced by spaces.

    `normaliser` holds the serialised model if it normalises characters or whitespace, and is empty
    otherwise.
    """

    kind: int
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    piece_kinds: tuple[int, ...]
    adds_prefix: bool
    normaliser: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file on the submitting machine; tasks receive the model in their closure."""
        model_bytes = Path(path).read_bytes()
        entries = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, value in _iter_protobuf_fields(model_bytes):
            if field_number == _PIECE:
                entries.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer, normaliser = specs.values()
        needs_normaliser = normaliser.get(_CHARACTER_MAP) or normaliser.get(
            _COLLAPSES_SPACES, True
        )
        return cls(
            trainer.get(_MODEL_KIND, UNIGRAM),
            tuple(entry[_TEXT].decode().replace(WORD_MARK, " ") for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            tuple(entry.get(_KIND, NORMAL) for entry in entries),
            bool(normaliser.get(_ADDS_PREFIX, True)),
            model_bytes if needs_normaliser else b"",
        )

    def __post_init__(self) -> None:
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(self.piece_kinds):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if any(re.search("[^ ] ", piece) for piece in self.pieces):
            raise ValueError("models whose pieces reach across words are not supported")

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to id for pieces of the given kind."""
        entries = zip(self.pieces, self.piece_kinds)
        return {
            piece: piece_id
            for piece_id, (piece, piece_kind) in enumerate(entries)
            if piece_kind == kind
        }

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts, using spaces as word boundary markers. Nulls become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.normaliser:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normaliser
            )
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self.adds_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring_regex(texts, WORD_MARK, " ")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1

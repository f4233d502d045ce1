"""Segmenting many words at once, with one forward step per distinct prefix."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

from buycast.llm.arrays import (
    lengths_to_offsets,
    string_buffers,
    parent_indices,
    concat_ranges,
)
from buycast.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel

UNKNOWN_PENALTY = 10.0
UNREACHABLE_SCORE = -math.inf
WORD_START = -1


class _LazyTable(dict):
    """A table that computes an entry when it is first asked for."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self.compute = compute

    def __missing__(self, key: Any) -> Any:
        value = self[key] = self.compute(key)
        return value


class SharedPrefixViterbi:
    """Finds each word's best path through its lattice of pieces.

    The forward state after a prefix depends on that prefix alone. Sorted words list the nodes of
    their trie in depth-first order, so one state per depth is all that the traversal must hold.

    In a unigram model a path scores the sum of its pieces. A BPE model's scores are merge ranks,
    whose sum would choose other pieces than merging does. There a step counts only if merging the
    two neighbouring pieces' characters gives back just those two pieces. Exactly one path has only
    such steps, and it is the BPE encoding (Berglund and van der Merwe, 2023).

    A character outside the vocabulary is the piece numbered its code point after the last id.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[number] for piece, number in self._ids.items()
        }
        self._unknown_score = min(self._scores.values(), default=0) - UNKNOWN_PENALTY
        self._byte_ids = {
            int(piece[1:-1], 16): n for piece, n in model.ids_of(BYTE).items()
        }
        self._beginnings = {
            piece[: end + 1] for piece in self._ids for end in range(len(piece))
        }
        self._moves = _LazyTable(
            lambda open_end: _LazyTable(partial(self._move, open_end))
        )
        self._edges = _LazyTable(self._edge)
        self._merges = _LazyTable(self._merge_history)

    def segment(self, sorted_words: pa.Array) -> pa.Array:
        """The ids of each non-empty word. Any order is right; sorted order shares the most."""
        depths, characters, word_ends = _build_trie(sorted_words)
        traverse = self._merged_paths if self._model.kind == BPE else self._summed_paths
        steps = np.array(traverse(depths, characters), np.int64).reshape(-1, 2)
        pieces, counts = _backtrack(word_ends, *steps.T)
        return self._spelled(pieces, lengths_to_offsets(counts))

    def _summed_paths(self, depths: list[int], characters: str) -> list[int]:
        """Per node, the last piece of its best path and the node at which that piece starts."""
        size, steps = max(depths, default=0) + 1, []
        moves = [self._moves[""]] * size
        nodes = [WORD_START] * size
        scores = [0.0] * size
        for node, (depth, character) in enumerate(zip(depths, characters)):
            moves[depth], longer, (best, _, score) = moves[depth - 1][character]
            start, top = depth - 1, scores[depth - 1] + score
            for piece, length, score in reversed(longer):
                if scores[depth - length] + score >= top:
                    best = piece
                    start = depth - length
                    top = scores[depth - length] + score
            nodes[depth], scores[depth] = node, top
            steps += best, nodes[start]
        return steps

    def _merged_paths(self, depths: list[int], characters: str) -> list[int]:
        """The same for BPE, where the forward state is the only valid path's last piece."""
        size, steps = max(depths, default=0) + 1, []
        moves = [self._moves[""]] * size
        nodes = [WORD_START] * size
        last = [WORD_START] * size
        for node, (depth, character) in enumerate(zip(depths, characters)):
            moves[depth], longer, single = moves[depth - 1][character]
            for piece, length, may_follow in longer:
                if may_follow[last[depth - length]]:
                    break
            else:
                piece, length, _ = single
            nodes[depth], last[depth] = node, piece
            steps += piece, nodes[depth - length]
        return steps

    def _move(self, open_end: str, character: str) -> tuple:
        """After one more character: the next moves, and the lattice edges that end here.

        The open end is the longest suffix that may still grow into a piece.
        """
        suffixes = [open_end[start:] + character for start in range(len(open_end) + 1)]
        open_end = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        longer = tuple(
            self._edges[suffix] for suffix in suffixes[:-1] if suffix in self._ids
        )
        return self._moves[open_end], longer, self._edges[character]

    def _edge(self, text: str) -> tuple:
        """A piece's number, its length, and its score or the pieces that it may follow."""
        piece = (
            self._ids[text]
            if text in self._ids
            else len(self._model.pieces) + ord(text)
        )
        if self._model.kind == BPE:
            return piece, len(text), _LazyTable(partial(self._stay_apart, piece))
        return piece, len(text), self._scores.get(text, self._unknown_score)

    def _merge_history(self, piece: int) -> list[tuple[str, str, float]]:
        """While a piece's characters are merged: first and last symbol, and the next rank."""
        known = self._model.pieces
        symbols = list(known[piece] if piece < len(known) else chr(piece - len(known)))
        history = []
        while True:
            ranks = [
                self._scores.get(left + right, UNREACHABLE_SCORE)
                for left, right in pairwise(symbols)
            ]
            history.append(
                (symbols[0], symbols[-1], best := max(ranks, default=UNREACHABLE_SCORE))
            )
            if best == UNREACHABLE_SCORE:
                return history
            at = ranks.index(best)
            symbols[at] += symbols.pop(at + 1)

    def _stay_apart(self, piece: int, before: int) -> bool:
        """Replay both pieces' merges by rank, leftmost first, and see if one across them wins."""
        if self._merges[piece][-1][0] != self._model.pieces[piece]:
            return False
        if before == WORD_START:
            return True
        lefts = iter(self._merges[before])
        rights = iter(self._merges[piece])
        score = self._scores
        (_, left, left_rank), (right, _, right_rank) = next(lefts), next(rights)
        while not left_rank < score.get(left + right, UNREACHABLE_SCORE) >= right_rank:
            if right_rank > left_rank:
                right, _, right_rank = next(rights)
            elif left_rank > UNREACHABLE_SCORE:
                _, left, left_rank = next(lefts)
            else:
                return True
        return False

    def _spelled(self, pieces: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Lists of ids, with characters outside the vocabulary as their bytes or as unknown."""
        size = len(self._model.pieces)
        unknown = self._model.piece_kinds.index(UNKNOWN)
        foreign = np.flatnonzero(pieces >= size)
        codes, kinds = np.unique(pieces[foreign] - size, return_inverse=True)
        spellings = [
            (
                [self._byte_ids[byte] for byte in chr(code).encode()]
                if self._byte_ids
                else [unknown]
            )
            for code in codes.tolist()
        ]
        spellings = pa.array(spellings, pa.list_(pa.int32())).take(kinds)
        lengths = np.ones(len(pieces), np.int64)
        lengths[foreign] = spellings.value_lengths()
        ids = np.repeat(pieces.astype(np.int32), lengths)
        places = lengths_to_offsets(lengths)
        ids[concat_ranges(places[foreign], lengths[foreign])] = spellings.flatten()
        return pa.ListArray.from_arrays(places[bounds], ids)


def _build_trie(words: pa.Array) -> tuple[list[int], str, np.ndarray]:
    """Depth and character of the trie's nodes in depth-first order, and each word's last node."""
    data, byte_bounds = string_buffers(words)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    bounds = np.searchsorted(np.flatnonzero(data >> 6 != 2), byte_bounds).astype(
        np.int32
    )
    lengths = np.diff(bounds)
    places = np.arange(len(codes), dtype=np.int32)
    starts = np.repeat(bounds[:-1], lengths)
    back = np.repeat(np.roll(lengths, 1), lengths)
    differs = (
        (starts == 0) | (places - starts >= back) | (codes != codes[places - back])
    )
    differs[bounds[1:] - 1] = True
    # A word adds nodes from where it first differs from the word before.
    nodes = np.flatnonzero(np.maximum.accumulate(places * differs) >= starts)
    characters = codes[nodes].tobytes().decode("utf-32-le")
    return (
        (nodes - starts[nodes] + 1).tolist(),
        characters,
        np.searchsorted(nodes, bounds[1:] - 1),
    )


def _backtrack(
    word_ends: np.ndarray, last_piece: np.ndarray, start_node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in a row, and how many each word has."""
    words = [np.arange(len(word_ends))]
    nodes = [word_ends]
    while len(nodes[-1]):
        earlier = start_node[nodes[-1]]
        words.append(words[-1][earlier != WORD_START])
        nodes.append(earlier[earlier != WORD_START])
    from_end = parent_indices([len(step) for step in words])
    word = np.concatenate(words)
    counts = np.bincount(word)
    pieces = np.empty(len(word), np.int64)
    pieces[np.cumsum(counts)[word] - 1 - from_end] = last_piece[np.concatenate(nodes)]
    return pieces, counts

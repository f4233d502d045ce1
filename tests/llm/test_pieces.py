"""Tests that encoding and decoding match the SentencePiece library and an exhaustive search."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from buycast.llm import queries, viterbi
from buycast.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from buycast.llm.pieces import PieceDecoder, PieceEncoder, decode_tokens, encode_texts
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    edge_case_texts,
    generate_words,
)

# Serialised protobuf fields that each override one setting when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
COLLAPSING_SPACES = b"\x1a\x02\x20\x01"
TEXT_FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    ";",
    "the",
    "ing",
    "a",
    "a",
    "tion",
    "é",
    "😀",
    "①",
    "<s>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def load_modified_model(model_file, tmp_path, override):
    path = tmp_path / "changed.model"
    path.write_bytes(model_file.read_bytes() + override)
    return PieceModel.load(path), SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encoded(encoder, texts) == library.encode(texts)


def test_encoding_matches_sentencepiece_for_single_and_concatenated_pieces(
    model, encoder, library
):
    pieces = list(model.ids_of(NORMAL))
    rng = random.Random(1)
    texts = pieces + ["".join(rng.choices(pieces, k=3)) for _ in range(3_000)]
    assert encoded(encoder, texts) == library.encode(texts)


def test_unigram_model_finds_optimal_segmentation(model_file, tmp_path):
    model, library = load_modified_model(model_file, tmp_path, AS_UNIGRAM)
    scores = {
        piece: model.scores[piece_id]
        for piece, piece_id in model.ids_of(NORMAL).items()
    }

    @cache
    def best_score(text):
        prefixes = (text[:end] for end in range(1, len(text) + 1))
        return max(
            (scores[p] + best_score(text[len(p) :]) for p in prefixes if p in scores),
            default=0,
        )

    words = generate_words(1, 500)
    assert model.kind == UNIGRAM
    for word, ids, reference_ids in zip(
        words, encoded(PieceEncoder(model), words), library.encode(words)
    ):
        totals = [
            sum(model.scores[piece_id] for piece_id in path)
            for path in (ids, reference_ids)
        ]
        assert totals == [best_score(f" {word}")] * 2 and library.decode(ids) == word


def test_encoder_applies_model_normalisation(model_file, tmp_path):
    model, library = load_modified_model(model_file, tmp_path, COLLAPSING_SPACES)
    texts = ["  two   words ", " ", ""]
    assert encoded(PieceEncoder(model), texts) == library.encode(texts)


def test_merges_consecutive_unknown_characters_without_byte_fallback():
    piece_types = UNKNOWN, NORMAL, NORMAL, NORMAL
    model = PieceModel(
        BPE, ("<unk>", " ", "a", " a"), (0, -2, -3, -1), piece_types, True, b""
    )
    assert encoded(PieceEncoder(model), ["ax\ny a?", "?"]) == [[3, 0, 3, 0], [1, 0]]


def test_trie_stores_shared_prefix_once():
    depths, characters, word_ends = viterbi._build_trie(
        pa.array(["car", "cart", "cat", "é"])
    )
    assert (depths, characters, word_ends.tolist()) == (
        [1, 2, 3, 4, 3, 1],
        "cartté",
        [2, 3, 4, 5],
    )


def test_decoding_matches_sentencepiece_for_random_ids(model, library):
    rng = random.Random(2)
    id_lists = [
        [1, *rng.choices([0, *range(3, 600)], k=rng.randrange(6)), 2]
        for _ in range(500)
    ]
    assert PieceDecoder(model).decode(pa.array(id_lists)).to_pylist() == library.decode(
        id_lists
    )


def test_edge_cases_round_trip(spark, model, library):
    encoded_df = encode_texts(
        make_documents(spark, edge_case_texts(), clashing=True), model, verify=True
    )
    decoded = collect_sorted_by_id(decode_tokens(encoded_df.drop("text"), model))
    assert [row["text"] for row in decoded] == edge_case_texts()
    assert [row["token_ids"] for row in decoded] == [
        None,
        *library.encode(edge_case_texts()[1:]),
    ]
    assert all(row["round_trip"] for row in decoded)
    assert all(row["n_tokens"] == len(row["token_ids"] or ()) for row in decoded)
    assert_extra_columns_preserved(encoded_df)
    assert encode_texts(make_documents(spark, []), model).isEmpty()
    invalid_ids_df = spark.sql("SELECT array(NULL, -1, 99999) AS token_ids")
    assert decode_tokens(invalid_ids_df, model).first().text == " ⁇ " * 3


def test_query_matches_sentencepiece(spark, medium_dir, library):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(
            queries.read_table(spark, medium_dir, "documents")
        )
    ]
    rows = collect_sorted_by_id(queries.piece_ids(spark, medium_dir))
    assert [row["token_ids"] for row in rows] == library.encode(texts)
    assert all(row["round_trip"] for row in rows)

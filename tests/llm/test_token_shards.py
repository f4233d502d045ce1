"""Tests that shards store each token exactly once, in an order determined only by the shuffle key."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm import queries
from buycast.llm.byte_pairs import SPLIT_PATTERN
from buycast.llm.feistel import FeistelPermutation
from buycast.llm.token_shards import read_sequences, write_token_shards
from tests.llm.corpora import collect_sorted_by_id, make_documents, edge_case_texts

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\xa0",
    "\u2003",
    "\x85",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_byte_pair_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def read_shard_texts(path, index, tokenizer, library):
    """Unshuffle and unpack shards into texts by document ID, validating each index row."""
    sequences = list(read_sequences(path))
    assert [row["slot"] for row in index] == list(range(len(sequences)))
    assert [row["crc32"] for row in index] == [
        zlib.crc32(tokens) for tokens in sequences
    ]
    ordered_index = sorted(index, key=lambda row: row["sequence"])
    stream = np.concatenate(
        [sequences[row["slot"]][: row["n_tokens"]] for row in ordered_index]
    )
    *doc_tokens, remainder = np.split(
        stream, np.flatnonzero(stream == tokenizer.end_id) + 1
    )
    doc_ids = dict.fromkeys(
        doc_id for row in ordered_index for doc_id in row["doc_ids"]
    )
    assert not len(remainder)
    return dict(
        zip(
            doc_ids,
            (library.decode(tokens[:-1].tolist()) for tokens in doc_tokens),
            strict=True,
        )
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(count):
    indices = np.arange(count)
    permutation = FeistelPermutation(count, "key")
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)


def test_different_keys_produce_uncorrelated_permutations_on_large_domains():
    indices = np.arange(20_000)
    permutations = [FeistelPermutation(10**15, key).forward(indices) for key in "ab"]
    assert np.abs(np.corrcoef([indices, *permutations]) - np.eye(3)).max() < 0.03


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_by_distinct_words_matches_tiktoken(tokenizer, library, texts):
    expected = [library.encode_ordinary(text) for text in texts]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert tokenizer.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "unit", ["the", "区域。", "value=f(12);", "something\n", "\n", " \xa0\n"]
)
def test_encoding_matches_tiktoken_for_long_runs_without_spaces(
    tokenizer, library, unit
):
    texts = [
        f"a{unit * 20_001}{suffix}" for suffix in ("", "b", " b", "\x1c", "\x85's")
    ]
    expected = [library.encode_ordinary(text) for text in texts]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert np.array_equal(ids, np.concatenate(expected))
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_whitespace_run_exceeding_regex_limit_is_encoded_as_one_piece(
    tokenizer, library
):
    ids, _ = tokenizer.encode(pa.array(["a" + "\n" * 1_200_000]))
    letter_id, double_newline_id = map(library.encode_single_token, ("a", "\n\n"))
    assert np.array_equal(ids, [letter_id] + [double_newline_id] * 600_000)


def test_query_writes_all_documents(spark, small_dir, output_dir, tokenizer, library):
    index = collect_sorted_by_id(
        queries.training_shards(spark, small_dir, output_dir), "slot"
    )
    texts = dict(
        row[:2] for row in queries.read_table(spark, small_dir, "documents").collect()
    )
    assert (
        read_shard_texts(f"{output_dir}/token_shards", index, tokenizer, library)
        == texts
    )
    with pytest.raises(FileExistsError):
        queries.training_shards(spark, small_dir, output_dir)


def test_edge_case_shards_are_resumable_and_invariant_to_partitioning(
    spark, tmp_path, tokenizer, library
):
    texts = [*edge_case_texts(), "no id"]
    ids = [*range(10), 9, None]
    for partitions in (1, 5):
        docs_df = make_documents(
            spark, texts, ids, clashing=True, partitions=partitions
        )
        path = str(tmp_path / f"in {partitions}")
        index = collect_sorted_by_id(
            write_token_shards(docs_df, tokenizer, path, 128, 1_000), "slot"
        )
    assert read_shard_texts(path, index, tokenizer, library) == dict(
        zip(ids[2:10], texts[2:10])
    )
    shards, other_shards = (
        {file.name: file.read_bytes() for file in shard_dir.glob("*.bin")}
        for shard_dir in tmp_path.iterdir()
    )
    assert (
        shards == other_shards
        and len(shards) > 2
        and len(shards["shard-00000000.bin"]) == 128 * 1_000 * 2
    )
    resumed = list(read_sequences(path, 1_234))
    row = index[1_234]
    assert np.array_equal(resumed, list(read_sequences(path))[1_234:])
    assert shards[row["shard"]][row["byte_offset"] :].startswith(resumed[0].tobytes())


def test_empty_input_writes_no_shards(spark, output_dir, tokenizer):
    assert write_token_shards(
        make_documents(spark, []), tokenizer, output_dir
    ).isEmpty()
    assert not list(read_sequences(output_dir)) and not list(
        Path(output_dir).glob("*.bin")
    )

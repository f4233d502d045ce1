"""Tests that the filtered similarity join finds the same licence blocks as a brute-force search."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from buycast.llm import queries
from buycast.llm.license_texts import LICENSE_NAME_PHRASES, NOTICES
from buycast.llm.licenses import (
    LINE_NOTICE_WORDS,
    TemplateIndex,
    block_stride,
    scan_licenses,
)
from buycast.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.corpora import (
    alphanumeric_words,
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    edge_case_texts,
    generate_words,
    windows,
)


def blocks(text, stride):
    offset = 0
    line_groups = groupby(text.split("\n"), lambda line: bool(alphanumeric_words(line)))
    for segment in (
        [" ".join(lines) for _, lines in line_groups]
        if stride == LINE_NOTICE_WORDS
        else [text]
    ):
        words = alphanumeric_words(segment)
        for start in range(0, max(len(words) - stride, 1), stride):
            yield offset + start, words[start : start + 2 * stride]
        offset += len(words)


def brute_force_matches(text, min_percent):
    matches = []
    for label, notice in NOTICES:
        words = alphanumeric_words(notice)
        stride, template = block_stride(len(words)), set(words)
        for start, block in blocks(text, stride):
            overlap = len(template.intersection(block))
            if 100 * overlap >= min_percent * len(template):
                matches.append(
                    (
                        (start, len(block), stride),
                        label,
                        template,
                        overlap / len(template),
                    )
                )
    return sorted(
        (label, *block_key[:2], score)
        for block_key, label, template, score in matches
        if not any(
            key == block_key and template < other and s >= score
            for key, _, other, s in matches
        )
    )


@pytest.mark.parametrize("min_percent", [50, 90, 100])
def test_filtered_join_matches_brute_force_for_any_word_order(min_percent):
    rng, texts = random.Random(min_percent), []
    for seed in range(150):
        words = generate_words(seed, rng.randrange(60))
        for _, notice in rng.sample(NOTICES, 2):
            pos = rng.randint(0, len(words))
            words[pos:pos] = [word for word in notice.split() if rng.random() < 0.95]
        texts.append("".join(word + rng.choice(" " * 25 + "\n") for word in words))
    index = TemplateIndex(
        NOTICES, {word: rng.randrange(9) for word in range(300)}, min_percent
    )
    actual = index.join(Words(pa.array(texts), ALPHANUMERIC_TABLE)).to_pylist()
    actual = [sorted(tuple(match.values()) for match in matches) for matches in actual]
    assert actual == [brute_force_matches(text, min_percent) for text in texts] and any(
        actual
    )


@pytest.mark.parametrize("label", ["lgpl", "agpl", "unlicense", "cc-by-sa"])
def test_detects_notice_regardless_of_line_wrapping(label):
    # Synthetic headers that quote licence wording.
    words = dict(NOTICES)[label].split()
    texts = [
        " ".join(words[:pos]) + line_break + " ".join(words[pos:])
        for pos in range(1, len(words))
        for line_break in ("\n", "\r\n * ")
    ]
    actual = (
        TemplateIndex(NOTICES, {}, 90)
        .join(Words(pa.array(texts), ALPHANUMERIC_TABLE))
        .to_pylist()
    )
    assert [{match["label"] for match in matches} for matches in actual] == [
        {label}
    ] * len(texts)


def test_scan_assigns_labels_and_handles_edge_cases(spark):
    # Synthetic documents that quote licence wording.
    texts = [
        "MIT-License, mit license;\nApache\nLicense",
        "/* Redistribution and use in source and binary\n * forms, with or without changes,\n"
        " * are permitted provided that the following conditions are met: */",
        "Licensed under CC BY-NC 4.0.",
        "Released under the BSD license\n\nmit",
        "license",
    ]
    scanned_df = scan_licenses(
        make_documents(spark, texts + edge_case_texts(), clashing=True)
    )
    columns = "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    assert [
        tuple(row[name] for name in columns) for row in collect_sorted_by_id(scanned_df)
    ] == [
        (3, 0, 4, "apache,mit", "apache,mit", 0),
        (0, None, None, "", "bsd", 18 / 19),
        (0, None, None, "", "cc-by-nc", 1),
        *[(0, None, None, "", "", 0)] * 13,
    ]
    assert_extra_columns_preserved(scanned_df, "score", "n_words")
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_query_counts_all_license_name_phrases(spark, medium_dir):
    docs = collect_sorted_by_id(queries.read_table(spark, medium_dir, "documents"))
    rows = collect_sorted_by_id(queries.license_findings(spark, medium_dir))
    for doc, row in zip(docs, rows, strict=True):
        words = alphanumeric_words(doc["text"])
        labels_by_position = {
            start: label
            for label, phrase in LICENSE_NAME_PHRASES
            for start, window in enumerate(windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
    assert any(row["labels"] != row["base_labels"] for row in rows)

"""Tests that passage deduplication matches a brute-force comparison of paragraphs and windows."""

import random
from unittest import mock

from buycast.llm import queries, repeated_passages
from buycast.llm.banding import colliding
from buycast.llm.repeated_passages import RepeatRule, remove_repeated_passages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    lowercase_words,
    edge_case_texts,
    generate_words,
    shingle_set,
    brute_force_jaccard_clusters,
    split_on_whitespace,
    windows,
)


def find_repeated_word_positions(texts):
    removed = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        for start, window in enumerate(windows(lowercase_words(text), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed[doc_id].update(range(start, start + 50))
        start = 0
        for words in map(lowercase_words, (text or "").split("\n")):
            if words:
                paragraphs.append(
                    (doc_id, range(start, start + len(words)), shingle_set(words))
                )
            start += len(words)
    for paragraph_id, group_id in enumerate(
        brute_force_jaccard_clusters([shingles for *_, shingles in paragraphs])
    ):
        if paragraph_id != group_id:
            removed[paragraphs[paragraph_id][0]].update(paragraphs[paragraph_id][1])
    runs_by_doc = (
        [run for run in windows(sorted(positions), 5) if run[4] - run[0] == 4]
        for positions in removed
    )
    return [set().union(*runs) for runs in runs_by_doc]


def assert_removed_spans(rows, texts):
    for row, text, removed in zip(
        rows, texts, find_repeated_word_positions(texts), strict=True
    ):
        spans = [(span["first_word"], span["n_words"]) for span in row["removed_spans"]]
        assert [start + n for start, count in spans for n in range(count)] == sorted(
            removed
        )
        expected_words = [
            word
            for pos, word in enumerate(split_on_whitespace(text))
            if pos not in removed
        ]
        assert split_on_whitespace(row["text"]) == expected_words and row[
            "n_removed_words"
        ] == len(removed)
        assert removed or row["text"] == text


def test_banding_is_tuned_to_target_recall():
    strict = RepeatRule().banding
    relaxed = RepeatRule(max_miss=0.05).banding
    assert strict.miss_probability(0.75) <= 1e-4 and strict.rows < relaxed.rows


def test_query_matches_brute_force(spark, small_dir):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(
            queries.read_table(spark, small_dir, "documents")
        )
    ]
    assert_removed_spans(
        collect_sorted_by_id(queries.deduplicated_texts(spark, small_dir)), texts
    )


def test_removes_injected_duplicates_and_handles_edge_cases(spark):
    rng = random.Random(1)
    paragraph = generate_words(1, 120)
    passage = generate_words(2, 130)
    window_text = " ".join(generate_words(3, 50)).replace(" ", "\n", 9)
    texts = [
        f"start {window_text} end",
        f"Left  {window_text.upper()} right",
        f"head\n{window_text}\ntail\n",
        f"before {window_text}\nbelow",
        f" {window_text} ",
        f"West  {' '.join(generate_words(3, 50)[:25])}\n{' '.join(generate_words(3, 50)[25:]).upper()} east",
        "short " + " ".join(generate_words(3, 49)),
    ]
    for i in range(40):
        edited = replace_words(
            paragraph, *rng.sample(range(120), rng.randint(0, 4)), mark=i
        )
        texts.append(
            f"title {i}\n{' '.join(edited)}\n{' '.join(generate_words(10 + i, 60))}"
        )
        excerpt = passage[rng.randrange(50) : rng.randrange(80, 131)]
        words = generate_words(100 + i, 70) + excerpt + generate_words(200 + i, 70)
        texts.append("".join(word + rng.choice(" " * 30 + "\n\t") for word in words))
    texts += [
        "\n".join([" ".join(generate_words(4, 55))] * 3),
        "la " * 300,
        "so " + "la " * 60,
    ]
    texts += edge_case_texts()
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, texts, clashing=True)
    )
    rows = collect_sorted_by_id(deduplicated_df)
    assert_removed_spans(rows, texts)
    remaining_texts = [row["text"] for row in rows[1:6]]
    assert remaining_texts == [
        "Left",
        "head\ntail\n",
        "before\nbelow",
        "",
        "West  east",
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_removes_near_duplicate_passage_spanning_short_lines(spark):
    lines = [
        generate_words(seed, count) for seed, count in enumerate([30, 2, 12, 47, 20])
    ]
    edited = [
        replace_words(line, len(line) - 1) if len(line) > 2 else line for line in lines
    ]
    texts = ["\n".join(map(" ".join, passage)) for passage in (lines, edited)]
    texts[1] = f"head\n{texts[1]}\ntail"
    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [row["text"] for row in rows] == [texts[0], "head\ntail"]
    assert_removed_spans(rows, texts)


def test_removes_short_lines_only_when_span_reaches_shingle_size(spark):
    original = "Yes.\na b c d\ne f g h i\nj k l m n o p"
    cases = {
        original: original,
        "Yes.\nfirst\na b c d": "Yes.\nfirst\na b c d",
        "second\nYes.\na b c d": "second",
        "third\ne f g h i": "third",
        "fourth\nj k l m n o p q": "fourth",
        "fifth\nj k l m n o": "fifth\nj k l m n o",
    }
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, list(cases)))
    )
    assert [row["text"] for row in rows] == list(cases.values())


def test_periodic_text_matches_brute_force(spark):
    rng, texts = random.Random(2), []
    phrases = [generate_words(length, length) for length in (1, 2, 7, 49, 50, 51)]
    for doc_id in range(40):
        words = []
        for segment in range(3):
            run = (rng.choice(phrases) * 200)[rng.randrange(9) : rng.randrange(45, 200)]
            words += run + generate_words(f"{doc_id}-{segment}", rng.choice([0, 1, 60]))
        texts.append(" ".join(words))
    assert_removed_spans(
        collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts))),
        texts,
    )


def test_handles_duplicate_and_null_ids(spark):
    text = " ".join(generate_words(1, 60))
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, [text] * 4, [1, 1, 2, None]))
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (1, text),
        (2, ""),
        (None, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_shuffled_band_rows_omit_paragraph_length(spark):
    line = " ".join(f"word{i}" for i in range(20))
    texts = [(1, f"\n\n{line}\nend"), (2, f"start\n \n{line}\n\nlast words")]
    docs_df = spark.createDataFrame(texts, "doc_id long, text string")
    with mock.patch.object(
        repeated_passages, "colliding", side_effect=colliding
    ) as colliding_spy:
        rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [[], [(1, 20)]]
    bands = colliding(*colliding_spy.call_args_list[0].args).collect()
    assert bands and all(band.length is None for band in bands)

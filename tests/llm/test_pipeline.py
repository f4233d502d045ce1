"""Tests that each pipeline stage handles its injected case and leaves clean documents unchanged."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from buycast.llm import queries
from buycast.llm.batches import (
    BATCH_BYTES_CONF,
    make_arrow_udf,
    configure_small_batches,
)
from buycast.llm.frames import ScratchSpace
from buycast.llm.pieces import decode_tokens
from buycast.sources.workspace import staged
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_sorted_by_id,
    replace_words,
    split_on_whitespace,
)

NEAR_COPY, BORROWER, LEAK, JUNK = range(10_001, 10_005)


def write_corpus(target_dir, source_dir, docs):
    pq.write_table(docs, target_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(Path(source_dir, name)), target_dir / name)
    return str(target_dir)


def test_stages_handle_injected_documents(spark, medium_dir, tmp_path):
    tables = {
        name: pq.read_table(Path(medium_dir, f"{name}.parquet")).to_pylist()
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"] if row["quality"] == 1
    }
    rows = tables["documents"]
    # Build clean documents from high-quality ones, reversing word order to avoid duplicate passages.
    clean_docs = [
        split_on_whitespace(row["text"])[::-1]
        for row in rows
        if row["doc_id"] in high_quality_ids
    ]
    clean_docs = [words[:300] for words in clean_docs if len(set(words[:300])) > 190][
        :5
    ]
    benchmark_text = max((row["text"] for row in tables["benchmark"]), key=len)
    injected_docs = {
        9_001: clean_docs[0],
        9_002: clean_docs[1],
        NEAR_COPY: replace_words(clean_docs[0], 150),
        BORROWER: clean_docs[2][:100] + clean_docs[1][20:80] + clean_docs[2][100:],
        LEAK: [
            *clean_docs[3][:100],
            *benchmark_text.split()[:20],
            *clean_docs[3][100:],
        ],
        JUNK: [f"{word}###" for word in clean_docs[4]],
    }
    texts = {doc_id: " ".join(words) for doc_id, words in injected_docs.items()}
    added_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    added_rows += [{"doc_id": 9_003}, {"doc_id": 9_004, "text": "", "n_chars": 0}]
    extra_columns = {name: name for name in CONFLICTING_COLUMNS}
    table = pa.Table.from_pylist(
        [row | extra_columns for row in [*rows, *added_rows, added_rows[0]]]
    )
    data_dir = write_corpus(tmp_path, medium_dir, table)

    docs_df = queries.read_table(spark, data_dir, "documents")
    dropped_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, data_dir))
        output_rows = collect_sorted_by_id(docs_df)
        assert docs_df.columns == table.column_names
        assert all(
            row["n_chars"] == len(row["text"]) for row in output_rows if row["text"]
        )
        dropped_after_stage.append(
            injected_docs.keys() - {row["doc_id"] for row in output_rows}
        )
    assert dropped_after_stage == [
        {JUNK},
        {JUNK, NEAR_COPY},
        {JUNK, NEAR_COPY},
        {JUNK, NEAR_COPY, LEAK},
    ]

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded = collect_sorted_by_id(decode_tokens(tokens_df, queries.load_piece_model()))
    assert (
        len(decoded) > 0.7 * len(rows) and extra_columns.items() <= decoded[0].items()
    )
    assert [
        (row["doc_id"], row["text"])
        for row in decoded
        if row["doc_id"] in injected_docs
    ] == [
        (9_001, texts[9_001]),
        (9_002, texts[9_002]),
        (BORROWER, " ".join(clean_docs[2])),
    ]


def test_empty_input_returns_no_tokens(spark, small_dir, tmp_path):
    empty_table = pq.read_table(Path(small_dir, "documents.parquet")).slice(0, 0)
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, small_dir, empty_table)
    )
    assert result_df.isEmpty() and "token_ids" in result_df.columns


def test_scratch_tables_are_deleted_on_error(spark):
    with pytest.raises(InterruptedError), ScratchSpace(spark) as scratch:
        table = scratch.table(
            spark.range(10).selectExpr("id", "array_repeat(id, 1000) AS wide")
        )
        files = [Path(name.removeprefix("file:")) for name in table.rows.inputFiles()]
        assert table.count == 10 and table.size > 80_000 and files[0].exists()
        raise InterruptedError
    assert not files[0].exists()


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    configure_small_batches(session)
    texts_df = session.range(0, 900, 1, 1).selectExpr(
        "repeat('a', 10000) || id AS text"
    )
    batch_size_udf = make_arrow_udf(
        lambda batch: pa.array([batch.nbytes] * len(batch)), "long", 2**30
    )
    for sizes_df in (
        texts_df.mapInArrow(get_batch_sizes, "size long"),
        texts_df.select(batch_size_udf("text")),
    ):
        assert max(size for (size,) in sizes_df.collect()) < 2**21
    session.conf.set(BATCH_BYTES_CONF, "12345")
    configure_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "12345"

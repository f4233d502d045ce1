"""Queries that run each corpus operator on a data directory's tables with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.llm.byte_pairs import BytePairTokenizer
from buycast.llm.decontamination import find_contamination
from buycast.llm.frames import MaterializedTable, is_held_out
from buycast.llm.language import LanguageModel
from buycast.llm.licenses import scan_licenses
from buycast.llm.near_duplicates import near_duplicate_groups
from buycast.llm.piece_model import PieceModel
from buycast.llm.pieces import encode_texts
from buycast.llm.quality_model import QualityModel
from buycast.llm.quality_rules import LabelModel
from buycast.llm.repeated_passages import remove_repeated_passages
from buycast.llm.signals import text_signals
from buycast.llm.token_shards import write_token_shards
from buycast.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from buycast.sources.workspace import Workspace

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def load_byte_pair_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return BytePairTokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_PAIR_FILE)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels for `docs`, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(docs, labels.where(~is_held_out()))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using `URL_RULES` or character models trained on them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    scored = fit_quality_model(docs, data_dir).classify(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected by a weighted vote of the quality rules."""
    signals = MaterializedTable.of(
        text_signals(_read_texts(spark, data_dir)).drop("text")
    ).rows
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = LabelModel.fit(signals).judge(signals)
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences named or quoted in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text", "matches")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from the documents, keeping the first occurrence."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order and return one row per sequence."""
    path = Workspace(spark, output_dir).path("token_shards")
    return write_token_shards(
        _read_texts(spark, data_dir), load_byte_pair_tokenizer(tokenizer_dir), path
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(tokenizer_dir)
    return encode_texts(_read_texts(spark, data_dir), model, verify=True).drop("text")

"""Corpus pipeline that filters, deduplicates, decontaminates and tokenises raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.llm.batches import configure_small_batches
from buycast.llm.decontamination import find_contamination
from buycast.llm.frames import nest_columns, unnest_columns
from buycast.llm.near_duplicates import drop_near_duplicates
from buycast.llm.pieces import encode_texts
from buycast.llm.queries import fit_quality_model, load_piece_model, read_table
from buycast.llm.repeated_passages import remove_repeated_passages
from buycast.sources.workspace import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    configure_small_batches(spark)
    scored = fit_quality_model(docs, sf_dir).classify(
        nest_columns(docs, text=F.col("text"))
    )
    return scored.where("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster, plus all documents with no words."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars` and drop documents that become empty."""
    configure_small_batches(spark)
    df = remove_repeated_passages(
        nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed_words") == 0
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unnest_columns(df.where(is_unchanged | (F.col("text") != "")), updated_cols)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    configure_small_batches(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(nest_columns(docs, text=F.col("text")), benchmark)
    return flagged.where("NOT contaminated").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and verify the decoding round trip."""
    configure_small_batches(spark)
    return encode_texts(docs, load_piece_model(), verify=True).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs

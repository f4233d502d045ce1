"""Near-duplicate detection using LSH on HyperMinHash sketches, verified on full shingle sets."""

from __future__ import annotations

from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm import hyperminhash
from buycast.llm.arrays import string_buffers, to_binary_array
from buycast.llm.banding import Banding, colliding
from buycast.llm.batches import make_arrow_udf, map_texts, small_batches
from buycast.llm.frames import (
    ScratchSpace,
    MaterializedTable,
    deduplicate_by_id,
    nest_columns,
)
from buycast.llm.hyperminhash import REGISTERS, SKETCH_BYTES
from buycast.llm.linking import similar_components, with_component, with_payloads
from buycast.llm.words import LOWERCASE_TABLE, ShingleSets, Words

# Maximum probability that banding misses a pair whose similarity is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate lies this many standard errors below the threshold.
SCREEN_MARGIN = 5.5


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `min_percent` or more.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is one shingle. Identical sets are deduplicated first. The rest become
    candidate pairs if they share a band of registers, are prefiltered by estimated similarity, and
    are verified on their full sets of 64-bit shingle hashes.

    Returns one row per document: its id, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (whether the two ids are equal). Null texts and texts without
    words match nothing. Rows are deduplicated by id, keeping the greatest text. Rows with a null id
    are dropped, as are all other columns.
    """
    docs = deduplicate_by_id(
        docs.select(id_column, text_column), id_column, text_column
    )
    groups = _find_duplicate_groups(docs, min_percent, shingle_words).rows
    return groups.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.expr("id = component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each group from `near_duplicate_groups`, with all its columns.

    Rows are also deduplicated by id. Rows with a null id are not compared and are all kept.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    groups = _find_duplicate_groups(
        docs.select(id_column, text_column), min_percent, shingle_words
    ).rows
    duplicate_ids = MaterializedTable.of(groups.where("id != component").select("id"))
    return duplicate_ids.onto(
        nest_columns(docs, id=F.col(id_column)), "id", how="anti"
    ).select("row.*")


def _find_duplicate_groups(
    docs: DataFrame, min_percent: int, width: int
) -> MaterializedTable:
    texts = (
        docs.toDF("id", "text")
        .selectExpr("bigint(id) AS id", "text")
        .where("id IS NOT NULL")
    )
    banding = Banding.tuned(REGISTERS, min_percent / 100, MAX_FALSE_NEGATIVE_RATE)
    with small_batches(docs.sparkSession), ScratchSpace(docs.sparkSession) as scratch:
        schema = "id long, size long, digest long, check long, sketch binary"
        sketches = scratch.table(
            map_texts(texts, partial(_compute_sketches, width), schema)
        ).rows
        nodes = sketches.where("size > 0").groupBy("digest", "check", "size", "sketch")
        nodes = scratch.table(nodes.agg(F.min("id").alias("node")))

        assign_buckets = partial(_bands, banding)
        members = nodes.rows.select("node", "sketch")
        members = scratch.table(
            colliding(members, assign_buckets, "bucket long, node long", "sketch")
        ).rows
        candidates = MaterializedTable.of(members.selectExpr("node AS id").distinct())
        schema = "node long, size long, sketch binary, shingles array<long>"
        sets = map_texts(
            candidates.onto(texts, "id", how="semi"),
            partial(_compute_shingle_sets, width),
            schema,
        )
        sets = scratch.table(sets)

        def prefilter_pairs(pairs: DataFrame) -> DataFrame:
            pairs = with_payloads(pairs, sets.rows, "one", "other")
            return _filter_candidate_pairs(pairs, min_percent / 100)

        components = similar_components(members, sets, min_percent, prefilter_pairs)
        rows = sketches.drop("sketch")
        rows = nodes.narrowed("digest", "check", "node").onto(
            rows, "digest", "check", how="left"
        )
        rows = with_component(
            rows.withColumn("node", F.coalesce("node", "id")), components
        )
        return MaterializedTable.of(rows.select("id", "size", "component"))


def _shingle_and_sketch(texts: pa.Array, width: int) -> tuple[ShingleSets, pa.Array]:
    words = Words(texts, LOWERCASE_TABLE)
    sets = ShingleSets(words, words.bounds[:-1], words.counts, width)
    data = hyperminhash.sketch(sets).view(np.uint8).ravel()
    return sets, to_binary_array(data, np.arange(len(texts) + 1) * SKETCH_BYTES).cast(
        pa.binary()
    )


def _compute_sketches(width: int, batch: pa.RecordBatch) -> dict[str, Any]:
    sets, sketch = _shingle_and_sketch(batch["text"], width)
    digests = {"digest": sets.digests(0), "check": sets.digests(1)}
    return {"id": batch["id"], "size": sets.sizes, **digests, "sketch": sketch}


def _compute_shingle_sets(width: int, batch: pa.RecordBatch) -> dict[str, Any]:
    sets, sketch = _shingle_and_sketch(batch["text"], width)
    return {
        "node": batch["id"],
        "size": sets.sizes,
        "sketch": sketch,
        "shingles": sets.lists(),
    }


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return string_buffers(sketches)[0].view("<u2").reshape(-1, REGISTERS)


def _bands(banding: Banding, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    buckets = banding.buckets(hyperminhash.densify(_decode_registers(batch["sketch"])))
    return {
        "bucket": buckets,
        "node": np.repeat(batch["node"].to_numpy(), banding.bands),
    }


def _filter_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    def is_candidate(left: pa.Array, right: pa.Array, *sizes: pa.Array) -> pa.Array:
        estimate, n_filled = hyperminhash.estimate_jaccard(
            _decode_registers(left),
            _decode_registers(right),
            *(size.to_numpy() for size in sizes),
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_filled)
        return pa.array(
            estimate + 1 / n_filled >= threshold - SCREEN_MARGIN * std_error
        )

    columns = "one_sketch", "other_sketch", "one_size", "other_size"
    return pairs.where(make_arrow_udf(is_candidate, "boolean")(*columns)).select(
        "one", "other"
    )

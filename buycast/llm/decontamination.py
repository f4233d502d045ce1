"""Detect benchmark contamination in training documents using winnowing fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.llm.arrays import (
    to_list_array,
    covered,
    find_in_sorted,
    concat_ranges,
    run_starts,
)
from buycast.llm.batches import make_arrow_udf, iter_slices, to_struct_array
from buycast.llm.frames import (
    ScratchSpace,
    MaterializedTable,
    nest_columns,
    unnest_columns,
)
from buycast.llm.words import ALPHANUMERIC_TABLE, Words

_SPANS_SQL = """zip_with(
    array_sort(array_except(hits, transform(hits, word -> word + 1))),
    array_sort(array_except(transform(hits, word -> word + 1), hits)),
    (first, end) -> named_struct('first_word', first, 'n_words', end - first))"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    block_bytes: int = 16 * 2**20,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Flag document words in any sequence of `window` words shared with a benchmark item.

    Both sides are fingerprinted with the minimum n-gram hash (n = `gram`) per window. All windows
    around a matching fingerprint are then verified, so no shared sequence of `window` words is
    missed. A shorter item is treated as a single window. Words are runs of ASCII alphanumeric or
    non-ASCII characters, with A-Z lowercased, and are compared by 64-bit hash.

    The benchmark is sized and shipped to tasks in blocks of about `block_bytes` of text, with one
    document scan per block. Each block's hits are materialized before the next block is collected,
    so no query plan holds more than one block. With a single block, no document data is shuffled
    or materialized.

    Returns `docs` with these columns added or overwritten: `n_words`, `n_hit` (matched words),
    `hit_spans` (zero-based `first_word`, `n_words`), `item_ids` (sorted distinct strings) and
    `contaminated`. Null and empty texts have no words on either side. An item with a null ID can
    match but is omitted from `item_ids`. Items are deduplicated; duplicate documents are preserved.
    """
    items = benchmark.select(F.col(item_id_column).cast("string"), item_text_column)
    items = items.toDF("item_id", "text").where("text IS NOT NULL").distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)) + 16)"
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def scan_block(block_id: int) -> Column:
        block_items = items.where(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        index = BenchmarkIndex(block_items, window, gram)
        schema = "n_words long, hits array<int>, items array<string>"
        return make_arrow_udf(index.scan, schema)(text_column)

    join_key = F.md5(text_column)
    scans = (
        docs.select(join_key.alias("key"), scan_block(i).alias("found"))
        for i in range(1, num_blocks)
    )
    extra_hits = _materialize_hits(docs.sparkSession, scans) if num_blocks > 1 else None
    df = nest_columns(docs, key=join_key, found=scan_block(0)).select(
        "row", "key", "found.*"
    )
    if extra_hits:
        df = extra_hits.onto(df, "key", how="left")
        df = df.selectExpr(
            "row",
            "n_words",
            "array_union(hits, coalesce(more_hits, array())) AS hits",
            "concat(items, from_json(coalesce(more_items, '[]'), 'array<string>')) AS items",
        )
    output_columns = {
        "n_words": F.col("n_words"),
        "n_hit": F.size("hits").cast("long"),
        "hit_spans": F.expr(_SPANS_SQL),
        "item_ids": F.array_sort(F.array_distinct(F.array_compact("items"))),
        "contaminated": F.size("hits") > 0,
    }
    return unnest_columns(df, output_columns)


def _materialize_hits(
    spark: SparkSession, scans: Iterator[DataFrame]
) -> MaterializedTable:
    """Aggregate hits and item IDs by `key`, materializing each scan before building the next."""
    with ScratchSpace(spark) as scratch:
        flattened_dfs = (
            scan.select("key", F.inline(F.array("found"))) for scan in scans
        )
        materialized_dfs = [
            scratch.table(df.where("size(hits) > 0")).rows for df in flattened_dfs
        ]
        grouped = reduce(DataFrame.union, materialized_dfs).distinct().groupBy("key")
        hits_df = grouped.agg(
            F.flatten(F.collect_list("hits")).alias("more_hits"),
            F.to_json(F.flatten(F.collect_list("items"))).alias("more_items"),
        )
        return MaterializedTable.of(hits_df)


@dataclass(frozen=True)
class _WindowIndex:
    """Sorted fingerprints and a hash-to-item inverted index for benchmark windows of one width."""

    fingerprints: np.ndarray
    hashes: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, hashes: np.ndarray, items: np.ndarray
    ) -> _WindowIndex:
        order = np.lexsort((items, hashes))
        order = order[run_starts(hashes[order], items[order])]
        starts = run_starts(hashes[order])
        offsets = np.append(starts, len(order))
        return cls(
            np.unique(fingerprints), hashes[order][starts], offsets, items[order]
        )


class BenchmarkIndex:
    """Fingerprint and window index over a block of items with `item_id` and `text` columns."""

    def __init__(self, items: pa.Table, window: int, gram: int) -> None:
        self._gram = gram
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        chunks_by_width = {}
        for batch_slice in iter_slices(texts):
            words = Words(texts[batch_slice], ALPHANUMERIC_TABLE)
            widths = np.minimum(words.counts, window)
            for width in np.unique(widths[widths > 0]).tolist():
                fingerprints = words.winnow(width, min(gram, width))
                has_width = widths[words.text_of[fingerprints.first]] == width
                starts = concat_ranges(
                    fingerprints.first[has_width], fingerprints.count[has_width]
                )
                item_idx = words.text_of[starts] + batch_slice.start
                chunk = (
                    fingerprints.value[has_width],
                    words.span_hashes(starts, width),
                    item_idx,
                )
                chunks_by_width.setdefault(width, []).append(chunk)
        self._windows = {
            width: _WindowIndex.of(*map(np.concatenate, zip(*chunks)))
            for width, chunks in chunks_by_width.items()
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for width, index in self._windows.items():
            fingerprints = words.winnow(width, min(self._gram, width))
            candidates, _ = find_in_sorted(index.fingerprints, fingerprints.value)
            starts = concat_ranges(
                fingerprints.first[candidates], fingerprints.count[candidates]
            )
            verified, window_idx = find_in_sorted(
                index.hashes, words.span_hashes(starts, width)
            )
            starts = starts[verified]
            is_hit |= covered(starts, starts + width, len(words))
            text_idx, window_idx = np.divmod(
                np.unique(words.text_of[starts] << 32 | window_idx), 2**32
            )
            item_counts = (
                index.item_bounds[window_idx + 1] - index.item_bounds[window_idx]
            )
            items = index.items[
                concat_ranges(index.item_bounds[window_idx], item_counts)
            ]
            text_item_pairs.append(np.repeat(text_idx, item_counts) << 32 | items)
        hit_idx = np.flatnonzero(is_hit)
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 2**32
        )
        return to_struct_array(
            {
                "n_words": words.counts,
                "hits": to_list_array(
                    words.position(hit_idx), words.text_of[hit_idx], len(texts)
                ),
                "items": to_list_array(
                    self._item_ids.take(item_idx), text_idx, len(texts)
                ),
            }
        )

"""Paragraph-level near-deduplication and exact passage deduplication."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    covered,
    mix64,
    concat_ranges,
    run_starts,
)
from buycast.llm.banding import Banding, colliding
from buycast.llm.batches import (
    make_arrow_udf,
    map_texts,
    small_batches,
    to_struct_array,
)
from buycast.llm.frames import (
    ScratchSpace,
    MaterializedTable,
    deduplicate_by_id,
    nest_columns,
    unnest_columns,
)
from buycast.llm.linking import similar_components, with_component
from buycast.llm.words import LOWERCASE_TABLE, ShingleSets, Words
from buycast.operators.joins import find_hot_keys, salted_join
from buycast.session import run_concurrently
from buycast.sources.workspace import checkpoint_rows

WINDOW_SALTS = 1024

# A span covers `length` words of document `id`, starting at word index `first`.
_SPAN_SCHEMA = "id long, first int, length int"
# Entries dominate shuffle volume. They compress best with the hash columns next to the id.
_ENTRY_SCHEMA = f"digest long, bucket long, {_SPAN_SCHEMA}"
_CUT_RESULT_SCHEMA = "text string, spans array<struct<first_word: int, n_words: int>>"


@dataclass(frozen=True)
class RepeatRule:
    """Thresholds and MinHash settings for duplicate detection.

    Attributes:
        min_words: Minimum length of an exact duplicate passage, ignoring paragraph boundaries.
        min_percent: Minimum Jaccard similarity, in percent, for linking two paragraphs.
        shingle_words: Words per shingle, which is also the minimum length of a removed span.
        hashes: Number of MinHash values per paragraph.
        max_miss: Maximum LSH false negative rate for a pair exactly at the threshold.
    """

    min_words: int = 50
    min_percent: int = 75
    shingle_words: int = 5
    hashes: int = 100
    max_miss: float = 1e-4

    @property
    def banding(self) -> Banding:
        """The LSH banding that meets the target recall with the fewest false positives."""
        return Banding.tuned(self.hashes, self.min_percent / 100, self.max_miss)


def remove_repeated_passages(
    docs: DataFrame,
    rule: RepeatRule = RepeatRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence by id, then position.

    A paragraph is a line of any length. Paragraphs whose MinHash bands collide are linked if their
    exact Jaccard similarity meets the threshold, and only the first paragraph of each connected
    component is kept. Short lines such as "Yes." recur by chance, so a duplicate is kept if it is
    still shorter than one shingle after merging with adjacent duplicates.

    Paragraph similarity misses passages that sit inside otherwise different paragraphs or span
    several short ones. Any run of `min_words` words that appears verbatim in a document with a
    smaller id is therefore removed too. Words are split on ASCII whitespace, with A-Z lowercased.

    Returns `docs` with the deduplicated text, `n_removed_words` and `removed_spans` (zero-based
    `first_word`, `n_words`), overwriting columns of the same name. All other text, null and empty
    texts, and rows with a null id are unchanged. For duplicate ids, the row with the
    lexicographically greatest text is kept.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    df = nest_columns(docs, id=F.col(id_column).cast("long"), text=F.col(text_column))
    texts = df.select("id", "text").where("id IS NOT NULL")
    finder = _RepeatFinder(rule)
    with small_batches(docs.sparkSession), ScratchSpace(docs.sparkSession) as scratch:
        entries = colliding(texts, finder.entries, _ENTRY_SCHEMA)
        entries = scratch.table(entries).rows
        paragraphs, passages = run_concurrently(
            docs.sparkSession,
            lambda: _find_similar_paragraphs(
                scratch, texts, entries.where("digest IS NULL"), finder
            ),
            lambda: _find_duplicate_passages(
                scratch, texts, entries.where("digest IS NOT NULL"), finder
            ),
        )
        duplicates = _merge_spans(paragraphs.union(passages)).where(
            F.col("length") >= rule.shingle_words
        )
        removals = MaterializedTable.of(_collect_spans_by_document(duplicates))
    df = removals.onto(df, "id", how="left")
    affected_text = F.when(F.col("spans").isNotNull(), F.col("text"))
    # Marked nondeterministic so a downstream filter does not rerun the UDF in a second Python worker.
    remove_spans_udf = make_arrow_udf(
        _remove_spans, _CUT_RESULT_SCHEMA
    ).asNondeterministic()
    df = df.withColumn("cut", remove_spans_udf(affected_text, "spans"))
    output_columns = {
        text_column: F.coalesce("cut.text", "text"),
        "n_removed_words": F.expr(
            "aggregate(cut.spans, 0L, (sum, span) -> sum + span.n_words)"
        ),
        "removed_spans": F.col("cut.spans"),
    }
    return unnest_columns(df, output_columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    over_clause = (
        "OVER (PARTITION BY id ORDER BY first RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    )
    continues_expr = (
        f"first <= max(first + length) {over_clause.format('1 PRECEDING')} AS continues"
    )
    start_expr = (
        f"max(if(continues, NULL, first)) {over_clause.format('CURRENT ROW')} AS start"
    )
    runs = (
        spans.selectExpr("*", continues_expr)
        .selectExpr("*", start_expr)
        .groupBy("id", "start")
    )
    return runs.agg(F.expr("max(first + length) - start")).toDF("id", "first", "length")


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a list, bounded in size by document length."""
    span = F.struct(*(name for name in spans.columns if name != "id"))
    return spans.distinct().groupBy("id").agg(F.collect_list(span).alias("spans"))


def _find_similar_paragraphs(
    scratch: ScratchSpace, texts: DataFrame, bands: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component.

    Paragraphs with identical shingle sets share one graph node.
    """
    candidates = MaterializedTable.of(
        _collect_spans_by_document(bands.select("id", "first"))
    )
    schema = f"{_SPAN_SCHEMA}, node long, size long, shingles array<long>"
    paragraphs = scratch.table(
        map_texts(candidates.onto(texts, "id"), finder.sets, schema)
    )
    spans = paragraphs.narrowed("id", "first", "length", "node")

    originals = spans.rows.groupBy("node").agg(
        F.expr("min(struct(id, first)) AS original")
    )
    originals = MaterializedTable.of(originals.select("original.*", "node"))
    shingle_sets = originals.narrowed("id", "first").onto(
        paragraphs.rows, "id", "first", how="semi"
    )
    shingle_sets = scratch.table(shingle_sets.select("node", "size", "shingles"))
    bucket_members = originals.onto(bands, "id", "first").select("bucket", "node")
    components = similar_components(
        bucket_members, shingle_sets, finder.rule.min_percent
    )

    canonical = with_component(originals.rows, components).groupBy("component")
    canonical = canonical.agg(F.expr("min(struct(id, first)) AS keeper"))
    df = MaterializedTable.of(canonical).onto(
        with_component(spans.rows, components), "component"
    )
    return df.where("struct(id, first) != keeper").select("id", "first", "length")


def _find_duplicate_passages(
    scratch: ScratchSpace, texts: DataFrame, segments: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Return the spans of all word windows that also occur in a document with a smaller id.

    A segment is a run of windows with the same winnowing fingerprint, stored in `bucket`. Exact
    duplicate segments are resolved directly. Individual windows are compared only when different
    segments share a fingerprint, such as at the ends of a passage.
    """
    owners, segments = _with_owner(segments)
    mixed_buckets = owners.groupBy("bucket").agg(
        F.expr("min(owner) < max(owner) AS varied")
    )
    mixed_buckets = MaterializedTable.of(mixed_buckets.where("varied").select("bucket"))
    unresolved = mixed_buckets.onto(segments.where("id = owner"), "bucket", how="semi")
    unresolved = MaterializedTable.of(
        _collect_spans_by_document(unresolved.select("id", "first", "length", "bucket"))
    )

    windows = scratch.table(
        colliding(unresolved.onto(texts, "id"), finder.windows, _ENTRY_SCHEMA)
    ).rows
    spans = segments.unionByName(_with_earlier_id(windows))
    return spans.where("id > owner").select("id", "first", "length")


def _with_owner(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `owner` (minimum document id) of each distinct span, and `spans` joined to it.

    There are about as many owners as spans, so the join always shuffles. Hot keys are salted
    based on exact counts.
    """
    join_keys = "bucket", "digest"
    owners = spans.groupBy(*join_keys).agg(
        F.min("id").alias("owner"), F.count("*").alias("uses")
    )
    owners = checkpoint_rows(owners)
    hot_keys = find_hot_keys(owners, join_keys, "uses")
    return owners, salted_join(spans, owners.drop("uses"), join_keys, "inner", hot_keys)


def _with_earlier_id(windows: DataFrame) -> DataFrame:
    """Add `owner`: any smaller id that contains the same word window, or else the row's own id.

    Identical windows are first grouped by salt to limit skew. Only each group's minimum id is then
    compared across groups, so the second stage gathers at most one id per salt for a hot key.
    """
    salted_min = (
        f"min(id) OVER (PARTITION BY bucket, digest, pmod(hash(id), {WINDOW_SALTS}))"
    )
    global_min = (
        "min(owner) OVER (PARTITION BY bucket, digest, if(id > owner, id, NULL))"
    )
    return windows.withColumn("owner", F.expr(salted_min)).withColumn(
        "owner", F.expr(global_min)
    )


class _RepeatFinder:
    """Computes LSH bands, shingle sets and window hashes from Arrow batches on the executors."""

    def __init__(self, rule: RepeatRule) -> None:
        self.rule, self._banding = rule, rule.banding
        self._multipliers = (
            mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)).astype("u4") | 1
        )

    def entries(self, batch: pa.RecordBatch) -> dict[str, Any]:
        """Return one entry per paragraph band and one per segment.

        Only segments have `digest` and `length`. Both are null for bands, since a paragraph has
        many bands and its first word index is enough to locate it.
        """
        words = Words(batch["text"], LOWERCASE_TABLE)
        window_size = self.rule.min_words
        first, bands = self._bands(words)
        fingerprints = words.winnow(window_size, (window_size + 1) // 2)
        first = np.append(first, fingerprints.first)
        length = fingerprints.count + window_size - 1

        def prepend_band_nulls(values: np.ndarray) -> pa.Array:
            values = pa.array(values)
            return pa.concat_arrays([pa.nulls(len(bands), values.type), values])

        return {
            "digest": prepend_band_nulls(
                words.span_hashes(fingerprints.first, length).view(np.int64)
            ),
            "bucket": np.append(bands, fingerprints.value.view(np.int64)),
            **_span_start_columns(batch, words, first),
            "length": prepend_band_nulls(length.astype(np.int32)),
        }

    def sets(self, batch: pa.RecordBatch) -> dict[str, Any]:
        """Return the shingle sets of the paragraphs starting at the word indices in `spans`."""
        words = Words(batch["text"], LOWERCASE_TABLE)
        first, (starts, lengths) = _flatten_span_starts(
            words, batch["spans"]
        ), _paragraphs(words)
        length = lengths[np.searchsorted(starts, first)]
        sets = ShingleSets(words, first, length, self.rule.shingle_words)
        set_columns = {
            "node": sets.digests(),
            "size": sets.sizes,
            "shingles": sets.lists(),
        }
        return _span_columns(batch, words, first, length) | set_columns

    def windows(self, batch: pa.RecordBatch) -> dict[str, Any]:
        """Expand the segments in `spans` into word windows, keyed by hash and fingerprint.

        Identical windows in a document are kept or removed together. Overlapping or adjacent ones
        are merged into one span, so a continuously repeated phrase yields one row per word of the
        phrase and does not create a hot key.
        """
        words = Words(batch["text"], LOWERCASE_TABLE)
        window_size = self.rule.min_words
        first, length = _flatten_spans(words, batch["spans"])
        fingerprints = batch["spans"].flatten().field("bucket").to_numpy()
        counts = length - window_size + 1
        first = concat_ranges(first, counts)
        hashes = words.span_hashes(first, window_size).view(np.int64)
        order = np.lexsort((first, hashes))
        first, hashes = first[order], hashes[order]
        gaps = np.cumsum(np.diff(first, prepend=0) > window_size)
        runs = run_starts(hashes, words.text_of[first], gaps)
        length = np.maximum.reduceat(first, runs) + window_size - first[runs]
        return {
            "digest": np.repeat(fingerprints, counts)[order[runs]],
            "bucket": hashes[runs],
            **_span_columns(batch, words, first[runs], length),
        }

    def _bands(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and LSH bucket for each band of each non-empty paragraph.

        If one extra shingle would drop a set below the similarity threshold, it can only match
        identical sets. Those share every bucket, so only the first band is emitted.
        """
        first, length = _paragraphs(words)
        buckets = self._banding.buckets(self._signatures(words, first, length))
        n_shingles = np.maximum(length - self.rule.shingle_words + 1, 1)
        needs_all_bands = 100 * n_shingles >= self.rule.min_percent * (n_shingles + 1)
        band_counts = np.where(needs_all_bands, self._banding.bands, 1)
        band_indices = concat_ranges(
            np.arange(len(first)) * self._banding.bands, band_counts
        )
        return np.repeat(first, band_counts), buckets[band_indices]

    def _signatures(
        self, words: Words, first: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        hashes, counts = words.shingles(first, length, self.rule.shingle_words)
        hashes, starts = hashes.astype(np.uint32) | 1, lengths_to_offsets(counts)[:-1]
        minhashes = [
            np.minimum.reduceat(hashes * factor, starts) for factor in self._multipliers
        ]
        return np.column_stack(minhashes)


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each non-blank line."""
    first, length = words.lines()
    return first[length > 0], length[length > 0]


def _span_start_columns(
    batch: pa.RecordBatch, words: Words, first: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "id": batch["id"].to_numpy()[words.text_of[first]],
        "first": words.position(first),
    }


def _span_columns(
    batch: pa.RecordBatch, words: Words, first: np.ndarray, length: np.ndarray
) -> dict[str, np.ndarray]:
    return _span_start_columns(batch, words, first) | {
        "length": length.astype(np.int32)
    }


def _flatten_span_starts(words: Words, spans: pa.Array) -> np.ndarray:
    """Flatten per-document span lists into batch-level start word indices."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    return (
        np.repeat(words.bounds[:-1], counts) + spans.flatten().field("first").to_numpy()
    )


def _flatten_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document span lists into batch-level start word indices and lengths."""
    length = spans.flatten().field("length").to_numpy().astype(np.int64)
    return _flatten_span_starts(words, spans), length


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's spans and remove them. Texts without spans are returned as null."""
    words = Words(texts, LOWERCASE_TABLE)
    first, length = _flatten_spans(words, spans)
    removed = np.flatnonzero(covered(first, first + length, len(words)))
    runs = run_starts(removed - np.arange(len(removed)), words.text_of[removed])
    first = removed[runs]
    length = np.diff(runs, append=len(removed))
    text_idx = words.text_of[first]
    end = first + length

    # Also remove the whitespace on one side of each span, keeping a line break over a space.
    starts_text = first == words.bounds[text_idx]
    ends_text = end == words.bounds[text_idx + 1]
    prev_end = np.where(starts_text, words.byte_bounds[text_idx], words.ends[first - 1])
    next_start = np.where(
        ends_text, words.byte_bounds[text_idx + 1] - 1, np.append(words.starts, 0)[end]
    )
    ends_line = np.isin(end, words.lines()[0])
    trim_before = starts_text | ends_text | ends_line
    trim_after = starts_text | ends_text | ~ends_line
    cut_starts = np.where(trim_before, prev_end, words.starts[first]).tolist()
    cut_ends = np.where(trim_after, next_start, words.ends[end - 1]).tolist()

    data = words.data.tobytes()
    bounds = words.byte_bounds.tolist()
    cut_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    results = [None] * len(texts)
    for row in np.unique(text_idx).tolist():
        row_cuts = slice(cut_offsets[row], cut_offsets[row + 1])
        retained_ranges = zip(
            [bounds[row], *cut_ends[row_cuts]],
            [*cut_starts[row_cuts], bounds[row + 1] - 1],
        )
        results[row] = b"".join(data[start:stop] for start, stop in retained_ranges)
    merged = to_struct_array(
        {"first_word": words.position(first), "n_words": length.astype(np.int32)}
    )
    results = pa.array(results, pa.binary()).view(pa.string())
    return to_struct_array(
        {"text": results, "spans": to_list_array(merged, text_idx, len(texts))}
    )

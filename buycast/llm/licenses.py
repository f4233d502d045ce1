"""License detection using an exact set-containment join of text blocks and notice templates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_in_sorted,
    parent_indices,
    concat_ranges,
)
from buycast.llm.batches import make_arrow_udf, map_texts, to_struct_array
from buycast.llm.frames import nest_columns, unnest_columns
from buycast.llm.license_texts import LICENSE_NAME_PHRASES, NOTICES
from buycast.llm.words import ALPHANUMERIC_TABLE, Words

LabelledTexts = Sequence[tuple[str, str]]

LINE_NOTICE_WORDS = 12

_SCAN_RESULT_SCHEMA = """n_words long, named array<struct<label: string, first_word: int>>,
    matches array<struct<label: string, first_word: int, n_words: int, containment: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = NOTICES,
    phrases: LabelledTexts = LICENSE_NAME_PHRASES,
    min_percent: int = 90,
    text_column: str = "text",
) -> DataFrame:
    """Find all text blocks containing at least `min_percent` of a template's distinct words.

    Templates and phrases are (label, text) pairs. Words are runs of ASCII alphanumeric or
    non-ASCII characters, with A-Z lowercased. Each template is compared with blocks at least twice
    its length with 50% overlap, so a notice always fits entirely within one block. For templates
    of up to `LINE_NOTICE_WORDS` words, blocks end at lines with no words. Blocks span all other
    line breaks, so hard-wrapped notices are still detected.

    The first pass counts template words across the corpus to rank them by ascending frequency.
    The second runs the join with prefix, length and positional filters, which produce no false
    negatives. Only the word counts are shuffled.

    Returns `docs` with these columns added or overwritten:

    - `n_words`;
    - `n_base`, `first_word`, `last_word`, `base_labels`: the number of exact phrase matches, the
      first and last match positions (zero-based, null if none) and the matched labels;
    - `matches`: the matching blocks. A match is suppressed if a template with a strict superset of
      its words scores at least as high in the same block (e.g. CC BY-NC suppresses CC BY);
    - `labels` from both phrase and template matches, and `score`, the highest containment or 0.

    Labels are deduplicated, sorted and comma-separated. Null text is treated as empty. Duplicate
    rows are preserved.
    """
    index = TemplateIndex(
        templates, _word_counts(docs, text_column, templates), min_percent
    )
    phrase_labels, phrase_words = _parse(phrases)

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TABLE)
        phrase_matches = _find_phrases(words, phrase_labels, phrase_words)
        return to_struct_array(
            {
                "n_words": words.counts,
                "named": phrase_matches,
                "matches": index.join(words),
            }
        )

    df = nest_columns(
        docs, found=make_arrow_udf(scan_batch, _SCAN_RESULT_SCHEMA)(text_column)
    ).select("row", "found.*")
    labels_sql = "array_join(array_sort(array_distinct({})), ',')"
    output_exprs = {
        "n_words": "n_words",
        "n_base": "bigint(size(named))",
        "first_word": "bigint(array_min(named.first_word))",
        "last_word": "bigint(array_max(named.first_word))",
        "base_labels": labels_sql.format("named.label"),
        "labels": labels_sql.format("concat(named.label, matches.label)"),
        "score": "coalesce(array_max(matches.containment), 0D)",
        "matches": "matches",
    }
    return unnest_columns(df, {name: F.expr(sql) for name, sql in output_exprs.items()})


def _parse(labelled_texts: LabelledTexts) -> tuple[pa.Array, Words]:
    words = Words(
        pa.array([text for _, text in labelled_texts], pa.string()), ALPHANUMERIC_TABLE
    )
    if not labelled_texts or not words.counts.all():
        raise ValueError(
            "a scan needs templates and phrases, each of at least one word"
        )
    return pa.array([label for label, _ in labelled_texts], pa.string()), words


def _word_counts(
    docs: DataFrame, text_column: str, templates: LabelledTexts
) -> dict[int, int]:
    """Return each template word's corpus frequency, keyed by its hash-sorted vocabulary index."""
    vocabulary = np.unique(_parse(templates)[1].hashes)

    def count_tokens(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        _, tokens = find_in_sorted(
            vocabulary, Words(batch["text"], ALPHANUMERIC_TABLE).hashes
        )
        frequencies = np.bincount(tokens)
        return {
            "token": np.flatnonzero(frequencies),
            "uses": frequencies[frequencies > 0],
        }

    counts_df = map_texts(
        docs.select(text_column).toDF("text"), count_tokens, "token long, uses long"
    )
    return dict(counts_df.groupBy("token").sum("uses").collect())


def _find_phrases(words: Words, labels: pa.Array, phrases: Words) -> pa.Array:
    starts_by_phrase = []
    for offset, length in zip(phrases.bounds, phrases.counts):
        starts = np.flatnonzero(words.hashes == phrases.hashes[offset])
        starts = starts[starts + length <= words.bounds[words.text_of[starts] + 1]]
        phrase_hash = phrases.span_hashes(np.array([offset]), length)
        starts_by_phrase.append(
            starts[words.span_hashes(starts, length) == phrase_hash]
        )
    starts = np.concatenate(starts_by_phrase)
    phrase_idx = parent_indices([len(hits) for hits in starts_by_phrase])
    order = np.argsort(starts, kind="stable")
    matches = {
        "label": labels.take(phrase_idx[order]),
        "first_word": words.position(starts[order]),
    }
    return to_list_array(
        to_struct_array(matches), words.text_of[starts[order]], len(words.counts)
    )


def block_stride(template_length: int) -> int:
    """Return the stride (half the block length) for a template of `template_length` words."""
    return (
        LINE_NOTICE_WORDS << ((template_length - 1) // LINE_NOTICE_WORDS).bit_length()
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """An inverted index from prefix (rarest) tokens to templates, for one block size."""

    bounds: np.ndarray
    templates: np.ndarray


class TemplateIndex:
    """An index of templates as token sets; a token is a word's rank by ascending frequency."""

    def __init__(
        self, templates: LabelledTexts, word_counts: dict[int, int], min_percent: int
    ) -> None:
        if not 0 < min_percent <= 100:
            raise ValueError(
                f"min_percent must lie between 1 and 100, not {min_percent}"
            )
        self._labels, words = _parse(templates)
        self._vocabulary, vocab_idx = np.unique(words.hashes, return_inverse=True)
        frequencies = [word_counts.get(i, 0) for i in range(len(self._vocabulary))]
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        self._holds = np.zeros((len(templates), len(frequencies)), bool)
        self._holds[words.text_of, self._ranks[vocab_idx]] = True
        self._sizes = self._holds.sum(axis=1)
        self._needed = -(-self._sizes * min_percent // 100)
        overlap = self._holds.astype(np.float32) @ self._holds.T
        self._yields = (overlap == self._sizes[:, None]) & (
            self._sizes[:, None] < self._sizes
        )
        # Prefix filter: a block with none of these tokens cannot reach the overlap threshold.
        in_prefix = (
            self._holds & (self._holds.cumsum(1).T <= self._sizes - self._needed + 1).T
        )
        strides = np.array([block_stride(count) for count in words.counts.tolist()])
        self._prefixes = {}
        for stride in np.unique(strides).tolist():
            prefix_mask = in_prefix.T & (strides == stride)
            self._prefixes[stride] = _PrefixIndex(
                lengths_to_offsets(prefix_mask.sum(1)), prefix_mask.nonzero()[1]
            )

    def join(self, words: Words) -> pa.Array:
        """Return the template matches for each text, ordered by block position."""
        word_idx, vocab_idx = find_in_sorted(self._vocabulary, words.hashes)
        tokens = np.full(len(words), -1)
        tokens[word_idx] = self._ranks[vocab_idx]
        stride_matches = []
        for stride, prefixes in self._prefixes.items():
            prefix_hits = word_idx[np.diff(prefixes.bounds)[tokens[word_idx]] > 0]
            starts, lengths = _candidate_blocks(words, prefix_hits, stride)
            block_idx, template_idx, scores = self._matches(
                tokens[concat_ranges(starts, lengths)], lengths, prefixes
            )
            stride_matches.append(
                (starts[block_idx], lengths[block_idx], template_idx, scores)
            )
        columns = [np.concatenate(column) for column in zip(*stride_matches)]
        order = np.argsort(columns[0], kind="stable")
        starts, lengths, template_idx, scores = (column[order] for column in columns)
        matches = {
            "label": self._labels.take(template_idx),
            "first_word": words.position(starts),
            "n_words": lengths.astype(np.int32),
            "containment": scores,
        }
        return to_list_array(
            to_struct_array(matches), words.text_of[starts], len(words.counts)
        )

    def _matches(
        self, tokens: np.ndarray, lengths: np.ndarray, prefixes: _PrefixIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match concatenated blocks, returning block indices, template indices and containment."""
        entries = np.unique((parent_indices(lengths) << 32 | tokens)[tokens >= 0])
        block_idx, token_ids = np.divmod(entries, 2**32)
        block_sizes = np.bincount(block_idx, minlength=len(lengths))
        suffix_sizes = np.cumsum(block_sizes)[block_idx] - np.arange(len(block_idx))

        posting_counts = np.diff(prefixes.bounds)[token_ids]
        entry_idx = parent_indices(posting_counts)
        template_idx = prefixes.templates[
            concat_ranges(prefixes.bounds[token_ids], posting_counts)
        ]
        _, rarest_idx = np.unique(
            block_idx[entry_idx] << 32 | template_idx, return_index=True
        )
        entry_idx = entry_idx[rarest_idx]
        template_idx = template_idx[rarest_idx]
        length_ok = block_sizes[block_idx[entry_idx]] >= self._needed[template_idx]
        # Positional filter: only tokens from the rarest shared one onward can add to the overlap.
        position_ok = suffix_sizes[entry_idx] >= self._needed[template_idx]
        entry_idx = entry_idx[length_ok & position_ok]
        template_idx = template_idx[length_ok & position_ok]

        pair_idx = parent_indices(suffix_sizes[entry_idx])
        is_shared = self._holds[
            template_idx[pair_idx],
            token_ids[concat_ranges(entry_idx, suffix_sizes[entry_idx])],
        ]
        overlap = np.bincount(pair_idx[is_shared], minlength=len(entry_idx))
        is_match = overlap >= self._needed[template_idx]
        block_idx = block_idx[entry_idx[is_match]]
        template_idx = template_idx[is_match]
        scores = overlap[is_match] / self._sizes[template_idx]

        counts = np.bincount(block_idx, minlength=len(lengths))
        left = parent_indices(counts[block_idx])
        right = concat_ranges(lengths_to_offsets(counts)[block_idx], counts[block_idx])
        is_suppressed = self._yields[template_idx[left], template_idx[right]] & (
            scores[right] >= scores[left]
        )
        keep_mask = np.bincount(left[is_suppressed], minlength=len(block_idx)) == 0
        return block_idx[keep_mask], template_idx[keep_mask], scores[keep_mask]


def _candidate_blocks(
    words: Words, word_idx: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each block containing a word in `word_idx`."""
    if not len(word_idx):
        return word_idx, word_idx
    offsets = words.bounds
    if stride == LINE_NOTICE_WORDS:
        line_starts, line_lengths = words.lines()
        offsets = np.union1d(offsets, line_starts[line_lengths == 0])
    segment_lengths = np.diff(offsets)
    segment_idx = np.tile(np.searchsorted(offsets, word_idx, side="right") - 1, 2)
    block_idx = (np.tile(word_idx, 2) - offsets[segment_idx]) // stride - np.repeat(
        [0, 1], len(word_idx)
    )
    last_block = np.maximum((segment_lengths[segment_idx] - 1) // stride - 1, 0)
    starts, unique_idx = np.unique(
        offsets[segment_idx] + block_idx.clip(0, last_block) * stride, return_index=True
    )
    segment_idx = segment_idx[unique_idx]
    return starts, np.minimum(
        2 * stride, offsets[segment_idx] + segment_lengths[segment_idx] - starts
    )

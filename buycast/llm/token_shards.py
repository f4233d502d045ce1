"""Read and write token ids as fixed-stride binary shards, stored in training order."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.arrays import parent_indices, concat_ranges, to_binary_array
from buycast.llm.batches import make_arrow_udf, map_texts
from buycast.llm.byte_pairs import BytePairTokenizer
from buycast.llm.feistel import FeistelPermutation
from buycast.llm.frames import ScratchSpace, MaterializedTable, deduplicate_by_id
from buycast.sources.files import Folder

ENCODE_BATCH_BYTES = 2**24
LAYOUT_FILE = "layout.json"
INDEX_FOLDER = "index"
INDEX_SCHEMA = """slot long, sequence long, shard string, byte_offset long, n_tokens long, crc32 long,
    doc_ids array<long>"""


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to compute the file and byte offset of any slot."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of sequences, which is also the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", position * self.stride


def write_token_shards(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    path: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: str = "epoch-0",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents and write shards, shuffled by `key`, to the new folder `path`.

    Documents are ordered by a hash of their id and concatenated into one stream, each followed by
    the end token. The stream is split into sequences, and the last is padded with end tokens. A
    keyed Feistel permutation assigns each sequence a slot, and each slot range is written as one
    file of little-endian ids. Output depends only on the rows and arguments, not on the cluster.

    Texts are tokenized twice, first to count tokens and then to emit them, so tokens are shuffled
    only once. Tasks write through Arrow file systems, and retries are idempotent. `layout.json` is
    written last as the completion marker.

    Returns the stored index, with one row per sequence and schema `INDEX_SCHEMA`. Rows with a null
    id or with null or empty text are dropped, and other columns are ignored. For duplicate ids, the
    lexicographically greatest text is kept. No shards are written if there are no tokens.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    index_path = f"{folder.path}/{INDEX_FOLDER}"
    if folder.exists(INDEX_FOLDER):
        raise FileExistsError(f"{folder.path} already holds shards; name a new folder")
    texts = docs.select(F.col(id_column).cast("long"), F.make_valid_utf8(text_column))
    texts = deduplicate_by_id(texts.toDF("id", "text"), "id", "text")
    texts = texts.where("id IS NOT NULL AND text != ''")
    count_tokens_udf = make_arrow_udf(
        lambda batch: pa.array(tokenizer.count(batch) + 1), "long", ENCODE_BATCH_BYTES
    )
    with ScratchSpace(spark) as scratch:
        token_counts = scratch.table(
            texts.select("id", count_tokens_udf("text").alias("tokens"))
        )
        total_tokens = token_counts.rows.agg(F.sum("tokens")).first()[0] or 0
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            sequences_per_shard,
            tokenizer.dtype,
            tokenizer.end_id,
            key,
        )
        fragments = map_texts(
            _stream_offsets(scratch, token_counts).onto(texts, "id"),
            partial(_encode_fragments, tokenizer, layout),
            "slot long, start long, id long, data binary",
            ENCODE_BATCH_BYTES,
        )
        shard_id = F.expr(f"int(slot div {sequences_per_shard})")
        ordered = fragments.repartitionById(max(layout.shards, 1), shard_id)
        ordered = ordered.sortWithinPartitions("slot", "start")
        ordered.mapInArrow(
            partial(_write, folder.path, layout), INDEX_SCHEMA
        ).write.parquet(index_path)
    folder.create_json(LAYOUT_FILE, asdict(layout))
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield token sequences in training order. Resuming from `first_slot` takes a single seek."""
    fs, root = _file_system(path)
    with fs.open_input_stream(f"{root}/{LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    slots = range(first_slot, layout.sequences)
    for shard_name, locations in groupby(map(layout.locate, slots), itemgetter(0)):
        with fs.open_input_file(f"{root}/{shard_name}") as shard:
            shard.seek(next(locations)[1])
            while data := shard.read(layout.stride):
                yield np.frombuffer(data, layout.dtype)


def _file_system(path: str) -> tuple[FileSystem, str]:
    if urlsplit(path).scheme:
        return FileSystem.from_uri(quote(path, safe=":/@"))
    return LocalFileSystem(), path


def _stream_offsets(
    scratch: ScratchSpace, token_counts: MaterializedTable
) -> MaterializedTable:
    """Compute each document's offset in the token stream with a two-level prefix sum.

    One running sum is taken within each hash range and another over the range totals. There are
    about as many ranges as documents per range, so both windows stay small.
    """
    range_bits = max(1, token_counts.count.bit_length() // 2)
    df = token_counts.rows.withColumn("draw", F.xxhash64("id"))
    df = df.withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_totals = df.groupBy("range").agg(F.sum("tokens").alias("tokens"))
    range_offsets = range_totals.selectExpr(
        "range", "sum(tokens) OVER (ORDER BY range) - tokens AS base"
    )
    local_offset = (
        "sum(tokens) OVER (PARTITION BY range ORDER BY draw, id) - tokens AS within"
    )
    df = scratch.table(range_offsets).onto(
        df.selectExpr("id", "range", local_offset), "range"
    )
    return scratch.table(df.selectExpr("id", "base + within AS offset"))


def _encode_fragments(
    tokenizer: BytePairTokenizer, layout: ShardLayout, batch: pa.RecordBatch
) -> dict[str, Any]:
    """Tokenize each document and split it into fragments at sequence boundaries."""
    token_ids, bounds = tokenizer.encode(batch["text"])
    stream = np.insert(token_ids, bounds[1:], layout.end_id)
    bounds = bounds + np.arange(len(bounds))
    offsets = batch["offset"].to_numpy()
    first_sequence = offsets // layout.sequence_length
    counts = (
        (offsets + np.diff(bounds) - 1) // layout.sequence_length - first_sequence + 1
    )
    doc_idx = parent_indices(counts)
    sequence_idx = concat_ranges(first_sequence, counts)
    position = np.maximum(sequence_idx * layout.sequence_length, offsets[doc_idx])
    fragment_bounds = np.append(
        bounds[doc_idx] + position - offsets[doc_idx], len(stream)
    )
    return {
        "slot": layout.permutation.forward(sequence_idx),
        "start": position % layout.sequence_length,
        "id": batch["id"].take(doc_idx),
        "data": to_binary_array(
            stream.view(np.uint8), fragment_bounds * stream.itemsize
        ).cast(pa.binary()),
    }


def _write(
    path: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments into shard files and yield their index rows.

    Each shard is written to a temporary file and moved into place once complete.
    """
    fs, root = _file_system(path)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    fragments = (row for batch in batches for row in batch.to_pylist())
    for shard_name, shard_fragments in groupby(
        fragments, lambda row: layout.locate(row["slot"])[0]
    ):
        temp_path = f"{root}/.{shard_name}.{uuid.uuid4().hex}"
        index_entries = []
        with fs.open_output_stream(temp_path, buffer_size=2**20) as shard:
            for slot, parts in groupby(shard_fragments, itemgetter("slot")):
                parts = list(parts)
                data = b"".join(part["data"] for part in parts)
                padded = data + padding[len(data) :]
                index_entries.append(
                    (
                        slot,
                        len(data),
                        zlib.crc32(padded),
                        [part["id"] for part in parts],
                    )
                )
                shard.write(padded)
        index_batch = _index_rows(layout, shard_name, *zip(*index_entries))
        fs.move(temp_path, f"{root}/{shard_name}")
        yield index_batch


def _index_rows(
    layout: ShardLayout,
    shard_name: str,
    slots: tuple,
    sizes: tuple,
    checksums: tuple,
    doc_ids: tuple,
) -> pa.RecordBatch:
    slots = np.array(slots)
    sequences = layout.permutation.backward(slots)
    positions = slots % layout.sequences_per_shard
    token_counts = np.array(sizes) // np.dtype(layout.dtype).itemsize
    expected_counts = np.minimum(
        layout.tokens - sequences * layout.sequence_length, layout.sequence_length
    )
    if (token_counts != expected_counts).any() or positions[-1] != len(positions) - 1:
        raise RuntimeError(
            "the documents changed between counting and writing their tokens"
        )
    columns = {
        "slot": slots,
        "sequence": sequences,
        "shard": [shard_name] * len(slots),
        "byte_offset": positions * layout.stride,
        "n_tokens": token_counts,
        "crc32": list(checksums),
        "doc_ids": list(doc_ids),
    }
    return pa.record_batch(columns)

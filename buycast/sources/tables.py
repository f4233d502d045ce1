"""Versioned Parquet tables that prevent partial or duplicate writes on job failure or retry."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buycast.functions.packing import NON_NULL_DOUBLE_ARRAY
from buycast.session import legacy_parquet_format, release_shuffle_files
from buycast.sources.files import Folder, VersionLog

TableMetadata = Mapping[str, Any]
Check = Callable[[DataFrame], None]
Merge = Callable[[DataFrame], DataFrame]

# Readers ignore underscore-prefixed paths, so a direct read fails instead of mixing versions.
DATA_FOLDER = "_data"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).where(F.lit(False))


class StoredTable:
    """A versioned Parquet table with atomic commits.

    Spark's overwrite mode deletes the old files before the new ones are in place, and a retried
    append duplicates rows. Each write therefore goes to a new directory, `<path>/_data/write=<id>`,
    and becomes visible only once a version manifest references it. Superseded directories are
    retained for active readers. Only one writer per table is supported at a time.

    `notes` is JSON metadata committed with the data, such as feature names or the last applied
    batch ID. Entries carry over to later versions until a write overrides them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Set up the table. `rebalance` shuffles to avoid small files and split skewed partitions.

        Disable it for very wide rows, which produce large enough files without the shuffle.
        """
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._rebalance = rebalance and bool(partition_by)
        self._folder = Folder(spark, path)
        self._data = Folder(spark, f"{self.path}/{DATA_FOLDER}")
        self._versions = VersionLog(self._folder)

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The current version number, equal to the number of committed writes."""
        return self._versions.latest()

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the current version."""
        return self._versions.read(self.version).get("notes", {})

    @property
    def folders(self) -> list[str]:
        """The current version's directories under `_data`, oldest first."""
        return self._versions.read(self.version).get("folders", [])

    def superseded_folders(self) -> list[str]:
        """Return the paths referenced only by earlier versions, for a retention job to remove."""
        manifests = map(self._versions.read, range(1, self.version))
        referenced = {
            folder for manifest in manifests for folder in manifest["folders"]
        }
        return sorted(
            f"{self._data.path}/{folder}" for folder in referenced - set(self.folders)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def has_notes(self, notes: TableMetadata) -> bool:
        """Return whether the table exists and its metadata contains every entry in `notes`."""
        return self.exists() and notes.items() <= self.notes.items()

    def read(self, after_version: int = 0) -> DataFrame:
        """Read the current snapshot, optionally limited to rows written after `after_version`."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        manifest = self._versions.read(self.version)
        previous_folders = set(self._versions.read(after_version).get("folders", []))
        folders = [
            folder for folder in manifest["folders"] if folder not in previous_folders
        ]
        return self._scan(_schema_of(manifest), folders)

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of the given version."""
        manifest = self._versions.read(version)
        return self._scan(_schema_of(manifest), manifest["folders"])

    def fingerprint(self, version: int) -> str:
        """Return a hash that is equal for versions that reference the same files."""
        folders_json = json.dumps(self._versions.read(version)["folders"])
        return hashlib.sha256(folders_json.encode()).hexdigest()

    def read_merged(self, merge: Merge) -> DataFrame:
        """Read the current snapshot, applying `merge` to partitions that span multiple writes."""
        manifest = self._versions.read(self.version)
        schema = _schema_of(manifest)
        partitions = _group_by_partition(manifest["folders"])
        compacted = self._scan(
            schema, [dirs[0] for dirs in partitions if len(dirs) == 1]
        )
        to_merge = [folder for dirs in partitions if len(dirs) > 1 for folder in dirs]
        return (
            compacted.unionByName(merge(self._scan(schema, to_merge)))
            if to_merge
            else compacted
        )

    def replace(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        check: Check | None = None,
    ) -> StoredTable:
        """Overwrite the table. `check` validates the written rows and can abort the commit."""
        return self._write(rows, lambda folder: False, notes, check)

    def ensure(
        self, notes: TableMetadata, build: Callable[[], DataFrame]
    ) -> StoredTable:
        """Build the table unless it already exists with matching metadata."""
        return self if self.has_notes(notes) else self.replace(build(), notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[object],
        notes: TableMetadata | None = None,
    ) -> StoredTable:
        """Overwrite the partitions whose first partition column (day or bag) is in `values`.

        A listed partition with no new rows becomes empty. All other partitions are left unchanged.
        """
        replaced = {f"{self.partition_by[0]}={value}" for value in values}
        return self._write(
            rows, lambda folder: replaced.isdisjoint(folder.split("/")), notes
        )

    def append(
        self, rows: DataFrame, notes: TableMetadata | None = None
    ) -> StoredTable:
        """Append `rows` without modifying existing files."""
        return self._write(rows, lambda folder: True, notes)

    def compact(
        self, max_folders: int = 20, merge: Merge = lambda rows: rows
    ) -> StoredTable:
        """Compact each partition with more than `max_folders` directories into one directory."""
        manifest = self._versions.read(self.version)
        partitions = _group_by_partition(manifest.get("folders", []))
        to_compact = [
            folder for dirs in partitions if len(dirs) > max_folders for folder in dirs
        ]
        if not to_compact:
            return self
        rows = merge(self._scan(_schema_of(manifest), to_compact))
        replaced = set(to_compact)
        return self._write(rows, lambda folder: folder not in replaced, None)

    def _write(
        self,
        rows: DataFrame,
        should_retain: Callable[[str], bool],
        notes: TableMetadata | None,
        check: Check | None = None,
    ) -> StoredTable:
        version = self.version
        previous = self._versions.read(version)
        write_dir = f"write=v{version + 1}-{uuid.uuid4().hex[:12]}"
        if self._rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        target = Folder(self.spark, f"{self._data.path}/{write_dir}")
        is_matrix = any(
            field.dataType == NON_NULL_DOUBLE_ARRAY for field in rows.schema
        )
        with legacy_parquet_format(rows.sparkSession) if is_matrix else nullcontext():
            rows.write.partitionBy(*self.partition_by).parquet(
                target.path, compression="zstd"
            )
        release_shuffle_files(self.spark, target.size())
        new_folders = self._data.subfolders(write_dir, len(self.partition_by))
        if check:
            check(self._scan(rows.schema, new_folders))
        manifest = {
            "folders": [
                *filter(should_retain, previous.get("folders", [])),
                *sorted(new_folders),
            ],
            "notes": {**previous.get("notes", {}), **(notes or {})},
            "schema": rows.schema.json(),
        }
        self._versions.publish(version + 1, manifest)
        return self

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).selectExpr(*schema.names)


def _schema_of(manifest: Mapping[str, Any]) -> StructType:
    return StructType.fromJson(json.loads(manifest["schema"]))


def _group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    partitions = defaultdict(list)
    for folder in folders:
        partitions[folder.partition("/")[2]].append(folder)
    return list(partitions.values())

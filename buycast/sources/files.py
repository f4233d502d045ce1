"""Directory listing and JSON metadata I/O on any file system Spark is configured for."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

MAX_DIGEST_FILES = 16
MAX_DIGEST_BYTES = 2**16


class Folder:
    """A directory on a Hadoop file system. Existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._fs.exists(self._child(name))

    def subfolders(self, name: str, depth: int) -> list[str]:
        """List the directories `depth` levels below `name`, relative to this directory."""
        if depth == 0:
            return [name]
        return [
            leaf
            for status in self._fs.listStatus(self._child(name))
            if status.isDirectory()
            for leaf in self.subfolders(
                f"{name}/{status.getPath().getName()}", depth - 1
            )
        ]

    def size(self) -> int:
        """Return the total size of all files in bytes, including those in subdirectories."""
        return self._fs.getContentSummary(self._to_path(self.path)).getLength()

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint of `name` from its path, file count, size and modification time."""
        summary = self._fs.getContentSummary(self._child(name))
        mtime = self._fs.getFileStatus(self._child(name)).getModificationTime()
        return (
            f"{self.path}/{name}:{summary.getFileCount()}:{summary.getLength()}:{mtime}"
        )

    def content_digest(self, name: str) -> str:
        """Return a digest of file count, size and sampled file tails that is stable across copies.

        Tails are hashed because Parquet and ORC footers contain statistics for all rows.
        """
        summary = self._fs.getContentSummary(self._child(name))
        tails = b"".join(
            self._file_ends(self._fs.getFileStatus(self._child(name)), MAX_DIGEST_FILES)
        )
        return f"{summary.getFileCount()}:{summary.getLength()}:{hashlib.sha256(tails).hexdigest()}"

    def _file_ends(self, status: Any, max_files: int) -> Iterator[bytes]:
        if status.isDirectory():
            # Unlike listStatus, globStatus returns sorted results.
            escaped_path = re.sub(
                r"[][{}*?\\]", r"\\\g<0>", status.getPath().toString()
            )
            children = self._fs.globStatus(self._to_path(f"{escaped_path}/*"))
            sample_indices = range(0, len(children), len(children) // max_files + 1)
            for index in sample_indices:
                yield from self._file_ends(
                    children[index], max_files // len(sample_indices)
                )
            return
        stream = self._fs.open(status.getPath())
        try:
            stream.seek(max(status.getLen() - MAX_DIGEST_BYTES, 0))
            yield bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically; fail if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another run has written {self.path}/{name}")

    def new_scratch_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"buycast-scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str) -> Any:
        return self._to_path(f"{self.path}/{name}")


class VersionLog:
    """A commit log of numbered JSON manifests in `_versions`; the highest version is current."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known = 0

    def latest(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        version, stride = self._known, 1
        while stride:
            if self._folder.exists(self._name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known = version
        return version

    def read(self, version: int) -> dict[str, Any]:
        """Return a version's manifest, or an empty dict for version 0."""
        return self._folder.read_json(self._name(version)) if version else {}

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a version; fail if another writer has already committed that version number."""
        self._folder.create_json(self._name(version), manifest)

    @staticmethod
    def _name(version: int) -> str:
        return f"_versions/{version:08d}.json"

"""Job output and checkpoint locations, always on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from buycast.session import release_shuffle_files
from buycast.sources.files import Folder
from buycast.sources.tables import StoredTable

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


class InputMismatchError(ValueError):
    """Raised when an output directory already contains data from a different input."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="buycast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{Folder(spark, get_shared_folder(spark)).new_scratch_folder()}/{name}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Stage `rows` as Parquet: smaller than a checkpoint, with column and partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    release_shuffle_files(spark, Folder(spark, path).size())
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """The output directory of a run.

    Runs that use the same directory share tables and models and can resume each other's work.
    Defaults to a new directory under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            output_dir or f"{get_shared_folder(spark)}/buycast-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of a subdirectory."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, *partition_by: str, rebalance: bool = True
    ) -> StoredTable:
        """Return the named table, partitioned by the given columns."""
        return StoredTable(self.spark, self.path(name), partition_by, rebalance)

    def within(self, name: str) -> Workspace:
        """Return a nested workspace with its own tables and models."""
        return Workspace(self.spark, self.path(name))

    def tie(self, name: str, source: str) -> None:
        """Record the source of an incremental output; fail if an earlier run recorded another."""
        folder = Folder(self.spark, self.path("_sources"))
        file_name = f"{name}.json"
        if not folder.exists(file_name):
            folder.create_json(file_name, source)
        elif (stored := folder.read_json(file_name)) != source:
            raise InputMismatchError(
                f"{name} in {self.root} comes from {stored}, not {source}; use a new output folder"
            )

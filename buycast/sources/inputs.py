"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buycast.functions.days import day_and_hour
from buycast.sources.files import Folder
from buycast.sources.schemas import BEHAVIOR_LOG, InputTable

TYPED_FORMATS = ("parquet", "orc")
TEXT_FORMATS = ("csv", "json")
TIME_FORMAT = "yyyy-MM-dd HH"


def read_table(
    spark: SparkSession,
    path: str,
    table: InputTable,
    file_format: str = "parquet",
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Read a file or directory and enforce the declared schema.

    Parquet and ORC fail immediately on a missing column or type mismatch. CSV (header required) and
    JSON Lines fail on the first malformed record. Undeclared columns are dropped.
    """
    reader = spark.read.format(file_format)
    if file_format in TEXT_FORMATS:
        return reader.schema(table.ddl).options(**_text_options(time_format)).load(path)
    df = reader.load(path)
    table.check_types(df.schema)
    return df.selectExpr(*table.columns)


def _text_options(time_format: str) -> dict[str, object]:
    return {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "timestampNTZFormat": time_format,
    }


def _file_names(table: InputTable) -> dict[str, str]:
    return {f"{table.name}.{suffix}": suffix for suffix in TYPED_FORMATS + TEXT_FORMATS}


def to_log_schema(df: DataFrame) -> DataFrame:
    """Conform a stored event table to the schema returned by `Inputs.events`."""
    fallbacks = {
        "user_geohash": "STRING(NULL)",
        "event_time": "timestampadd(HOUR, event_hour, CAST(event_day AS TIMESTAMP_NTZ))",
        "event_hour": "hour(event_time)",
    }
    missing_cols = {
        name: F.expr(sql) for name, sql in fallbacks.items() if name not in df.columns
    }
    events = df.withColumns(missing_cols)
    BEHAVIOR_LOG.check_types(events.schema)
    return events.select(*BEHAVIOR_LOG.columns, "event_day", "event_hour")


class Inputs:
    """Reads input tables from files or directories named `<table>.<format>` in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def read(self, table: InputTable) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        name, file_format = self._locate(table)
        return read_table(self.spark, f"{self._folder.path}/{name}", table, file_format)

    def events(self, table: InputTable = BEHAVIOR_LOG) -> DataFrame:
        """Read the event log or its updates, adding `event_day` and `event_hour`."""
        return self.read(table).withColumns(day_and_hour())

    def event_stream(self, table: InputTable, files_per_batch: int) -> DataFrame:
        """Read the same rows as `events` as a stream that ingests files as they arrive."""
        name, file_format = self._locate(table)
        reader = self.spark.readStream.format(file_format).schema(table.ddl)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if file_format in TEXT_FORMATS:
            reader = reader.options(**_text_options(TIME_FORMAT))
        # A file stream requires a directory or glob; the braces let it match a single file too.
        df = reader.load(f"{self._folder.path}/{{{name}}}")
        return table.guarded(df).withColumns(day_and_hour())

    def has(self, table: InputTable) -> bool:
        """Return whether an input table exists in the data directory."""
        return any(map(self._folder.exists, _file_names(table)))

    def path(self, table: InputTable) -> str:
        """Return the path of an input table."""
        return f"{self._folder.path}/{self._locate(table)[0]}"

    def content_digest(self, table: InputTable) -> str:
        """Return a content digest that identifies an input regardless of its location."""
        return self._folder.content_digest(self._locate(table)[0])

    def fingerprint(self, table: InputTable) -> str:
        """Return a file metadata fingerprint for detecting changes to an input."""
        return self._folder.fingerprint(self._locate(table)[0])

    def _locate(self, table: InputTable) -> tuple[str, str]:
        candidates = _file_names(table)
        for name, file_format in candidates.items():
            if self._folder.exists(name):
                return name, file_format
        raise FileNotFoundError(
            f"{self._folder.path} holds none of {', '.join(candidates)}"
        )

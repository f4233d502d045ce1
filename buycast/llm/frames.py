"""DataFrame helpers for corpus operators: materialization, sampling and column nesting."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from buycast.operators.joins import VALUE_BYTES, join_lookup, estimate_row_bytes
from buycast.sources.files import Folder
from buycast.sources.workspace import checkpoint_rows, get_shared_folder


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame written to the shared folder, with upper bounds on row count and memory size."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = checkpoint_rows,
    ) -> MaterializedTable:
        """Materialize `df` (checkpoint by default), collecting size metrics in the same pass."""
        metrics = Observation()
        row_bytes = sum(
            map(_variable_bytes, df.schema), F.lit(estimate_row_bytes(len(df.columns)))
        )
        observed_df = df.observe(
            metrics, F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
        )
        return cls(
            materialize(observed_df), metrics.get["rows"], metrics.get["size"] or 0
        )

    def onto(self, df: DataFrame, *join_keys: str, how: str = "inner") -> DataFrame:
        """Join this uniquely keyed table to `df`: a broadcast join if small, else a salted join."""
        return join_lookup(df, self.rows, join_keys, how, self.size)

    def narrowed(self, *columns: str) -> MaterializedTable:
        """Select the given numeric columns and re-estimate the table size."""
        return MaterializedTable(
            self.rows.select(*columns),
            self.count,
            self.count * estimate_row_bytes(len(columns)),
        )

    def named(self, *names: str) -> MaterializedTable:
        """Return this table with its columns renamed."""
        return MaterializedTable(self.rows.toDF(*names), self.count, self.size)


def _variable_bytes(field: StructField) -> Column:
    data_type = field.dataType
    column = F.col(field.name)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column).cast("long"), F.lit(0))
    if isinstance(data_type, ArrayType):
        values_per_element = (
            2 + len(data_type.elementType)
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return (
            F.coalesce(F.array_size(column).cast("long"), F.lit(0))
            * values_per_element
            * VALUE_BYTES
        )
    return F.lit(0)


class ScratchSpace:
    """A temporary directory for one operator call's large intermediate tables, deleted on exit.

    It is created in the shared folder, so its tables truncate lineage and survive executor loss.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, get_shared_folder(spark)).new_scratch_folder()

    def table(self, df: DataFrame) -> MaterializedTable:
        """Materialize `df` as Parquet. The result is only valid until the context exits."""
        return MaterializedTable.of(df, self._written)

    def _written(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, then add `columns`."""
    return df.select(
        F.struct("*").alias("row"), *(col.alias(name) for name, col in columns.items())
    )


def unnest_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns nested by `nest_columns`, adding or overwriting `columns`."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field to `df` as a column, overwriting any column with the same name."""
    df = nest_columns(df, result=struct_column)
    field_names = df.schema["result"].dataType.names
    return unnest_columns(df, {name: F.col("result")[name] for name in field_names})


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deduplicate by ID, keeping the row whose text sorts last. Rows with null IDs are all kept.

    Only IDs and the rows with duplicate IDs are shuffled.
    """
    df = nest_columns(docs, id=F.col(id_column), text=F.col(text_column))
    id_counts = df.where("id IS NOT NULL").groupBy("id").count()
    duplicate_ids = MaterializedTable.of(id_counts.where("count > 1").select("id"))
    if not duplicate_ids.count:
        return docs
    deduplicated = duplicate_ids.onto(df, "id", how="semi").groupBy("id")
    deduplicated = deduplicated.agg(
        F.expr("max_by(row, struct(text, string(row))) AS row")
    )
    return (
        duplicate_ids.onto(df, "id", how="anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def is_sampled(row_hash: Column, sample_size: int, total: Column) -> Column:
    """Return a filter on a 64-bit hash that samples slightly over `sample_size` of `total` rows.

    The lowest hashes pass, so trimming to an exact size afterwards only has to sort those rows.
    """
    return (row_hash / 2.0**64 + 0.5) * total <= 1.1 * sample_size + 100


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout split excluded from training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0

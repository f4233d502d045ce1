"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAIR = ("user_id", "item_id")
SAMPLE = (*PAIR, "label_day")


class SchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


@dataclass(frozen=True)
class InputTable:
    """An input table definition: its name, SQL column types and nullable columns."""

    name: str
    columns: Mapping[str, str]
    nullable: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [name for name in self.columns if name not in self.nullable]

    @property
    def gap_sql(self) -> str:
        """SQL predicate for a null in any required column, including one missing from the file."""
        return " OR ".join(f"{name} IS NULL" for name in self.required)

    def check_types(self, schema: StructType) -> None:
        """Raise `SchemaError` listing any declared columns that are missing or mistyped."""
        actual_types = {field.name: field.dataType.simpleString() for field in schema}
        errors = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def check_filled(self, df: DataFrame) -> None:
        """Raise `SchemaError` listing any required columns that contain nulls."""
        required = self.required
        invalid_df = df.where(self.gap_sql)
        counts = invalid_df.selectExpr(
            *(f"count_if({name} IS NULL)" for name in required)
        ).first()
        errors = [
            f"{name} is null in {n} rows" for name, n in zip(required, counts) if n
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def guarded(self, df: DataFrame) -> DataFrame:
        """Add lazy null checks to a stream: evaluating an invalid row fails its micro-batch."""
        null_cols = ", ".join(
            f"IF({name} IS NULL, '{name}', NULL)" for name in self.required
        )
        error_sql = f"raise_error('{self.name}: missing or null ' || concat_ws(', ', {null_cols}))"
        return df.withColumns(
            {
                name: F.expr(f"IF({self.gap_sql}, {error_sql}, {name})")
                for name in self.required
            }
        )


BEHAVIOR_LOG = InputTable(
    "behavior_log",
    {
        "user_id": "bigint",
        "item_id": "bigint",
        "behavior_type": "int",
        "user_geohash": "string",
        "item_category": "bigint",
        "event_time": "timestamp_ntz",
    },
    nullable=("user_geohash",),
)

PRODUCT_SUBSET = InputTable(
    "product_subset",
    {"item_id": "bigint", "item_geohash": "string", "item_category": "bigint"},
    nullable=("item_geohash",),
)

BEHAVIOR_UPDATES = InputTable(
    "behavior_updates",
    {"record_id": "bigint", **BEHAVIOR_LOG.columns, "collected_at": "timestamp_ntz"},
    nullable=("user_geohash",),
)

BEHAVIOR_LINES = InputTable(
    "behavior_lines",
    {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    nullable=("raw_line",),
)

MODEL_SCORES = InputTable(
    "model_scores",
    {
        "model_name": "string",
        "label_day": "date",
        "user_id": "bigint",
        "item_id": "bigint",
        "score": "double",
    },
    nullable=("score",),
)

SUBMITTED_PAIRS = InputTable(
    "submitted_pairs",
    {
        "run_name": "string",
        "predict_day": "date",
        "user_id": "bigint",
        "item_id": "bigint",
    },
    nullable=("user_id", "item_id"),
)

"""Helpers for array expressions and small parameter DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICES = 4


def select_elements_sql(column: str, indices: Sequence[int]) -> str:
    """Build SQL that selects the elements of an array column at the given 0-based indices.

    Slices are fastest, but too many make the generated code too large for the JVM to compile.
    """
    runs = [
        list(run)
        for _, run in groupby(enumerate(indices), lambda pair: pair[1] - pair[0])
    ]
    if len(runs) > MAX_SLICES:
        return f"transform(array({', '.join(map(str, indices))}), at -> {column}[at])"
    slices = ", ".join(f"slice({column}, {run[0][1] + 1}, {len(run)})" for run in runs)
    return f"concat({slices})"


def explode_literals(values: Iterable[int]) -> Column:
    """Explode a short list of integer literals into one row per value."""
    return F.expr(f"explode(array({', '.join(str(int(value)) for value in values)}))")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or model properties.

    Uses Arrow so that no Python workers are needed.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

"""Export results as plain files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write `df` to `path`, failing if it exists. CSV has a header and JSON-encoded arrays."""
    if file_format == "csv":
        array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        df = df.withColumns({name: F.to_json(name) for name in array_cols})
    df.write.format(file_format).option("header", True).mode("errorifexists").save(path)

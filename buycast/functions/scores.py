"""Ratios and evaluation metrics that return 0 instead of null when the denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two SQL expressions, returning 0 when the denominator is 0."""
    return f"IF(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the denominator is 0."""
    return F.expr(ratio_sql(numerator, denominator))


def f1_score(
    hits: str = "hits", predicted: str = "predicted", actual: str = "actual"
) -> Column:
    """Compute F1, the harmonic mean of precision and recall, from the three counts."""
    return ratio(f"2 * ({hits})", f"({predicted}) + ({actual})").alias("f1_score")


def precision_recall_f1() -> list[Column]:
    """Compute precision, recall and F1 from the `predicted`, `actual` and `hits` columns."""
    return [
        ratio("hits", "predicted").alias("precision_score"),
        ratio("hits", "actual").alias("recall_score"),
        f1_score(),
    ]

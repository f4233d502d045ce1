"""The four behaviour types, and expressions that decode and count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each behaviour name to its code in the log's behavior_type column.
BEHAVIORS = {"browse": 1, "fav": 2, "cart": 3, "buy": 4}
BROWSE, FAV, CART, BUY = BEHAVIORS.values()

COUNT_COLUMNS = ("browses", "favs", "carts", "buys")
COUNT_COLUMN_BY_BEHAVIOR = dict(zip(BEHAVIORS, COUNT_COLUMNS))


def behavior_name() -> Column:
    """Map an event's behaviour code to its name, or to null if the code is unknown."""
    cases = " ".join(f"WHEN {code} THEN '{name}'" for name, code in BEHAVIORS.items())
    return F.expr(f"CASE behavior_type {cases} END")


def is_buy() -> Column:
    """Return a predicate that matches purchase events."""
    return F.expr(f"behavior_type = {BUY}")


def behavior_flags() -> list[Column]:
    """One-hot encode an event's behaviour into the four count columns."""
    return [
        F.expr(
            f"IF(behavior_type = {code}, 1L, 0L) AS {COUNT_COLUMN_BY_BEHAVIOR[name]}"
        )
        for name, code in BEHAVIORS.items()
    ]


def count_behaviors() -> list[Column]:
    """Return aggregate expressions that count the events of each behaviour type."""
    return [
        F.expr(f"count_if(behavior_type = {code}) AS {COUNT_COLUMN_BY_BEHAVIOR[name]}")
        for name, code in BEHAVIORS.items()
    ]


def sum_counts() -> list[Column]:
    """Return aggregate expressions that sum each of the four count columns."""
    return [F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS]

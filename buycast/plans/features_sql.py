"""DuckDB reference queries for the feature table jobs, computed directly from events."""

from buycast.plans.shop_sql import (
    BEHAVIOR_CODES,
    BEHAVIOR_COUNTS,
    CLEAN_EVENTS,
    LOG_EVENTS,
    label_days,
    share,
)

WINDOW_DAYS = (10, 5, 3, 2, 1)

ENTITY_KEYS = {
    "u": "user_id",
    "i": "item_id",
    "c": "item_category",
    "ui": "user_id, item_id",
    "uc": "user_id, item_category",
}

ROLLING_COUNTS = {
    f"{name}_{days}d": f"count(*) FILTER (behavior_type = {code} AND age < {days})"
    for name, code in BEHAVIOR_CODES.items()
    for days in WINDOW_DAYS
}


def feature_formulas(prefix: str) -> dict[str, str]:
    """Return an entity's standard features, in order, as SQL aggregates for `lookback_query`."""
    formulas = dict(ROLLING_COUNTS)
    for name in ("browse", "fav", "cart"):
        formulas[f"{name}_per_buy"] = share(f"{name}_10d", "buy_10d")
    for hour in range(24):
        formulas[f"h{hour:02d}"] = f"count(*) FILTER (age = 0 AND event_hour = {hour})"
    if prefix in ("u", "i", "c"):
        for name, code in BEHAVIOR_CODES.items():
            active_days = f"count(DISTINCT event_day) FILTER (behavior_type = {code})"
            formulas[f"{name}_days"] = f"({active_days})::INT"
        for name in BEHAVIOR_CODES:
            formulas[f"{name}_mean"] = f"{name}_10d / 10"
    if prefix in ("u", "ui", "uc"):
        for name, sign in (("peak_hour", "-"), ("quiet_hour", "+")):
            hour = f"arg_min(event_hour, event_hour {sign} 24 * hour_events) FILTER (age = 0)"
            formulas[name] = f"coalesce({hour}, 0)"
    return formulas


def lookback_query(keys: str, formulas: dict[str, str], source: str = "clean") -> str:
    """Build a query that evaluates `formulas` over a ten-day lookback window.

    The query returns one row per key and day in `label_days` with an event in the window.
    """
    columns = ", ".join(f"{formula} AS {name}" for name, formula in formulas.items())
    return f"""
    SELECT {keys}, label_day, min(age)::INT AS idle_days, {columns}
    FROM (
        SELECT *, label_day - event_day AS age
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {keys}, event_day, event_hour) AS hour_events
            FROM {source}
        ) JOIN label_days ON event_day BETWEEN label_day - 9 AND label_day
    )
    GROUP BY {keys}, label_day"""


def _feature_table_query(prefix: str) -> str:
    return f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {label_days("2024-12-18")}
SELECT * EXCLUDE (idle_days) FROM ({lookback_query(ENTITY_KEYS[prefix], feature_formulas(prefix))})
WHERE idle_days = 0
"""


USER_FEATURES = _feature_table_query("u")
ITEM_FEATURES = _feature_table_query("i")
CATEGORY_FEATURES = _feature_table_query("c")
USER_ITEM_FEATURES = _feature_table_query("ui")
USER_CATEGORY_FEATURES = _feature_table_query("uc")

DAILY_ENTITY_COUNTS = f"WITH {LOG_EVENTS}, {CLEAN_EVENTS} " + " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {user} AS user_id, {item} AS item_id,
        {category} AS item_category, event_day, {BEHAVIOR_COUNTS} FROM clean GROUP BY ALL"""
    for entity, user, item, category in [
        ("user", "user_id", "NULL", "NULL"),
        ("item", "NULL", "item_id", "NULL"),
        ("category", "NULL", "NULL", "item_category"),
        ("user_item", "user_id", "item_id", "NULL"),
        ("user_category", "user_id", "NULL", "item_category"),
    ]
)

SILENT_DAY_COUNTS = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {label_days("2024-12-18")}
{lookback_query("user_id", ROLLING_COUNTS)}
"""

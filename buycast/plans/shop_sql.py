"""Common table expressions for the DuckDB reference queries, which assume default settings."""

BEHAVIOR_CODES = {"browse": 1, "fav": 2, "cart": 3, "buy": 4}

BEHAVIOR_COUNTS = ", ".join(
    f"count(*) FILTER (behavior_type = {code}) AS {name}s"
    for name, code in BEHAVIOR_CODES.items()
)

_EVENT_COLUMNS = """user_id, item_id, item_category, behavior_type, event_time,
        event_time::DATE AS event_day, hour(event_time)::INT AS event_hour"""

LOG_EVENTS = f"events AS (SELECT {_EVENT_COLUMNS} FROM behavior_log)"

LOG_AND_UPDATE_EVENTS = f"""events AS (
    SELECT {_EVENT_COLUMNS}, false AS delivered FROM behavior_log
    UNION ALL
    SELECT {_EVENT_COLUMNS}, true FROM (SELECT DISTINCT * FROM behavior_updates)
)"""

CLEAN_EVENTS = """clean AS (
    SELECT * FROM events
    WHERE user_id NOT IN (
        SELECT user_id FROM events GROUP BY user_id
        HAVING count(*) FILTER (behavior_type = 1) > 50000
           AND count(*) FILTER (behavior_type = 4) < 50
    )
)"""

GROUND_TRUTH = """truth AS (
    SELECT DISTINCT user_id, item_id, event_day - 1 AS label_day, event_day AS predict_day
    FROM events
    WHERE behavior_type = 4 AND item_id IN (SELECT item_id FROM product_subset)
)"""


def label_days(last_day: str) -> str:
    """Build the `label_days` CTE, with one row per day from 2024-12-01 through `last_day`."""
    return f"""label_days AS (
    SELECT unnest(generate_series(DATE '2024-12-01', DATE '{last_day}', INTERVAL 1 DAY))::DATE
        AS label_day
)"""


def samples(source: str = "clean", last_day: str = "2024-12-17") -> str:
    """Build the `samples` CTE of labelled user-item pairs from the events in `source`."""
    return f"""samples AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {source} e
        WHERE e.user_id = s.user_id AND e.item_id = s.item_id
          AND e.event_day = s.label_day + 1 AND e.behavior_type = 4
    )::INT AS label
    FROM (
        SELECT user_id, item_id, event_day AS label_day, min(item_category) AS item_category
        FROM {source}
        WHERE event_day BETWEEN DATE '2024-12-01' AND DATE '{last_day}'
        GROUP BY ALL
    ) s
)"""


def share(numerator: str, denominator: str) -> str:
    """Build a safe division expression that evaluates to 0 when the denominator is 0."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


F1_SCORE = f"{share('2 * hits', 'predicted + actual')} AS f1_score"

PRECISION_RECALL_F1 = f"""{share("hits", "predicted")} AS precision_score,
    {share("hits", "actual")} AS recall_score, {F1_SCORE}"""

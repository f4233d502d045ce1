"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from buycast.plans.features_sql import ROLLING_COUNTS, lookback_query
from buycast.plans.shop_sql import (
    BEHAVIOR_COUNTS,
    F1_SCORE,
    LOG_EVENTS,
    label_days,
    samples,
)

LANDED_RECORDS = """
SELECT DISTINCT record_id, user_id, item_id, item_category, behavior_type,
    event_time::DATE AS event_day, hour(event_time)::INT AS event_hour,
    (collected_at::DATE - event_time::DATE)::INT AS days_late
FROM behavior_updates
"""

CATEGORY_HOURLY_COUNTS = f"""
WITH {LOG_EVENTS}
SELECT item_category, event_day, event_hour, count(*) AS event_count, {BEHAVIOR_COUNTS}
FROM events GROUP BY ALL
"""

ROLLING_ITEM_COUNTS = f"""
WITH {LOG_EVENTS}, {label_days("2024-12-18")}
SELECT * EXCLUDE (idle_days) FROM ({lookback_query("item_id", ROLLING_COUNTS, source="events")})
WHERE item_id IN (SELECT item_id FROM product_subset)
"""

CRAWLER_FLAGS = """
SELECT user_id, count(*) FILTER (behavior_type = 1) AS browses,
    count(*) FILTER (behavior_type = 4) AS buys, max(event_time) AS last_event_time,
    browses > 50000 AND buys < 50 AS is_crawler
FROM behavior_log GROUP BY user_id
"""

LABELLED_SAMPLES = f"""
WITH {LOG_EVENTS}, {samples(source="events")}
SELECT user_id, item_id, label_day, label FROM samples
"""

HOURLY_HITS = f"""
WITH submitted AS (SELECT DISTINCT * FROM submitted_pairs WHERE predict_day = DATE '2024-12-19'),
bought AS (
    SELECT user_id, item_id, min(hour(event_time)) AS buy_hour FROM behavior_updates
    WHERE behavior_type = 4 AND event_time::DATE = DATE '2024-12-19'
      AND item_id IN (SELECT item_id FROM product_subset)
    GROUP BY ALL
),
hours AS (
    SELECT run_name, unnest(range(24))::INT AS event_hour,
        count(*) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS predicted
    FROM submitted GROUP BY run_name
),
counts AS (
    SELECT *, (SELECT count(*) FROM bought WHERE buy_hour <= event_hour) AS actual, (
        SELECT count(*) FROM submitted s JOIN bought USING (user_id, item_id)
        WHERE s.run_name = hours.run_name AND buy_hour <= event_hour
    ) AS hits
    FROM hours
)
SELECT *, {F1_SCORE} FROM counts
"""

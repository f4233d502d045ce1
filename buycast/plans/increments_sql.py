"""DuckDB reference queries for the incremental jobs, fully recomputed from all events."""

from buycast.plans.features_sql import ROLLING_COUNTS, lookback_query
from buycast.plans.samples_sql import SUPERVISED_SET
from buycast.plans.shop_sql import (
    BEHAVIOR_COUNTS,
    CLEAN_EVENTS,
    LOG_AND_UPDATE_EVENTS,
    label_days,
    samples,
)

MERGED_DAYS = f"""
WITH {LOG_AND_UPDATE_EVENTS}
SELECT event_day, count(*) FILTER (NOT delivered) AS events_before,
    count(*) FILTER (delivered) AS events_added, count(*) AS events_after,
    count(*) FILTER (behavior_type = 4) AS buys_after,
    count(DISTINCT (user_id, item_id)) AS pairs_after
FROM events GROUP BY event_day
"""

DAILY_PAIR_COUNTS = f"""
WITH {LOG_AND_UPDATE_EVENTS}
SELECT user_id, item_id, event_day, {BEHAVIOR_COUNTS},
    CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
        ELSE 'unchanged' END AS row_state
FROM events GROUP BY user_id, item_id, event_day
"""

REFRESHED_USER_COUNTS = f"""
WITH {LOG_AND_UPDATE_EVENTS}, {CLEAN_EVENTS}, {label_days("2024-12-19")}
SELECT * EXCLUDE (idle_days) FROM ({lookback_query("user_id", ROLLING_COUNTS)}) WHERE idle_days = 0
"""

BACKFILLED_SAMPLES = f"""
WITH first_stored AS ({SUPERVISED_SET}),
{LOG_AND_UPDATE_EVENTS}, {CLEAN_EVENTS}, {samples(last_day="2024-12-18")}
SELECT user_id, item_id, label_day, samples.label, first_stored.label AS previous_label
FROM samples LEFT JOIN first_stored USING (user_id, item_id, label_day)
"""

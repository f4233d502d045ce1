"""DuckDB reference queries for the expected output of the exact profiling jobs."""

from buycast.plans.ingest_sql import COLUMN_COMPLETENESS
from buycast.plans.shop_sql import BEHAVIOR_COUNTS, LOG_EVENTS, share

COLUMN_COVERAGE = f"""
SELECT table_name, column_name, total_rows, filled_rows,
    {share("filled_rows", "total_rows")} AS coverage
FROM ({COLUMN_COMPLETENESS})
"""

DAILY_PROFILE = f"""
WITH {LOG_EVENTS},
calendar AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE
        AS event_day
    FROM events
),
counted AS (SELECT *, count(*) OVER (PARTITION BY event_day, user_id) AS user_events FROM events)
SELECT event_day, count(user_id) AS event_count, count(*) FILTER (behavior_type = 4) AS buys,
    count(DISTINCT user_id) AS distinct_users, count(DISTINCT item_id) AS distinct_items,
    count(DISTINCT item_category) AS distinct_categories,
    count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL) AS distinct_pairs,
    coalesce(max(user_events), 0) AS top_user_events
FROM calendar LEFT JOIN counted USING (event_day) GROUP BY event_day
"""

SUBSET_TRAFFIC = f"""
WITH {LOG_EVENTS}
SELECT event_day, event_hour, behavior_type, count(*) AS event_count,
    count(*) FILTER (inside) AS subset_events,
    count(DISTINCT (user_id, item_id)) FILTER (inside) AS subset_pairs,
    subset_events / event_count AS subset_share
FROM (SELECT *, item_id IN (SELECT item_id FROM product_subset) AS inside FROM events)
GROUP BY event_day, event_hour, behavior_type
"""

CATEGORY_CONFLICTS = """
WITH logged AS (
    SELECT item_id, item_category, count(*) AS n, min(event_time) AS first_seen,
        max(event_time) AS last_seen
    FROM behavior_log GROUP BY ALL
),
offered AS (SELECT item_id, item_category, count(*) AS n FROM product_subset GROUP BY ALL)
SELECT item_id, item_category, coalesce(logged.n, 0) AS log_rows,
    coalesce(offered.n, 0) AS subset_rows, first_seen, last_seen
FROM logged FULL JOIN offered USING (item_id, item_category)
QUALIFY count(*) OVER (PARTITION BY item_id) > 1
"""

USER_VERDICTS = f"""
WITH {LOG_EVENTS}
SELECT user_id, {BEHAVIOR_COUNTS}, count(DISTINCT item_id) AS distinct_items,
    count(DISTINCT event_day)::INT AS active_days,
    CASE WHEN browses <= 50000 THEN 'ordinary' WHEN buys < 50 THEN 'crawler' ELSE 'heavy_buyer' END
        AS verdict
FROM events GROUP BY user_id
"""

CRAWLER_LIMIT_EFFECTS = f"""
WITH users AS (
    SELECT user_id, {BEHAVIOR_COUNTS}, count(*) AS events, count(DISTINCT item_id) AS pairs
    FROM behavior_log GROUP BY user_id
),
limits AS (
    SELECT browse_limit, unnest([10, 50, 250]) AS buy_limit
    FROM (SELECT unnest([500, 5000, 50000, 500000]) AS browse_limit)
)
SELECT browse_limit, buy_limit, count(user_id) AS users_dropped,
    coalesce(sum(events), 0)::BIGINT AS events_dropped,
    coalesce(sum(buys), 0)::BIGINT AS buys_dropped,
    coalesce(sum(pairs), 0)::BIGINT AS pairs_dropped,
    {share("events_dropped", "(SELECT count(*) FROM behavior_log)")} AS event_share
FROM limits LEFT JOIN users ON browses > browse_limit AND buys < buy_limit
GROUP BY browse_limit, buy_limit
"""

"""DuckDB reference queries for the expected output of the sample jobs."""

from buycast.plans.shop_sql import (
    CLEAN_EVENTS,
    LOG_EVENTS,
    GROUND_TRUTH,
    label_days,
    samples,
    share,
)

SUPERVISED_SET = f"WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {samples()} SELECT * FROM samples"

_CASES = f"""{LOG_EVENTS}, {CLEAN_EVENTS}, {label_days("2024-12-17")},
cases AS (
    SELECT *, EXISTS (
        SELECT 1 FROM clean e
        WHERE e.user_id = c.user_id AND e.item_id = c.item_id
          AND e.event_day = c.label_day + 1 AND e.behavior_type = 4
    )::INT AS label
    FROM (
        SELECT user_id, item_id, label_day, min(label_day - event_day)::INT AS idle_days,
            arg_max(behavior_type, (event_day, behavior_type)) AS top_behavior
        FROM clean JOIN label_days ON event_day BETWEEN label_day - 19 AND label_day
        GROUP BY ALL
    ) c
)"""

RECENT_SAMPLES = f"""
WITH {_CASES}
SELECT user_id, item_id, label_day, idle_days, label FROM cases WHERE idle_days < 10
"""

CLASS_BALANCE = f"""
SELECT label_day, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    negatives / nullif(positives, 0) AS negatives_per_positive,
    CASE WHEN negatives = 0 THEN 1 ELSE least(1, 50 * positives / negatives) END AS keep_rate
FROM ({SUPERVISED_SET}) GROUP BY ROLLUP (label_day)
"""

BAG_BALANCE = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {samples()}
SELECT bag::INT AS bag, count(label) AS sample_count, count(*) FILTER (label = 1) AS positives,
    count(DISTINCT item_id) AS distinct_items, count(DISTINCT user_id) AS distinct_users,
    {share("sample_count", "(SELECT count(*) FROM samples)")} AS sample_share
FROM range(5) bags(bag) LEFT JOIN samples ON (item_id % 5 + 5) % 5 = bag
GROUP BY bag
"""

RECALL_CEILINGS = f"""
WITH {_CASES}, {GROUND_TRUTH},
grid AS (SELECT label_day, unnest([1, 2, 3, 5, 10, 20]) AS span_days FROM label_days),
offered AS (SELECT * FROM cases WHERE item_id IN (SELECT item_id FROM product_subset)),
counts AS (
    SELECT g.label_day, span_days, count(label) AS candidates,
        (SELECT count(*) FROM truth t WHERE t.label_day = g.label_day) AS actual,
        count(*) FILTER (label = 1) AS reachable
    FROM grid g LEFT JOIN offered o ON o.label_day = g.label_day AND idle_days < span_days
    GROUP BY g.label_day, span_days
)
SELECT *, {share("reachable", "actual")} AS recall_ceiling FROM counts
"""

BUY_RATES = f"""
WITH {_CASES}
SELECT idle_days, top_behavior, count(*) AS case_count, count(*) FILTER (label = 1) AS positives,
    avg(label) AS buy_rate
FROM cases GROUP BY ALL
"""

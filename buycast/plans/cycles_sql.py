"""DuckDB reference queries for the interest cycle jobs."""

from buycast.plans.shop_sql import BEHAVIOR_COUNTS, CLEAN_EVENTS, LOG_EVENTS


def _cycles_cte(source: str) -> str:
    return f"""cycles AS (
    SELECT user_id, item_id, min(item_category) AS item_category,
        (min(event_day) FILTER (behavior_type = 4) - min(event_day))::INT AS cycle_days
    FROM {source} GROUP BY user_id, item_id HAVING bool_or(behavior_type = 4)
)"""


ITEM_CYCLES = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {_cycles_cte("clean")}
SELECT item_id, count(*) AS buyers, count(*) FILTER (cycle_days = 0) AS same_day_buyers,
    avg(cycle_days) AS mean_days, max(cycle_days) AS max_days
FROM cycles GROUP BY item_id
"""

CATEGORY_CYCLES = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {_cycles_cte("clean")}
SELECT item_category, count(*) AS cycles, avg(cycle_days) AS mean_days,
    list(cycle_days ORDER BY cycle_days)[(count(*) + 1) // 2] AS median_days,
    list(cycle_days ORDER BY cycle_days)[(9 * count(*) + 9) // 10] AS p90_days
FROM cycles GROUP BY item_category
"""

ADAPTIVE_COUNTS = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS},
observed AS (SELECT * FROM clean WHERE event_day <= DATE '2024-12-18'),
{_cycles_cte("observed")},
spans AS (SELECT item_id, ceil(avg(cycle_days))::INT + 1 AS span FROM cycles GROUP BY item_id)
SELECT user_id, item_id, coalesce(span, 10) AS span_days, {BEHAVIOR_COUNTS}
FROM observed LEFT JOIN spans USING (item_id)
WHERE item_id IN (SELECT item_id FROM product_subset)
  AND event_day > DATE '2024-12-18' - coalesce(span, 10)
GROUP BY user_id, item_id, span HAVING max(event_day) = DATE '2024-12-18'
"""

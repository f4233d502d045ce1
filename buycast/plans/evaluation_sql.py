"""DuckDB reference queries for the evaluation jobs."""

from buycast.plans.shop_sql import (
    CLEAN_EVENTS,
    LOG_AND_UPDATE_EVENTS,
    LOG_EVENTS,
    PRECISION_RECALL_F1,
    GROUND_TRUTH,
    label_days,
)

_OUTCOMES = f"""{LOG_AND_UPDATE_EVENTS}, {GROUND_TRUTH},
runs AS (SELECT DISTINCT run_name, predict_day FROM submitted_pairs),
guesses AS (
    SELECT DISTINCT *, true AS guessed FROM submitted_pairs
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
outcomes AS (
    SELECT *
    FROM guesses FULL JOIN (SELECT *, true AS bought FROM runs JOIN truth USING (predict_day))
        USING (run_name, predict_day, user_id, item_id)
)"""

RUN_SCORES = f"""
WITH {_OUTCOMES}
SELECT run_name, predict_day, count(guessed) AS predicted, count(bought) AS actual,
    count(*) FILTER (guessed AND bought) AS hits, {PRECISION_RECALL_F1}
FROM runs LEFT JOIN outcomes USING (run_name, predict_day) GROUP BY run_name, predict_day
"""

CATEGORY_ERRORS = f"""
WITH {_OUTCOMES},
items AS (SELECT item_id, min(item_category) AS item_category FROM product_subset GROUP BY item_id)
SELECT run_name, item_category, count(*) FILTER (guessed AND bought) AS hits,
    count(*) FILTER (bought IS NULL) AS wrong, count(*) FILTER (guessed IS NULL) AS missed,
    2 * hits / (2 * hits + wrong + missed) AS f1_score
FROM outcomes LEFT JOIN items USING (item_id) GROUP BY run_name, item_category
"""

CART_RULE_SCORES = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {GROUND_TRUTH}, {label_days("2024-12-17")},
carts AS (
    SELECT DISTINCT user_id, item_id, event_day AS label_day, true AS guessed FROM clean c
    WHERE behavior_type = 3 AND item_id IN (SELECT item_id FROM product_subset) AND NOT EXISTS (
        SELECT 1 FROM clean b
        WHERE b.behavior_type = 4 AND b.user_id = c.user_id AND b.item_id = c.item_id
          AND b.event_day = c.event_day AND b.event_hour >= c.event_hour
    )
),
outcomes AS (SELECT * FROM carts FULL JOIN truth USING (user_id, item_id, label_day))
SELECT label_day, count(guessed) AS predicted, count(predict_day) AS actual,
    count(predict_day) FILTER (guessed) AS hits, {PRECISION_RECALL_F1}
FROM label_days LEFT JOIN outcomes USING (label_day) GROUP BY label_day
"""

"""DuckDB reference queries for the expected output of the score list jobs."""

from buycast.plans.shop_sql import LOG_EVENTS, PRECISION_RECALL_F1, GROUND_TRUTH

_RANKED = """ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, label_day ORDER BY score DESC, user_id, item_id
    ) AS pair_rank
    FROM (
        SELECT model_name, label_day, user_id, item_id, max(score) AS score
        FROM model_scores WHERE NOT isnan(score) GROUP BY ALL
    )
)"""

_LABELLED = f"""{LOG_EVENTS}, {GROUND_TRUTH}, {_RANKED},
judged AS (
    SELECT r.*, predict_day IS NOT NULL AS bought,
        (SELECT count(*) FROM truth t WHERE t.label_day = r.label_day) AS actual
    FROM ranked r LEFT JOIN truth USING (label_day, user_id, item_id)
)"""

TOP_PAIRS = f"WITH {_RANKED} SELECT * FROM ranked WHERE pair_rank <= 35000"

VOTED_PAIRS = f"""
SELECT label_day, user_id, item_id, count(*)::INT AS votes, min(pair_rank) AS best_rank,
    list(pair_rank ORDER BY pair_rank)[3] AS third_rank
FROM ({TOP_PAIRS}) GROUP BY ALL HAVING count(*) >= 3
"""

VOTE_SWEEP = f"""
WITH {_LABELLED},
votes AS (
    SELECT label_day, user_id, item_id, bought, actual, cutoff,
        count(*) FILTER (pair_rank <= cutoff) AS votes
    FROM (SELECT *, unnest([100, 1000, 10000, 35000, 100000]) AS cutoff FROM judged) GROUP BY ALL
)
SELECT label_day, cutoff, min_votes, count(*) FILTER (votes >= min_votes) AS predicted, actual,
    count(*) FILTER (votes >= min_votes AND bought) AS hits, {PRECISION_RECALL_F1}
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS min_votes FROM votes)
GROUP BY label_day, cutoff, min_votes, actual
"""

LIST_OVERLAPS = f"""
WITH {_RANKED},
tops AS (
    SELECT * FROM (SELECT *, unnest([100, 1000, 35000]) AS cutoff FROM ranked)
    WHERE pair_rank <= cutoff
),
sizes AS (SELECT label_day, cutoff, model_name, count(*) AS size FROM tops GROUP BY ALL),
shared AS (
    SELECT label_day, cutoff, a.model_name AS model_a, b.model_name AS model_b, count(*) AS common
    FROM tops a JOIN tops b USING (label_day, cutoff, user_id, item_id) GROUP BY ALL
)
SELECT label_day, cutoff, model_a, model_b, coalesce(common, 0) AS in_both,
    total - in_both AS in_either, in_both / in_either AS jaccard
FROM (
    SELECT label_day, cutoff, a.model_name AS model_a, b.model_name AS model_b,
        a.size + b.size AS total
    FROM sizes a JOIN sizes b USING (label_day, cutoff) WHERE a.model_name < b.model_name
) LEFT JOIN shared USING (label_day, cutoff, model_a, model_b)
"""

LIST_QUALITY = f"""
WITH {_LABELLED},
beaten AS (
    SELECT *, count(*) FILTER (NOT bought) OVER (PARTITION BY model_name, label_day ORDER BY score)
        - count(*) FILTER (NOT bought) OVER (PARTITION BY model_name, label_day, score) / 2 AS wins
    FROM judged
)
SELECT model_name, label_day, count(*) AS listed, count(*) FILTER (bought) AS positives,
    count(*) FILTER (bought AND pair_rank <= 35000) AS hits, actual,
    2 * hits / (least(listed, 35000) + actual) AS f1_score,
    sum(wins) FILTER (bought) / nullif(positives * (listed - positives), 0) AS roc_auc
FROM beaten GROUP BY model_name, label_day, actual
"""

BEST_CUTOFFS = f"""
WITH {_LABELLED},
heads AS (
    SELECT *, count(*) FILTER (bought) OVER (PARTITION BY model_name, label_day ORDER BY pair_rank)
        AS hits
    FROM judged
)
SELECT model_name, label_day, pair_rank AS best_cutoff, hits, actual, score AS cutoff_score,
    2 * hits / (pair_rank + actual) AS f1_score
FROM heads
QUALIFY row_number() OVER (PARTITION BY model_name, label_day ORDER BY f1_score DESC, pair_rank) = 1
"""

SCORE_THRESHOLDS = f"""
WITH {_RANKED},
thresholds AS (
    SELECT model_name, label_day, cutoff, count(*) AS listed,
        min(score) FILTER (pair_rank <= cutoff) AS threshold
    FROM (SELECT *, unnest([100, 1000, 35000]) AS cutoff FROM ranked) GROUP BY ALL
)
SELECT thresholds.*, count(*) FILTER (score >= threshold) AS admitted
FROM thresholds JOIN ranked USING (model_name, label_day) GROUP BY ALL
"""

SCORE_BANDS = f"""
WITH {LOG_EVENTS}, {_RANKED},
buys AS (
    SELECT DISTINCT user_id, item_id, event_day - 1 AS label_day, true AS bought
    FROM events WHERE behavior_type = 4
)
SELECT model_name, label_day,
    len([edge FOR edge IN [1e-3, 3e-3, 1e-2, 3e-2, 1e-1, 3e-1] IF score >= edge])::INT AS band,
    count(*) AS listed, count(bought) AS positives, avg(score) AS mean_score,
    positives / listed AS buy_rate
FROM ranked LEFT JOIN buys USING (label_day, user_id, item_id) GROUP BY 1, 2, 3
"""

"""DuckDB reference queries for the expected output of the feature matrix jobs."""

from collections.abc import Callable

from buycast.plans.features_sql import (
    ENTITY_KEYS,
    WINDOW_DAYS,
    feature_formulas,
    lookback_query,
)
from buycast.plans.shop_sql import CLEAN_EVENTS, LOG_EVENTS, label_days, samples, share


def _standard_array(prefix: str) -> str:
    return f"[{', '.join(feature_formulas(prefix))}]::DOUBLE[] AS {prefix}_features"


def _ratio_arrays(prefix: str) -> str:
    return ", ".join(
        f"[{', '.join(share(f'{behavior}_{days}d', f'buy_{days}d') for days in WINDOW_DAYS)}]"
        f" AS {prefix}_{behavior}_per_buy"
        for behavior in ("browse", "fav", "cart")
    )


def _feature_joins(
    build_columns: Callable[[str], str] = _standard_array,
    source: str = "clean",
    within: str = "",
) -> str:
    return "\n".join(
        f"""LEFT JOIN (
    SELECT {join_keys}{within}, label_day, {build_columns(prefix)}
    FROM ({lookback_query(join_keys + within, feature_formulas(prefix), source)})
) USING ({join_keys}{within}, label_day)""" for prefix, join_keys in ENTITY_KEYS.items()
    )


def _candidate_matrix(seen_within: int) -> str:
    return f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, label_days AS (SELECT DATE '2024-12-18' AS label_day),
candidates AS (
    SELECT user_id, item_id, label_day,
        first(item_category ORDER BY event_day DESC, item_category) AS item_category
    FROM clean JOIN label_days ON label_day - event_day BETWEEN 0 AND {seen_within - 1}
    WHERE item_id IN (SELECT item_id FROM product_subset)
    GROUP BY user_id, item_id, label_day
)
SELECT * EXCLUDE (label_day) FROM candidates {_feature_joins()}
"""


_SAMPLES = f"{LOG_EVENTS}, {CLEAN_EVENTS}, {label_days('2024-12-17')}, {samples()}"

FEATURE_MATRIX = f"WITH {_SAMPLES} SELECT * FROM samples {_feature_joins()}"

CONVERSION_RATIOS = f"""
WITH {_SAMPLES}
SELECT * EXCLUDE (label) FROM samples {_feature_joins(_ratio_arrays)}
"""

BAG_LOCAL_MATRIX = f"""
WITH {_SAMPLES}, bagged AS (SELECT *, ((item_id % 5 + 5) % 5)::INT AS bag FROM clean)
SELECT * FROM (SELECT *, ((item_id % 5 + 5) % 5)::INT AS bag FROM samples)
{_feature_joins(source="bagged", within=", bag")}
"""

_FEATURE_NAMES = [
    f"{prefix}_{name}" for prefix in ENTITY_KEYS for name in feature_formulas(prefix)
]

_CELLS = f"""unnest({_FEATURE_NAMES}) AS feature,
    unnest(u_features || i_features || c_features || ui_features || uc_features) AS cell"""

FEATURE_PROFILE = f"""
WITH cells AS (SELECT label, {_CELLS} FROM ({FEATURE_MATRIX}))
SELECT feature, count(cell) AS sample_count, count(*) FILTER (cell = 0) AS zero_count,
    avg(cell) AS mean_value, stddev_pop(cell) AS std_value, max(cell) AS max_value,
    CASE WHEN min(cell) < max(cell) AND min(label) < max(label) THEN corr(cell, label) END
        AS label_corr
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""

MEAN_SHIFTS = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}, {label_days("2024-12-18")}, {samples(last_day="2024-12-18")},
cells AS (
    SELECT label_day = DATE '2024-12-18' AS recent, {_CELLS} FROM samples {_feature_joins()}
)
SELECT feature, avg(cell) FILTER (NOT recent) AS earlier_mean,
    avg(cell) FILTER (recent) AS recent_mean,
    CASE WHEN min(cell) < max(cell) THEN (recent_mean - earlier_mean) / stddev_pop(cell) END
        AS shift
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""

INFERENCE_SET = _candidate_matrix(seen_within=1)
RECENT_INFERENCE_SET = _candidate_matrix(seen_within=10)

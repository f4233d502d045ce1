"""DuckDB reference queries for the expected output of the ingest jobs."""

from buycast.plans.shop_sql import CLEAN_EVENTS, LOG_EVENTS

_PARSED_LINES = """judged AS (
    SELECT *, CASE
        WHEN raw_line IS NULL OR trim(raw_line, ' ' || chr(13)) = '' THEN 'blank'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN regexp_full_match(f[1], '[uU][sS][eE][rR]_[iI][dD]') THEN 'header'
        WHEN NOT regexp_full_match(concat_ws(',', f[1], f[2], f[5], ''), '([0-9]{1,18},){3}')
            THEN 'bad_id'
        WHEN f[3] NOT IN ('1', '2', '3', '4') THEN 'bad_behavior'
        WHEN starts_with(f[6], '0000') OR NOT regexp_matches(f[6], '^[0-9]{4}-')
          OR strftime(try_strptime(f[6], '%Y-%m-%d %H'), '%m-%d %H') IS DISTINCT FROM f[6][6:]
            THEN 'bad_time'
        ELSE 'valid' END AS outcome
    FROM (
        SELECT *, [trim(piece, ' ' || chr(13)) FOR piece IN string_split(raw_line, ',')] AS f
        FROM behavior_lines
    )
)"""

VALID_EVENTS = f"""
WITH {_PARSED_LINES}
SELECT line_id, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::INT AS behavior_type,
    nullif(f[4], '') AS user_geohash, f[5]::BIGINT AS item_category,
    strptime(f[6], '%Y-%m-%d %H') AS event_time, event_time::DATE AS event_day
FROM judged WHERE outcome = 'valid'
"""

LINE_OUTCOMES = f"""
WITH {_PARSED_LINES}
SELECT file_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id
FROM judged GROUP BY ALL
"""

SUBSET_ITEMS = """
SELECT item_id, min(item_category) AS item_category, count(DISTINCT item_category) AS categories,
    count(*) AS source_rows, count(DISTINCT item_geohash) FILTER (item_geohash <> '') AS places
FROM product_subset GROUP BY item_id
"""

CLEAN_LOG = f"""
WITH {LOG_EVENTS}, {CLEAN_EVENTS}
SELECT user_id, item_id, item_category, behavior_type, event_day, event_hour FROM clean
"""

_INPUT_COLUMNS = {
    "behavior_log": "user_id item_id behavior_type user_geohash item_category event_time".split(),
    "product_subset": "item_id item_geohash item_category".split(),
}

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        count(*) AS total_rows, count({column}) AS filled_rows FROM {table}"""
    for table, columns in _INPUT_COLUMNS.items()
    for position, column in enumerate(columns)
)

DENSE_TABLES = f"""
SELECT table_name,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (dense), '') AS kept_columns,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (NOT dense), '')
        AS dropped_columns,
    max(total_rows) AS written_rows
FROM (SELECT *, 10 * filled_rows >= 3 * total_rows AS dense FROM ({COLUMN_COMPLETENESS}))
GROUP BY table_name
"""

LOOKBACK_EVENTS = f"""
WITH {LOG_EVENTS}
SELECT user_id, item_id, item_category,
    CASE behavior_type WHEN 1 THEN 'browse' WHEN 2 THEN 'fav' WHEN 3 THEN 'cart' WHEN 4 THEN 'buy'
        END AS behavior_name,
    event_day, event_hour, (DATE '2024-12-18' - event_day)::INT AS days_before
FROM events WHERE event_day BETWEEN DATE '2024-12-08' AND DATE '2024-12-17'
"""

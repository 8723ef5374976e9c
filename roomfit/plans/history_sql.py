"""DuckDB SQL stating what the edit-log queries return.

Views: ``room_history``.  The diff entry may be an object or a JSON string
holding one; the SQL unwraps the string form before reading ``old``/``new``.
"""

EDITS_CTE = r"""
WITH parsed AS (
    SELECT id, data_id, p_day,
        CASE WHEN diff IS NOT NULL AND json_valid(diff) THEN json_extract(diff, '$.private_id') END AS e
    FROM room_history
    WHERE p_day >= DATE '2023-12-15' AND table_name = 'rooms'
),
entries AS (
    SELECT id, data_id, p_day,
        CASE WHEN json_type(e) <> 'VARCHAR' THEN e
             WHEN json_valid(json_extract_string(e, '$')) THEN CAST(json_extract_string(e, '$') AS JSON) END AS o
    FROM parsed WHERE e IS NOT NULL AND json_type(e) <> 'NULL'
),
edits AS (
    SELECT id, data_id, p_day,
        CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.old') <> 'NULL' THEN json_extract_string(o, '$.old') END AS old,
        CASE WHEN json_type(o) = 'OBJECT' AND json_type(o, '$.new') <> 'NULL' THEN json_extract_string(o, '$.new') END AS new
    FROM entries
)
"""

CHANGE_INTERVALS_SQL = EDITS_CTE + """
, numbered AS (
    SELECT *, coalesce(old, new) AS value, old IS NULL AS is_open,
        floor((row_number() OVER (PARTITION BY data_id, coalesce(old, new) ORDER BY p_day, id) + 1) / 2) AS pair
    FROM edits
),
ended AS (
    SELECT *, lead(CASE WHEN NOT is_open THEN p_day END) OVER (PARTITION BY data_id, value, pair ORDER BY id) AS end_date
    FROM numbered
)
SELECT data_id AS room_data_id, value AS private_id, p_day AS start_date, end_date FROM ended WHERE is_open
"""

CHANGE_INTERVALS_ADJACENT_SQL = EDITS_CTE + """
, events AS (
    SELECT id, data_id, p_day, old AS value, 0 AS kind FROM edits WHERE old IS NOT NULL
    UNION ALL
    SELECT id, data_id, p_day, new AS value, 1 AS kind FROM edits WHERE new IS NOT NULL
),
nexted AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(p_day) OVER w AS next_day
    FROM events WINDOW w AS (PARTITION BY data_id, value ORDER BY p_day, id, kind)
)
SELECT data_id AS room_data_id, value AS private_id, p_day AS start_date,
    CASE WHEN next_kind = 0 THEN next_day END AS end_date
FROM nexted WHERE kind = 1
"""

PRIVATE_ID_AS_OF_SQL = f"""
SELECT DISTINCT room_data_id, private_id FROM ({CHANGE_INTERVALS_SQL}) i
WHERE private_id IS NOT NULL AND start_date <= DATE '2024-01-31' AND (end_date IS NULL OR end_date > DATE '2024-01-31')
"""

INTERVAL_SUMMARY_SQL = f"""
SELECT room_data_id, count(*) AS intervals, count(*) FILTER (WHERE end_date IS NULL) AS open_ended,
    coalesce(sum(date_diff('day', start_date, end_date)), 0) AS closed_days,
    count(DISTINCT private_id) AS distinct_values
FROM ({CHANGE_INTERVALS_SQL}) i GROUP BY room_data_id
"""

CHANGE_LOG_FIELD_COUNTS_SQL = """
WITH k AS (
    SELECT p_day,
        CASE WHEN diff IS NOT NULL AND json_valid(diff) AND json_type(diff) = 'OBJECT'
             THEN list_distinct(json_keys(diff)) END AS keys
    FROM room_history
)
SELECT p_day, field, count(*) AS edits FROM (
    SELECT p_day, unnest(keys) AS field FROM k WHERE keys IS NOT NULL
    UNION ALL
    SELECT p_day, NULL FROM k WHERE keys IS NULL
) GROUP BY p_day, field
"""

CHANGE_LOG_QUARANTINE_SQL = """
SELECT id, data_id, table_name, diff, p_day,
    CASE WHEN diff IS NULL THEN 'null_diff' ELSE 'malformed' END AS reason
FROM room_history
WHERE diff IS NULL OR NOT json_valid(diff) OR json_type(diff) <> 'OBJECT'
"""

CHANGE_LOG_DEDUPE_SQL = "SELECT DISTINCT id, data_id, table_name, diff, p_day FROM room_history"

PRICE_CHANGE_EVENTS_SQL = """
WITH p AS (
    SELECT DISTINCT id, data_id, p_day, json_extract(diff, '$.price') AS e
    FROM room_history
    WHERE table_name = 'rooms' AND diff IS NOT NULL AND json_valid(diff) AND json_type(diff) = 'OBJECT'
)
SELECT id, data_id, p_day,
    TRY_CAST(json_extract_string(e, '$.old') AS DECIMAL(12,2)) AS old_price,
    TRY_CAST(json_extract_string(e, '$.new') AS DECIMAL(12,2)) AS new_price
FROM p WHERE e IS NOT NULL AND json_type(e) <> 'NULL'
"""

LATE_LOG_ROWS_SQL = """
WITH d AS (SELECT DISTINCT id, data_id, p_day FROM room_history),
m AS (
    SELECT *, max(p_day) OVER (PARTITION BY data_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_day
    FROM d
)
SELECT id, data_id, p_day, max_prior_day FROM m WHERE max_prior_day > p_day
"""

STATUS_PERIODS_SQL = """
WITH edits AS (
    SELECT DISTINCT ON (id) id, data_id, p_day, json_extract(diff, '$.status') AS e
    FROM room_history
    WHERE table_name = 'rooms' AND json_valid(diff) AND json_type(diff) = 'OBJECT'
      AND json_type(diff, '$.status') <> 'NULL'
), changes AS (
    SELECT id, data_id, p_day,
        CASE WHEN json_type(e) = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$') AS JSON) ELSE e END AS o
    FROM edits
), periods AS (
    SELECT data_id AS room_data_id,
        CASE WHEN json_type(o, '$.new') <> 'NULL' THEN json_extract_string(o, '$.new') END AS status,
        p_day AS start_date,
        lead(p_day) OVER (PARTITION BY data_id ORDER BY p_day, id) AS end_date
    FROM changes
)
SELECT room_data_id, status, start_date, end_date FROM periods WHERE status IS NOT NULL
"""

PRICE_PERIODS_SQL = STATUS_PERIODS_SQL.replace("status", "price")

-- Expected rows of the hot_keys query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
per_key AS (SELECT key, count(*) AS events FROM clean GROUP BY key)
SELECT key, events, CAST(events AS DOUBLE) / (SELECT count(*) FROM clean) AS share
FROM per_key
WHERE events >= 0.01 * (SELECT count(*) FROM clean)

-- Expected rows of the fixed_windows query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
)
SELECT event_id, key, event_ms, event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms,
       event_ms - ((event_ms % 100000) + 100000) % 100000 + 100000 AS window_end_ms
FROM clean

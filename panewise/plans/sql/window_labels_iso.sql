-- Expected rows of the window_label query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
)
SELECT DISTINCT key, event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms,
       '[' || strftime(make_timestamp((event_ms - ((event_ms % 100000) + 100000) % 100000) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ')
       || '..' || strftime(make_timestamp((event_ms - ((event_ms % 100000) + 100000) % 100000 + 100000) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ')
       || ')' AS window_label
FROM clean

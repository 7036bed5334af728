-- Expected rows of the clean_table_loads query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, event_ms, arrival_ms, log_offset, payload,
           event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
), loads AS (
    SELECT arrival_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS n, count(*) FILTER (event_ms IS NULL) AS rejected,
           count(*) FILTER (event_ms IS NOT NULL) AS timed, count(DISTINCT log_offset) FILTER (event_ms IS NOT NULL) AS offsets
    FROM event_arrivals GROUP BY 1
), added AS (
    SELECT arrival_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS new_events FROM clean GROUP BY 1
)
SELECT hour_start_ms, n AS rows, rejected, timed - offsets AS copies, coalesce(new_events, 0) AS new_events,
       offsets - coalesce(new_events, 0) AS redeliveries, sum(coalesce(new_events, 0)) OVER (ORDER BY hour_start_ms) AS table_events
FROM loads LEFT JOIN added USING (hour_start_ms)

-- Expected rows of the session_windows query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
starts AS (
    SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, event_id) IS NULL
                     OR event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, event_id) >= 5000
                   THEN 1 ELSE 0 END AS is_start
    FROM clean
),
sessions AS (
    SELECT *, sum(is_start) OVER (PARTITION BY key ORDER BY event_ms, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM starts
),
bounds AS (
    SELECT key, session_no, min(event_ms) AS session_start_ms, max(event_ms) + 5000 AS session_end_ms,
           count(*) AS events, min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
    FROM sessions GROUP BY key, session_no
)
SELECT s.event_id, s.key, s.event_ms, b.session_start_ms, b.session_end_ms
FROM sessions s JOIN bounds b ON s.key IS NOT DISTINCT FROM b.key AND s.session_no = b.session_no

-- Expected rows of the session_gap_sweep query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
diffs AS (
    SELECT event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, event_id) AS d FROM clean
),
gaps AS (
    SELECT * FROM (VALUES (1000), (2000), (5000), (10000), (30000), (60000), (300000)) t(gap_ms)
)
SELECT CAST(g.gap_ms AS BIGINT) AS gap_ms,
       (SELECT count(*) FROM diffs WHERE d IS NULL OR d >= g.gap_ms) AS sessions,
       (SELECT count(*) FROM diffs) AS events,
       CASE WHEN (SELECT count(*) FROM diffs WHERE d IS NULL OR d >= g.gap_ms) = 0 THEN 0.0
            ELSE CAST((SELECT count(*) FROM diffs) AS DOUBLE)
                 / (SELECT count(*) FROM diffs WHERE d IS NULL OR d >= g.gap_ms) END AS mean_events
FROM gaps g

-- Expected rows of the stream_session_counts query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
step_max AS (
    SELECT at_ms, max(watermark_ms) AS watermark_ms
    FROM watermark_steps WHERE at_ms IS NOT NULL GROUP BY at_ms
),
eff AS (
    -- Effective watermark: running maximum of the logged estimates.
    SELECT at_ms, watermark_ms,
           max(watermark_ms) OVER (ORDER BY at_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_ms
    FROM step_max
),
reach AS (
    -- First step time at which each effective value is reached.
    SELECT effective_ms, min(at_ms) AS at_ms FROM eff WHERE effective_ms IS NOT NULL GROUP BY effective_ms
),
flagged AS (
    SELECT c.*, e.effective_ms AS wm
    FROM clean c ASOF LEFT JOIN eff e ON c.arrival_ms >= e.at_ms
),
admitted AS (
    SELECT * FROM flagged WHERE wm IS NULL OR wm < event_ms + 5000 + 864000000
),
starts AS (
    SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, event_id) IS NULL
                     OR event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms, event_id) >= 5000
                   THEN 1 ELSE 0 END AS is_start
    FROM admitted
),
sessions AS (
    SELECT *, sum(is_start) OVER (PARTITION BY key ORDER BY event_ms, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM starts
)
SELECT key, min(event_ms) AS session_start_ms, max(event_ms) + 5000 AS session_end_ms, count(*) AS events
FROM sessions GROUP BY key, session_no

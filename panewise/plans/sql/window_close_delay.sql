-- Expected rows of the pane_latency query, stated in DuckDB SQL.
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
ws AS (
    SELECT DISTINCT event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms FROM clean
)
SELECT w.window_start_ms, w.window_start_ms + 100000 AS window_end_ms, r.at_ms AS close_at_ms,
       r.at_ms - (w.window_start_ms + 100000) AS wait_ms
FROM ws w ASOF JOIN reach r ON w.window_start_ms + 100000 <= r.effective_ms

-- Expected rows of the dropped_rows_dead_letter query, stated in DuckDB SQL.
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
ranked AS (
    SELECT log_offset, event_id, arrival_ms,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ms, log_offset) AS n
    FROM event_arrivals WHERE event_ms IS NOT NULL
)
SELECT log_offset, event_id, arrival_ms, 'null_event_ms' AS reason
FROM event_arrivals WHERE event_ms IS NULL
UNION ALL
SELECT log_offset, event_id, arrival_ms, 'repeated_delivery' AS reason FROM ranked WHERE n > 1
UNION ALL
SELECT log_offset, event_id, arrival_ms, 'expired' AS reason FROM flagged
WHERE wm >= event_ms - ((event_ms % 100000) + 100000) % 100000 + 100000 + 864000000

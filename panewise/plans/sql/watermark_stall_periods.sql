-- Expected rows of the watermark_stalls query, stated in DuckDB SQL.
WITH step_max AS (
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
runs AS (
    SELECT effective_ms, min(at_ms) AS start_at_ms, max(at_ms) AS last_at_ms
    FROM eff WHERE effective_ms IS NOT NULL GROUP BY effective_ms
),
bounded AS (
    SELECT start_at_ms, coalesce(lead(start_at_ms) OVER (ORDER BY start_at_ms), last_at_ms) AS end_at_ms,
           effective_ms AS watermark_ms
    FROM runs
)
SELECT start_at_ms, end_at_ms, watermark_ms, end_at_ms - start_at_ms AS duration_ms
FROM bounded WHERE end_at_ms - start_at_ms >= 60000

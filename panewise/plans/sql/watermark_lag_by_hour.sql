-- Expected rows of the watermark_lag_series query, stated in DuckDB SQL.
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
lagged AS (
    SELECT DISTINCT s.at_ms, s.watermark_ms, e.effective_ms
    FROM watermark_steps s JOIN eff e ON s.at_ms = e.at_ms
    WHERE e.effective_ms IS NOT NULL
)
SELECT at_ms - ((at_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, count(*) AS steps,
       min(at_ms - effective_ms) AS min_lag_ms, max(at_ms - effective_ms) AS max_lag_ms,
       avg(at_ms - effective_ms) AS mean_lag_ms
FROM lagged GROUP BY 1

-- Expected rows of the validate_watermarks query, stated in DuckDB SQL.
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
pairs AS (
    SELECT at_ms, watermark_ms, count(*) AS copies FROM watermark_steps GROUP BY at_ms, watermark_ms
),
prior AS (
    SELECT at_ms, max(watermark_ms) OVER (ORDER BY at_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ms
    FROM step_max
)
SELECT p.at_ms, p.watermark_ms, p.copies, e.effective_ms,
       CASE WHEN p.watermark_ms IS NULL THEN 'no_estimate'
            WHEN p.watermark_ms < pr.prior_ms THEN 'regressed' ELSE 'ok' END AS status
FROM pairs p LEFT JOIN eff e ON p.at_ms = e.at_ms LEFT JOIN prior pr ON p.at_ms = pr.at_ms

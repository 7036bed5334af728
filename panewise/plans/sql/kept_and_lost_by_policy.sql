-- Expected rows of the policy_comparison query, stated in DuckDB SQL.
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
)
SELECT p.policy_id, p.policy_name, (SELECT count(*) FROM flagged) AS ingested,
       (SELECT count(*) FROM flagged f WHERE NOT coalesce(f.wm >= CASE WHEN p.window_kind = 'fixed'
            THEN f.event_ms - ((f.event_ms % p.size_ms) + p.size_ms) % p.size_ms + p.size_ms
            ELSE f.event_ms + p.size_ms END + p.allowed_lateness_ms, false)) AS kept,
       (SELECT count(*) FROM flagged f WHERE f.wm >= CASE WHEN p.window_kind = 'fixed'
            THEN f.event_ms - ((f.event_ms % p.size_ms) + p.size_ms) % p.size_ms + p.size_ms
            ELSE f.event_ms + p.size_ms END + p.allowed_lateness_ms) AS lost
FROM window_policies p

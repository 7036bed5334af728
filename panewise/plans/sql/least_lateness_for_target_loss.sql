-- Expected rows of the minimal_lateness_search query, stated in DuckDB SQL.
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
behind AS (
    SELECT wm - (event_ms - ((event_ms % 100000) + 100000) % 100000 + 100000) AS b FROM flagged WHERE wm IS NOT NULL
),
total AS (SELECT count(*) AS ingested FROM flagged),
candidates AS (
    -- Loss changes only just after a whole number of seconds behind.
    SELECT 0 AS lateness_ms UNION
    SELECT (b // 1000 + 1) * 1000 FROM behind WHERE b >= 0
),
losses AS (
    SELECT c.lateness_ms, (SELECT count(*) FROM behind WHERE b >= c.lateness_ms) AS lost FROM candidates c
)
SELECT CAST(min(lateness_ms) AS BIGINT) AS lateness_ms, any_value(t.ingested) AS ingested,
       CAST(arg_min(lost, lateness_ms) AS BIGINT) AS lost
FROM losses, total t
WHERE lost <= floor(0.001 * t.ingested)

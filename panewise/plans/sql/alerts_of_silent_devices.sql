-- Expected rows of the silent_device_alerts query, stated in DuckDB SQL.
WITH clean AS (
    SELECT DISTINCT ON (event_id) event_id, key, event_ms, arrival_ms
    FROM event_arrivals WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
times AS (
    SELECT key, event_ms, min(arrival_ms) AS first_ms FROM clean WHERE key IS NOT NULL GROUP BY key, event_ms
),
steps AS (
    SELECT at_ms, max(max(watermark_ms)) OVER (ORDER BY at_ms) AS effective_ms
    FROM watermark_steps WHERE at_ms IS NOT NULL GROUP BY at_ms
),
reached AS (
    SELECT effective_ms, min(at_ms) AS at_ms FROM steps WHERE effective_ms IS NOT NULL GROUP BY effective_ms
),
followed AS (
    SELECT key, event_ms, first_ms, min(first_ms) OVER (
        PARTITION BY key ORDER BY event_ms RANGE BETWEEN 1 FOLLOWING AND 599999 FOLLOWING) AS next_ms
    FROM times
),
timed AS (
    SELECT f.*, r.at_ms AS alerted_at_ms
    FROM followed f ASOF JOIN reached r ON f.event_ms + 600000 <= r.effective_ms
)
SELECT key, event_ms AS silent_since_ms, alerted_at_ms, next_ms AS withdrawn_at_ms
FROM timed WHERE first_ms < alerted_at_ms AND (next_ms IS NULL OR next_ms >= alerted_at_ms)

-- Expected rows of the dedupe_redeliveries query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
deliveries AS (
    SELECT event_id, count(*) AS deliveries FROM event_arrivals WHERE event_ms IS NOT NULL GROUP BY event_id
)
SELECT c.event_id, c.key, c.type, c.event_ms, c.tagged_late, c.arrival_ms, c.log_offset, d.deliveries
FROM clean c JOIN deliveries d USING (event_id)

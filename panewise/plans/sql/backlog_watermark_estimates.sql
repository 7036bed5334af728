-- Expected rows of the backlog_watermark query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
backlog AS (SELECT * FROM clean WHERE NOT tagged_late),
by_arrival AS (
    SELECT event_id, arrival_ms, row_number() OVER (ORDER BY arrival_ms, event_id) AS seen FROM backlog
),
by_time AS (
    SELECT event_ms, row_number() OVER (ORDER BY event_ms, event_id) AS seen FROM backlog
)
SELECT a.event_id, a.arrival_ms, a.seen, t.event_ms AS watermark_ms
FROM by_arrival a JOIN by_time t USING (seen)

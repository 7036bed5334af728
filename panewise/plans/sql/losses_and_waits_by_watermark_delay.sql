-- Expected rows of the watermark_delay_choice query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, event_ms, arrival_ms, log_offset, payload,
           event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
), newest AS (
    SELECT arrival_ms AS at_ms, max(max(event_ms)) OVER (ORDER BY arrival_ms) AS newest_ms FROM clean GROUP BY arrival_ms
), settings AS (
    SELECT unnest([0, 10000, 60000, 600000, 3600000, 21600000])::BIGINT AS delay_ms
), reached AS (
    SELECT newest_ms, min(at_ms) AS at_ms FROM newest GROUP BY newest_ms
), ends AS (
    SELECT delay_ms, window_start_ms, window_start_ms + 100000 + delay_ms AS goal
    FROM settings CROSS JOIN (SELECT DISTINCT window_start_ms FROM clean)
), closed AS (
    SELECT delay_ms, window_start_ms, at_ms AS close_ms, at_ms - window_start_ms - 100000 AS wait
    FROM ends ASOF LEFT JOIN reached ON goal <= newest_ms
), waits AS (
    SELECT delay_ms, count(close_ms) AS closed_windows, quantile_disc(wait, 0.5) AS median_wait_ms FROM closed GROUP BY 1
)
SELECT c.delay_ms, count(*) AS events, count(*) FILTER (e.arrival_ms > c.close_ms) AS lost,
       any_value(w.closed_windows) AS closed_windows, any_value(w.median_wait_ms) AS median_wait_ms
FROM clean e JOIN closed c USING (window_start_ms) JOIN waits w ON w.delay_ms = c.delay_ms
GROUP BY 1

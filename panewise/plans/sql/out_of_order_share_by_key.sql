-- Expected rows of the out_of_order_rate query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
prior AS (
    SELECT key, event_ms,
           max(event_ms) OVER (PARTITION BY key ORDER BY arrival_ms, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM clean
)
SELECT key, count(*) AS events, count(*) FILTER (WHERE event_ms < max_before) AS out_of_order,
       CAST(count(*) FILTER (WHERE event_ms < max_before) AS DOUBLE) / count(*) AS share
FROM prior GROUP BY key

-- Expected rows of the validate_arrivals query, stated in DuckDB SQL.
WITH ranked AS (
    SELECT log_offset, event_id, arrival_ms,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ms, log_offset) AS n
    FROM event_arrivals WHERE event_ms IS NOT NULL
)
SELECT log_offset, event_id, arrival_ms, 'null_event_ms' AS reason
FROM event_arrivals WHERE event_ms IS NULL
UNION ALL
SELECT log_offset, event_id, arrival_ms, 'repeated_delivery' AS reason FROM ranked WHERE n > 1

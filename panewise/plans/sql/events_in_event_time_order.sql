-- Expected rows of the order_events query, stated in DuckDB SQL.
WITH firsts AS (
    SELECT DISTINCT ON (event_id) event_id, key, event_ms FROM event_arrivals ORDER BY event_id, arrival_ms, log_offset
),
ordered AS (
    SELECT key, event_id, event_ms,
           row_number() OVER (PARTITION BY key ORDER BY event_ms ASC NULLS FIRST, event_id) AS position,
           lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms ASC NULLS FIRST, event_id) AS prev_ms
    FROM firsts
)
SELECT key, event_id, event_ms, position,
       CASE WHEN event_ms - prev_ms IS NOT NULL
            THEN CAST(least(greatest(event_ms - prev_ms, -2147483648), 2147483647) AS INTEGER) END AS diff_ms
FROM ordered

-- Expected rows of the count_ingested query, stated in DuckDB SQL.
SELECT key, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN event_ms IS NOT NULL THEN event_id END) AS events_with_time
FROM event_arrivals GROUP BY key

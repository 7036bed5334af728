-- Expected rows of the event_local_time query, stated in DuckDB SQL.
SELECT DISTINCT ON (event_id) event_id, event_ms,
       CASE WHEN event_ms IS NULL THEN NULL ELSE make_timestamp(event_ms * 1000) END AS local_time
FROM event_arrivals ORDER BY event_id, arrival_ms, log_offset

-- Expected rows of the keyed_events query, stated in DuckDB SQL.
SELECT event_id, key, type, make_timestamp(event_ms * 1000) AS event_time, event_ms, arrival_ms, log_offset
FROM event_arrivals WHERE event_ms IS NOT NULL

-- Expected rows of the window_temperature_sums query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, event_ms, arrival_ms, log_offset, payload,
           event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
), eff AS (
    -- Effective watermark: running maximum of the logged estimates.
    SELECT at_ms, max(watermark_ms) OVER (ORDER BY at_ms) AS wm
    FROM watermark_steps WHERE at_ms IS NOT NULL
), marks AS (
    SELECT at_ms, max(wm) AS wm FROM eff GROUP BY at_ms
), read AS (
    SELECT clean.*, wm, CASE WHEN json_type(try_cast(payload AS JSON), '$.temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                             THEN (try_cast(payload AS JSON) ->> '$.temp_c')::DOUBLE END AS reading
    FROM clean ASOF LEFT JOIN marks ON arrival_ms >= at_ms
)
SELECT key, window_start_ms, count(*) AS events, count(reading) AS readings, sum(reading) AS temp_sum, avg(reading) AS temp_mean
FROM read
WHERE wm IS NULL OR wm < window_start_ms + 100000 + 864000000
GROUP BY 1, 2

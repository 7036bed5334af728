-- Expected rows of the stream_change_files query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, arrival_ms, event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
), marks AS (
    SELECT at_ms, max(max(watermark_ms)) OVER (ORDER BY at_ms) AS wm FROM watermark_steps WHERE at_ms IS NOT NULL GROUP BY at_ms
), gained AS (
    SELECT key, window_start_ms, arrival_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS n
    FROM clean ASOF LEFT JOIN marks ON arrival_ms >= at_ms
    WHERE wm IS NULL OR wm < window_start_ms + 100000 + 864000000
    GROUP BY 1, 2, 3
), lines AS (
    SELECT *, sum(n) OVER (PARTITION BY key, window_start_ms ORDER BY hour_start_ms) AS total,
           CAST(make_timestamp((window_start_ms + 99999) * 1000) AS DATE) AS day
    FROM gained
)
SELECT day, hour_start_ms, 1 AS files, count(*) AS lines, count(DISTINCT key) + max((key IS NULL)::INT) AS keys, sum(total)::BIGINT AS total_events
FROM lines GROUP BY 1, 2

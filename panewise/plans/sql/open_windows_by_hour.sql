-- Expected rows of the open_window_state query, stated in DuckDB SQL.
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
), settings AS (
    SELECT unnest([0, 3600000, 86400000, 864000000])::BIGINT AS lateness_ms
), hours AS (
    SELECT DISTINCT arrival_ms // 3600000 * 3600000 AS hour_start_ms, hour_start_ms + 3599999 AS at_end FROM clean
), admitted AS (
    SELECT lateness_ms, key, window_start_ms, arrival_ms
    FROM clean ASOF LEFT JOIN marks ON arrival_ms >= at_ms CROSS JOIN settings
    WHERE wm IS NULL OR wm < window_start_ms + 100000 + lateness_ms
), judged AS (
    SELECT hour_start_ms, at_end, wm FROM hours ASOF LEFT JOIN marks ON at_end >= at_ms
)
SELECT s.lateness_ms, j.hour_start_ms, count(DISTINCT (a.key, a.window_start_ms)) FILTER (a.arrival_ms IS NOT NULL) AS open_windows,
       count(a.arrival_ms) AS held_events
FROM settings s CROSS JOIN judged j
LEFT JOIN admitted a ON a.lateness_ms = s.lateness_ms AND a.arrival_ms <= j.at_end
     AND (j.wm IS NULL OR j.wm < a.window_start_ms + 100000 + s.lateness_ms)
GROUP BY 1, 2

-- Expected rows of the closing_panes query, stated in DuckDB SQL.
WITH clean AS (
    -- First delivery of each event id among rows with an event time.
    SELECT DISTINCT ON (event_id) event_id, key, type, event_ms, tagged_late, arrival_ms, log_offset
    FROM event_arrivals
    WHERE event_ms IS NOT NULL
    ORDER BY event_id, arrival_ms, log_offset
),
step_max AS (
    SELECT at_ms, max(watermark_ms) AS watermark_ms
    FROM watermark_steps WHERE at_ms IS NOT NULL GROUP BY at_ms
),
eff AS (
    -- Effective watermark: running maximum of the logged estimates.
    SELECT at_ms, watermark_ms,
           max(watermark_ms) OVER (ORDER BY at_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_ms
    FROM step_max
),
reach AS (
    -- First step time at which each effective value is reached.
    SELECT effective_ms, min(at_ms) AS at_ms FROM eff WHERE effective_ms IS NOT NULL GROUP BY effective_ms
),
win AS (
    SELECT c.*, c.event_ms - ((c.event_ms % 100000) + 100000) % 100000 AS window_start_ms
    FROM clean c
),
ends AS (SELECT DISTINCT window_start_ms FROM win),
close_steps AS (
    SELECT e.window_start_ms, r.at_ms AS close_at_ms
    FROM ends e ASOF LEFT JOIN reach r ON e.window_start_ms + 100000 <= r.effective_ms
),
expire_steps AS (
    SELECT e.window_start_ms, r.at_ms AS expire_at_ms
    FROM ends e ASOF LEFT JOIN reach r ON e.window_start_ms + 100000 + 864000000 <= r.effective_ms
),
wev AS (
    SELECT w.*, w.window_start_ms + 100000 AS window_end_ms, cs.close_at_ms, xs.expire_at_ms,
           (xs.expire_at_ms IS NULL OR w.arrival_ms < xs.expire_at_ms) AS admitted
    FROM win w JOIN close_steps cs USING (window_start_ms) JOIN expire_steps xs USING (window_start_ms)
),
ranked AS (
    SELECT key, window_start_ms, event_id, arrival_ms, close_at_ms, expire_at_ms,
           row_number() OVER (PARTITION BY key, window_start_ms ORDER BY arrival_ms, event_id) AS rn
    FROM wev WHERE admitted
),
count_panes AS (
    SELECT key, window_start_ms, CAST(CASE WHEN rn = 3 THEN 1 WHEN rn = 13 THEN 2 WHEN rn >= 28 AND (rn - 28) % 15 = 0 THEN 3 + (rn - 28) // 15 END AS INTEGER) AS pane_index, event_id AS fired_event_id,
           arrival_ms AS fired_at_ms, rn AS pane_size, close_at_ms, expire_at_ms
    FROM ranked WHERE CASE WHEN rn = 3 THEN 1 WHEN rn = 13 THEN 2 WHEN rn >= 28 AND (rn - 28) % 15 = 0 THEN 3 + (rn - 28) // 15 END IS NOT NULL
),
totals AS (
    SELECT key, window_start_ms, any_value(close_at_ms) AS close_at_ms, any_value(expire_at_ms) AS expire_at_ms,
           count(*) AS total
    FROM ranked GROUP BY key, window_start_ms
),
last_pos AS (
    SELECT t.*, coalesce((SELECT max(pane_size) FROM count_panes c
                          WHERE c.key IS NOT DISTINCT FROM t.key AND c.window_start_ms = t.window_start_ms), 0) AS last_position,
           coalesce((SELECT max(pane_index) FROM count_panes c
                          WHERE c.key IS NOT DISTINCT FROM t.key AND c.window_start_ms = t.window_start_ms), 0) AS last_index
    FROM totals t
),
closing AS (
    SELECT key, window_start_ms, CAST(last_index + 1 AS INTEGER) AS pane_index, expire_at_ms AS fired_at_ms,
           total AS pane_size, total - last_position AS new_rows, close_at_ms, expire_at_ms
    FROM last_pos WHERE total > last_position
),
all_panes AS (
    SELECT key, window_start_ms, pane_index, fired_at_ms, 1 AS phase, fired_event_id AS tie, pane_size,
           pane_size - CASE WHEN pane_index = 1 THEN 0 WHEN pane_index = 2 THEN 3 ELSE 13 + 15 * (pane_index - 3) END AS new_rows,
           CASE WHEN close_at_ms IS NULL OR fired_at_ms < close_at_ms THEN 'EARLY' ELSE 'LATE' END AS timing,
           false AS is_last
    FROM count_panes
    UNION ALL
    SELECT key, window_start_ms, pane_index, fired_at_ms, 0 AS phase, NULL AS tie, pane_size, new_rows,
           CASE WHEN close_at_ms IS NOT DISTINCT FROM expire_at_ms THEN 'ON_TIME' ELSE 'LATE' END AS timing,
           true AS is_last
    FROM closing
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY coalesce(fired_at_ms, 9223372036854775807), phase, tie,
                                 key NULLS FIRST, window_start_ms) AS firing_index
    FROM all_panes
)
SELECT key, window_start_ms, fired_at_ms, pane_size, new_rows FROM closing

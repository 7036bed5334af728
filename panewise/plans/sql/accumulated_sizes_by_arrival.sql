-- Expected rows of the accumulating_panes query, stated in DuckDB SQL.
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
arr AS (
    SELECT key, window_start_ms, any_value(close_at_ms) AS close_at_ms, any_value(expire_at_ms) AS expire_at_ms,
           arrival_ms, count(*) AS new_rows, max(event_id) AS last_event_id
    FROM wev WHERE admitted
    GROUP BY key, window_start_ms, arrival_ms
),
acc AS (
    SELECT *, sum(new_rows) OVER (PARTITION BY key, window_start_ms ORDER BY arrival_ms
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pane_size
    FROM arr
)
SELECT key, window_start_ms, arrival_ms, new_rows, pane_size FROM acc

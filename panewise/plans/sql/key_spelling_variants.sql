-- Expected rows of the key_variants query, stated in DuckDB SQL.
WITH raw AS (
    SELECT DISTINCT key, lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) AS normalized_key
    FROM event_arrivals WHERE key IS NOT NULL
),
groups AS (
    SELECT normalized_key, count(*) AS variants, list_sort(list(key)) AS raw_keys
    FROM raw GROUP BY normalized_key HAVING count(*) >= 2
)
SELECT g.normalized_key, g.variants, g.raw_keys,
       (SELECT count(DISTINCT a.event_id) FROM event_arrivals a JOIN raw r ON a.key = r.key
        WHERE r.normalized_key = g.normalized_key) AS events
FROM groups g

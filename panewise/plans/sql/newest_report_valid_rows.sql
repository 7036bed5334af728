-- Expected rows of the inspect_latest_report query, stated in DuckDB SQL.
WITH newest AS (
    SELECT run_dir, arg_max(file_name, (modified_at, file_name)) AS file_name
    FROM report_lines GROUP BY run_dir
),
latest AS (
    SELECT l.* FROM report_lines l JOIN newest n USING (run_dir, file_name)
),
cleaned AS (
    SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS t FROM latest
),
fields AS (
    SELECT *, string_split(t, ',') AS f FROM cleaned
),
parsed AS (
    SELECT run_dir, file_name, line_no, line, t,
           CASE WHEN t = '' THEN 'empty'
                WHEN starts_with(t, 'triggers,') THEN 'header'
                WHEN len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND starts_with(f[2], '[') AND ends_with(f[2], ')')
                     AND lower(f[3]) IN ('true', 'false') AND lower(f[4]) IN ('true', 'false')
                     AND f[5] IN ('EARLY', 'ON_TIME', 'LATE')
                     AND regexp_full_match(f[6], '[+-]?[0-9]+') AND regexp_full_match(f[7], '[+-]?[0-9]+')
                     AND regexp_full_match(f[8], '[+-]?[0-9]+') THEN 'valid'
                ELSE 'malformed' END AS status,
           f
    FROM fields
),
valid AS (
    SELECT run_dir, file_name, line_no, CAST(f[1] AS BIGINT) AS triggers, f[2] AS "window",
           lower(f[3]) = 'true' AS is_first, lower(f[4]) = 'true' AS is_last, f[5] AS timing,
           CAST(f[6] AS BIGINT) AS n_before, CAST(f[7] AS BIGINT) AS n_after, CAST(f[8] AS BIGINT) AS n
    FROM parsed WHERE status = 'valid'
)
SELECT * FROM valid

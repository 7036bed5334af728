-- Expected rows of the parse_report_lines query, stated in DuckDB SQL.
WITH cleaned AS (
    SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS t FROM report_lines
),
fields AS (SELECT *, string_split(t, ',') AS f FROM cleaned),
parsed AS (
    SELECT run_dir, file_name, line_no, f,
           CASE WHEN t = '' THEN 'empty'
                WHEN starts_with(t, 'triggers,') THEN 'header'
                WHEN len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND starts_with(f[2], '[') AND ends_with(f[2], ')')
                     AND lower(f[3]) IN ('true', 'false') AND lower(f[4]) IN ('true', 'false')
                     AND f[5] IN ('EARLY', 'ON_TIME', 'LATE')
                     AND regexp_full_match(f[6], '[+-]?[0-9]+') AND regexp_full_match(f[7], '[+-]?[0-9]+')
                     AND regexp_full_match(f[8], '[+-]?[0-9]+') THEN 'valid'
                ELSE 'malformed' END AS status
    FROM fields
)
SELECT run_dir, file_name, line_no, status,
       CASE WHEN status = 'valid' THEN CAST(f[1] AS BIGINT) END AS triggers,
       CASE WHEN status = 'valid' THEN f[5] END AS timing,
       CASE WHEN status = 'valid' THEN CAST(f[8] AS BIGINT) END AS n
FROM parsed

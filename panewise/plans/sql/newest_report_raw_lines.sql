-- Expected rows of the read_latest_report query, stated in DuckDB SQL.
WITH newest AS (
    SELECT run_dir, arg_max(file_name, (modified_at, file_name)) AS file_name
    FROM report_lines GROUP BY run_dir
)
SELECT l.run_dir, l.file_name, l.modified_at, l.line_no, l.line
FROM report_lines l JOIN newest n USING (run_dir, file_name)

"""Reading back earlier pane-report runs.

A run folder holds daily report files; the newest file of a run (greatest
modification time, ties to the greatest file name) is the one a viewer
shows.  Lines may carry a header, carriage returns, empty or cut-off lines
and junk; they are classified before being parsed into the eight report
columns.  The newest file is picked with an aggregate per run and a join,
never by collecting file listings on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.report_text import clean_line, parsed_line, window_day

PARSED_COLUMNS = ["triggers", "window", "is_first", "is_last", "timing", "n_before", "n_after", "n"]


def newest_files(lines: DataFrame) -> DataFrame:
    """One row per run: its newest file."""
    g = lines.groupBy("run_dir").agg(F.max(F.struct("modified_at", "file_name")).alias("__newest"))
    return g.select("run_dir", F.col("__newest.file_name").alias("file_name"))


def latest_report_lines(lines: DataFrame) -> DataFrame:
    """Raw lines of each run's newest file, unchanged."""
    return lines.join(newest_files(lines), ["run_dir", "file_name"], "left_semi").select(
        "run_dir", "file_name", "modified_at", "line_no", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and parsed fields."""
    return lines.withColumn("__p", parsed_line(clean_line("line"))).select(
        "run_dir", "file_name", "modified_at", "line_no", "line", "__p.*")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.select("run_dir", "file_name", "line_no", "status", "triggers", "timing", "n")


def inspect_latest_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows of each run's newest file, and its malformed non-empty
    lines set aside (run_dir, file_name, line_no, line)."""
    c = classify_lines(latest_report_lines(lines))
    valid = c.filter(F.col("status") == "valid").select("run_dir", "file_name", "line_no", *PARSED_COLUMNS)
    malformed = c.filter(F.col("status") == "malformed").select("run_dir", "file_name", "line_no", "line")
    return valid, malformed


def report_drop_check(lines: DataFrame) -> DataFrame:
    """Per run: the last valid line of the newest file and whether it shows
    fewer emitted than ingested events."""
    valid, _ = inspect_latest_report(lines)
    g = valid.groupBy("run_dir").agg(F.max(F.struct("triggers", "line_no", "n_before", "n_after")).alias("__l"))
    dropped = F.col("__l.n_before") - F.col("__l.n_after")
    return g.select("run_dir", F.col("__l.triggers").alias("last_trigger"),
                    F.col("__l.n_before").alias("n_before"), F.col("__l.n_after").alias("n_after"),
                    dropped.alias("dropped"), (dropped > 0).alias("has_drop"))


def report_run_summary(lines: DataFrame) -> DataFrame:
    """Per run: files, lines, newest file, and the newest file's valid and
    malformed lines with the split of valid lines by timing."""
    per_run = lines.groupBy("run_dir").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("modified_at", "file_name")).alias("__newest"))
    c = classify_lines(latest_report_lines(lines))
    st = c.groupBy("run_dir").agg(
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("timing") == "EARLY", 1)).alias("early"),
        F.count(F.when(F.col("timing") == "ON_TIME", 1)).alias("on_time"),
        F.count(F.when(F.col("timing") == "LATE", 1)).alias("late"))
    out = per_run.join(st, "run_dir", "left")
    return out.select("run_dir", "files", "lines", F.col("__newest.file_name").alias("newest_file"),
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                        ["valid", "malformed", "early", "on_time", "late"]])


def daily_report_batches(lines: DataFrame, batch_size: int = 60) -> DataFrame:
    """Valid lines of each run's newest file, re-windowed by the UTC day of
    their window and cut into batches of ``batch_size`` lines per run and
    day (ordered by triggers, then line number)."""
    valid, _ = inspect_latest_report(lines)
    d = valid.withColumn("day", window_day(F.col("window")))
    w = Window.partitionBy("run_dir", "day").orderBy("triggers", "line_no")
    return d.select("run_dir", "line_no", "triggers", "day",
                    ((F.row_number().over(w) - 1) / batch_size).cast("int").alias("batch"))

"""Jobs that write pane reports and inspect earlier report runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.labels import pane_csv_line, utc_wall_clock
from panewise.operators import report_runs
from panewise.operators.scan import running_aggregate
from panewise.plans.common import KEEP_LATE, SESSION_STAGED_COUNT, clean_events
from panewise.plans.pane_jobs import policy_report
from panewise.session import fresh_dir, save_table
from panewise.sources.report_files import read_report_text, write_report_text, written_batches
from panewise.sources.tables import read_report_lines

BATCH_LINES = 60


def run_read_latest_report(spark: SparkSession, root: str) -> DataFrame:
    return report_runs.latest_report_lines(read_report_lines(spark, root))


def run_parse_report_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Classify every report line; write the malformed ones to a table of
    their own."""
    lines = report_runs.classify_lines(read_report_lines(spark, root))
    save_table(lines.filter("status = 'malformed'").select("run_dir", "file_name", "line_no", "line"), folder, "malformed-lines")
    return report_runs.parse_report_lines(read_report_lines(spark, root))


def run_inspect_latest_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The rows of each run's newest report; its malformed lines are written
    to a table of their own."""
    valid, malformed = report_runs.inspect_latest_report(read_report_lines(spark, root))
    save_table(malformed, folder, "malformed-latest-lines")
    return valid


def run_report_drop_check(spark: SparkSession, root: str) -> DataFrame:
    return report_runs.report_drop_check(read_report_lines(spark, root))


def run_report_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return report_runs.report_run_summary(read_report_lines(spark, root))


def run_daily_report_batches(spark: SparkSession, root: str) -> DataFrame:
    return report_runs.daily_report_batches(read_report_lines(spark, root), BATCH_LINES)


def daily_batches(report: DataFrame, batch_lines: int = BATCH_LINES) -> DataFrame:
    """Report rows with the UTC day of their window end (minus 1 ms) and
    their batch of ``batch_lines`` within the day, in firing order.  The
    position within a day is a bucketed running count, so a busy day is
    not numbered in one task."""
    end = F.regexp_extract("window_label", r"\.\.(.*)\)$", 1)
    day = F.to_date(utc_wall_clock(F.unix_millis(F.to_timestamp(end)) - 1))
    d = report.withColumn("day", day).withColumn("__one", F.lit(1).cast("long"))
    d = running_aggregate(d, ["day"], ["firing_index"], (F.col("firing_index") / 100_000).cast("long"),
                          "__one", "__pos")
    return d.withColumn("batch", ((F.col("__pos") - 1) / batch_lines).cast("int")).drop("__one", "__pos")


def write_pane_report(spark: SparkSession, report: DataFrame, out_root: str | None = None,
                      run_time: dt.datetime | None = None) -> str:
    """Write report rows as headerless text under ``out_root/<run time>``
    and return the run folder."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    stamp = run_time.strftime("%Y-%m-%dT%H:%M:%S.") + f"{run_time.microsecond // 1000:03d}Z"
    root = out_root or fresh_dir(spark, "pane-reports")
    run_dir = f"{root.rstrip('/')}/{stamp}"
    lines = daily_batches(report).select("day", "batch", "firing_index", pane_csv_line().alias("line"))
    write_report_text(lines, run_dir)
    return run_dir


def run_write_pane_report(spark: SparkSession, root: str, policy_id: int = KEEP_LATE,
                          out_root: str | None = None) -> DataFrame:
    """Write a policy's pane report and return the written lines."""
    run_dir = write_pane_report(spark, policy_report(spark, root, policy_id), out_root)
    return read_report_text(spark, run_dir)


def run_written_report_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the keep-late policy's report; list what each day's and batch's
    file holds."""
    return written_batches(spark, write_pane_report(spark, policy_report(spark, root, KEEP_LATE), out_root))


def run_windowed_report_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The end-to-end report job: 5 s sessions with staged counts, the
    report written as daily text batches, and an audit of events ingested
    against distinct events emitted (the last line's n_before / n_after)."""
    report = policy_report(spark, root, SESSION_STAGED_COUNT)
    run_dir = write_pane_report(spark, report, out_root)
    written = read_report_text(spark, run_dir)
    valid = report_runs.classify_lines(written).filter(F.col("status") == "valid")
    ingested = clean_events(spark, root).count()
    last = valid.agg(F.count(F.lit(1)).alias("lines"),
                     F.max(F.struct("triggers", "n_before", "n_after")).alias("__l"))
    return last.select(F.lit(run_dir).alias("run_dir"), "lines", F.lit(ingested).cast("long").alias("ingested"),
                       F.col("__l.n_before").alias("n_before"), F.col("__l.n_after").alias("n_after"),
                       (F.lit(ingested) - F.col("__l.n_after")).alias("lost"))

"""Jobs that compare arrivals with the watermark: lateness, loss audits,
lateness tuning and checks of the watermark log itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.labels import utc_wall_clock
from panewise.operators import analytics, lateness, sizing, watermark
from panewise.operators.readings import window_sums
from panewise.plans.common import (KEEP_LATE, TEN_DAYS_MS, clean_events, load_policy, policy_rows,
                                   watermark_index)
from panewise.session import save_table
from panewise.sources.tables import read_arrivals, read_watermarks

LATENESS_SETTINGS_MS = [0, 60_000, 600_000, 3_600_000, 21_600_000, 86_400_000, 864_000_000]


def run_flag_late(spark: SparkSession, root: str) -> DataFrame:
    return lateness.flag_late(clean_events(spark, root), watermark_index(spark, root))


def run_drop_expired(spark: SparkSession, root: str, policy_id: int = KEEP_LATE) -> DataFrame:
    p = load_policy(spark, root, policy_id)
    if p.window_kind != "fixed":
        raise ValueError("drop_expired applies to fixed-window policies")
    return lateness.drop_expired(clean_events(spark, root), watermark_index(spark, root),
                                 p.size_ms, p.allowed_lateness_ms)


def run_late_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ingested, emitted and lost events per key under 10 s windows without
    allowed lateness."""
    return lateness.late_loss_audit(clean_events(spark, root), watermark_index(spark, root), 10_000, 0)


def run_lost_event_list(spark: SparkSession, root: str) -> DataFrame:
    return lateness.lost_events(clean_events(spark, root), watermark_index(spark, root), 10_000, 0)


def run_window_loss_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """End-to-end batch job: 10 s windows without lateness, events kept and
    lost per key and window.  The result is written as a table partitioned
    by the UTC day of the window start, the rows without an event time as one
    of their own; the overall audit (ingested = kept + lost) is checked before
    returning."""
    save_table(read_arrivals(spark, root).filter("event_ms IS NULL"), folder, "rows-without-time")
    report = lateness.window_loss(clean_events(spark, root), watermark_index(spark, root), 10_000, 0)
    day = F.to_date(utc_wall_clock("window_start_ms"))
    written = save_table(report.withColumn("window_day", day), folder, "window-loss", "window_day")
    audit = written.agg(F.sum("ingested").alias("i"), F.sum("kept").alias("k"), F.sum("lost").alias("l")).first()
    if audit["i"] is not None and audit["i"] != audit["k"] + audit["l"]:
        raise AssertionError("window loss audit: ingested != kept + lost")
    return written.select("key", "window_start_ms", "window_end_ms", "ingested", "kept", "lost")


def run_lateness_sweep(spark: SparkSession, root: str) -> DataFrame:
    return lateness.lateness_sweep(clean_events(spark, root), watermark_index(spark, root),
                                   LATENESS_SETTINGS_MS)


def run_minimal_lateness_search(spark: SparkSession, root: str) -> DataFrame:
    return lateness.minimal_lateness(clean_events(spark, root), watermark_index(spark, root))


def run_policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    policies = [p.__dict__ for p in policy_rows(spark, root)]
    return lateness.policy_losses(clean_events(spark, root), watermark_index(spark, root), policies)


def run_late_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_label_agreement(clean_events(spark, root), watermark_index(spark, root))


def run_late_rate_by_key_hour(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_rate_by_key_hour(clean_events(spark, root), watermark_index(spark, root))


def run_top_late_keys(spark: SparkSession, root: str) -> DataFrame:
    return lateness.top_late_keys(clean_events(spark, root), watermark_index(spark, root))


def run_dropped_rows_dead_letter(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the rows that no window counts to a table of their own."""
    arrivals = read_arrivals(spark, root)
    c = clean_events(spark, root)
    dropped = lateness.dead_letter_rows(arrivals, c, watermark_index(spark, root), 100_000, TEN_DAYS_MS)
    return save_table(dropped, folder, "dropped-rows")


def run_pane_latency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pane_latency(clean_events(spark, root), watermark_index(spark, root))


def run_validate_watermarks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the effective watermark; return the check of each logged step."""
    steps = read_watermarks(spark, root)
    save_table(watermark.watermark_changes(steps), folder, "effective-watermark")
    return watermark.validate_watermarks(steps)


def run_watermark_lag_series(spark: SparkSession, root: str) -> DataFrame:
    return watermark.watermark_lag_series(read_watermarks(spark, root))


def run_watermark_stalls(spark: SparkSession, root: str) -> DataFrame:
    return watermark.watermark_stalls(read_watermarks(spark, root))


def run_open_window_state(spark: SparkSession, root: str) -> DataFrame:
    """State that 100 s windows need without lateness and with an hour, a day
    and ten days of it."""
    return sizing.open_window_state(clean_events(spark, root), watermark_index(spark, root), [0, 3_600_000, 86_400_000, TEN_DAYS_MS])


def run_watermark_delay_choice(spark: SparkSession, root: str) -> DataFrame:
    """Losses and waits of 100 s windows for watermark delays up to six hours."""
    return sizing.watermark_delay_choice(clean_events(spark, root), [0, 10_000, 60_000, 600_000, 3_600_000, 21_600_000])


def run_window_temperature_sums(spark: SparkSession, root: str) -> DataFrame:
    """The temperatures that devices report, per key and 100 s window."""
    sums = window_sums(read_arrivals(spark, root), watermark_index(spark, root), "temp_c")
    return sums.withColumnsRenamed({"sum": "temp_sum", "mean": "temp_mean"})

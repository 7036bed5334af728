"""Jobs that emit panes: single triggers, the standard policies, pane
members and the report counters of the staged-count panes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.labels import pane_csv_line, window_label
from panewise.operators import analytics, panes, report
from panewise.operators.lateness import with_fixed_window
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.sessions import session_policy_panes
from panewise.plans.common import (KEEP_LATE, SESSION_STAGED_COUNT, SESSION_WATERMARK, DROP_LATE,
                                   TEN_DAYS_MS, Policy, clean_events, load_policy, policy_rows,
                                   watermark_index)
from panewise.session import materialize

MINUTE_WINDOW_MS = 100_000


def _acc(spark: SparkSession, root: str, size_ms: int = MINUTE_WINDOW_MS, lateness_ms: int = TEN_DAYS_MS,
         with_ids: bool = False, reuse: bool = False) -> DataFrame:
    return panes.window_arrivals(clean_events(spark, root), watermark_index(spark, root), size_ms,
                                 lateness_ms, with_ids=with_ids, reuse=reuse)


def _written_events(spark: SparkSession, root: str) -> DataFrame:
    """The clean events, found once for several uses."""
    return materialize(clean_events(spark, root).select("event_id", "key", "event_ms", "arrival_ms"), "events")


def _closing_events(spark: SparkSession, root: str, size_ms: int = MINUTE_WINDOW_MS) -> DataFrame:
    """Clean events with their window and close_at (lateness plays no part)."""
    return with_fixed_window(clean_events(spark, root), watermark_index(spark, root), size_ms, 0)


def run_on_time_panes(spark: SparkSession, root: str) -> DataFrame:
    return panes.on_time_panes(_closing_events(spark, root))


def run_early_panes(spark: SparkSession, root: str, delay_ms: int = 5_000) -> DataFrame:
    return panes.early_panes(_acc(spark, root, lateness_ms=0), delay_ms)


def run_late_panes(spark: SparkSession, root: str) -> DataFrame:
    return panes.late_panes(_acc(spark, root))


def run_accumulating_panes(spark: SparkSession, root: str) -> DataFrame:
    return panes.accumulating_panes(_acc(spark, root))


def run_first_count_pane(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    c = panes.count_panes(_acc(spark, root, with_ids=True), panes.CountStages((n,)))
    return c.filter(F.col("pane_index") == 1).select(
        "key", "window_start_ms", "fired_event_id", "fired_at_ms", "pane_size")


def run_repeated_count_panes(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    c = panes.count_panes(_acc(spark, root, with_ids=True), panes.CountStages((n,)))
    return c.select("key", "window_start_ms", "pane_index", "fired_event_id", "fired_at_ms", "pane_size")


def _staged(spark: SparkSession, root: str) -> tuple[Policy, DataFrame]:
    p = load_policy(spark, root, SESSION_STAGED_COUNT)
    acc = _acc(spark, root, lateness_ms=p.allowed_lateness_ms, with_ids=True, reuse=True)
    return p, acc


def run_staged_count_panes(spark: SparkSession, root: str) -> DataFrame:
    p, acc = _staged(spark, root)
    c = panes.count_panes(acc, panes.CountStages(p.count_thresholds))
    return c.select("key", "window_start_ms", "pane_index", "fired_event_id", "fired_at_ms", "pane_size")


def run_closing_panes(spark: SparkSession, root: str) -> DataFrame:
    p, acc = _staged(spark, root)
    c = panes.closing_panes(acc, panes.CountStages(p.count_thresholds))
    return c.select("key", "window_start_ms", "fired_at_ms", "pane_size", "new_rows")


def staged_count_fixed_panes(spark: SparkSession, root: str, size_ms: int = MINUTE_WINDOW_MS, events: DataFrame | None = None) -> DataFrame:
    """Count panes (positions of policy 103's thresholds) and closing panes
    on fixed windows, with the columns that order them globally.  ``events``
    are the clean events, where the caller has them."""
    p = load_policy(spark, root, SESSION_STAGED_COUNT)
    return panes.fixed_policy_panes(events or clean_events(spark, root), watermark_index(spark, root), size_ms,
                                    p.allowed_lateness_ms, thresholds=p.count_thresholds,
                                    fires_on_time=False, fires_late=False)


def run_pane_flags(spark: SparkSession, root: str) -> DataFrame:
    return staged_count_fixed_panes(spark, root).select(
        "key", "window_start_ms", "pane_index", "is_first", "is_last")


def run_pane_timing(spark: SparkSession, root: str) -> DataFrame:
    return staged_count_fixed_panes(spark, root).select("key", "window_start_ms", "pane_index", "timing")


def run_firing_index(spark: SparkSession, root: str) -> DataFrame:
    r = report.firing_order(staged_count_fixed_panes(spark, root))
    return r.select("key", "window_start_ms", "pane_index", "firing_index")


def run_running_ingested(spark: SparkSession, root: str) -> DataFrame:
    events = _written_events(spark, root)
    r = report.report_counters(events, staged_count_fixed_panes(spark, root, events=events))
    return r.select("key", "window_start_ms", "pane_index", "firing_index", "n_before")


def run_running_emitted(spark: SparkSession, root: str) -> DataFrame:
    r = report.firing_order(staged_count_fixed_panes(spark, root))
    return r.select("key", "window_start_ms", "pane_index", "firing_index", "pane_size", "n_after")


def policy_panes(spark: SparkSession, root: str, policy: Policy) -> DataFrame:
    """All labelled panes of ``policy`` on the log (fixed or session)."""
    return _policy_panes(clean_events(spark, root), watermark_index(spark, root), policy)


def _policy_panes(c: DataFrame, idx: WatermarkIndex, policy: Policy) -> DataFrame:
    if policy.window_kind == "session":
        return session_policy_panes(c, idx, policy)
    return panes.fixed_policy_panes(c, idx, policy.size_ms, policy.allowed_lateness_ms,
                                    early_delay_ms=policy.early_delay_ms,
                                    thresholds=policy.count_thresholds,
                                    fires_on_time=policy.fires_on_time, fires_late=policy.fires_late)


def run_apply_policy(spark: SparkSession, root: str, policy_id: int = KEEP_LATE) -> DataFrame:
    p = load_policy(spark, root, policy_id)
    out = policy_panes(spark, root, p)
    return out.drop("phase", "tie_event_id")


def run_fixed_keep_late(spark: SparkSession, root: str) -> DataFrame:
    return policy_panes(spark, root, load_policy(spark, root, KEEP_LATE)).select(*panes.PANE_COLUMNS)


def run_fixed_drop_late(spark: SparkSession, root: str) -> DataFrame:
    return policy_panes(spark, root, load_policy(spark, root, DROP_LATE)).select(*panes.PANE_COLUMNS)


def run_session_staged_count(spark: SparkSession, root: str) -> DataFrame:
    return policy_panes(spark, root, load_policy(spark, root, SESSION_STAGED_COUNT)).drop(
        "phase", "tie_event_id")


def run_session_watermark(spark: SparkSession, root: str) -> DataFrame:
    return policy_panes(spark, root, load_policy(spark, root, SESSION_WATERMARK)).drop(
        "phase", "tie_event_id")


def run_session_pane_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per session policy and timing: panes, the events new in them and the
    sizes of their sessions."""
    events, index = _written_events(spark, root), watermark_index(spark, root)
    panes_of = [session_policy_panes(events, index, p).withColumn("policy_id", F.lit(p.policy_id).cast("long"))
                for p in policy_rows(spark, root) if p.window_kind == "session"]
    if not panes_of:
        return spark.createDataFrame([], "policy_id long, timing string, panes long, new_events long, pane_events long")
    return reduce(DataFrame.unionByName, panes_of).groupBy("policy_id", "timing").agg(
        F.count(F.lit(1)).alias("panes"), F.sum("new_rows").alias("new_events"), F.sum("pane_size").alias("pane_events"))


def policy_report(spark: SparkSession, root: str, policy_id: int = KEEP_LATE) -> DataFrame:
    """Eight-field report rows of a policy's panes, with key and window."""
    p = load_policy(spark, root, policy_id)
    events = _written_events(spark, root)
    pn = _policy_panes(events, watermark_index(spark, root), p)
    if "window_end_ms" not in pn.columns:
        pn = pn.withColumn("window_end_ms", F.col("window_start_ms") + p.size_ms)
    return report.pane_report(events, pn, by_event=p.window_kind == "session" or p.count_thresholds is not None)


def run_pane_report(spark: SparkSession, root: str, policy_id: int = KEEP_LATE) -> DataFrame:
    return policy_report(spark, root, policy_id)


def run_fixed_keep_late_report(spark: SparkSession, root: str) -> DataFrame:
    """The keep-late policy's panes of all keys in one firing order."""
    return policy_report(spark, root, KEEP_LATE).select("firing_index", "key", "window_start_ms", *report.REPORT_COLUMNS[1:])


def run_count_or_delay_panes(spark: SparkSession, root: str, count: int = 3, delay_ms: int = 5_000) -> DataFrame:
    """Early results after ``count`` new events or ``delay_ms``, whichever
    comes first; an on-time result and late corrections for ten days."""
    return panes.fixed_policy_panes(clean_events(spark, root), watermark_index(spark, root), MINUTE_WINDOW_MS, TEN_DAYS_MS,
                                    early_delay_ms=delay_ms, thresholds=[count]).select(*panes.PANE_COLUMNS[:7])


def run_pane_csv_line(spark: SparkSession, root: str, policy_id: int = KEEP_LATE) -> DataFrame:
    r = policy_report(spark, root, policy_id)
    return r.select("firing_index", pane_csv_line().alias("line"))


def run_pane_size(spark: SparkSession, root: str) -> DataFrame:
    """Final on-time pane size of each 10 s window without lateness."""
    on = panes.on_time_panes(_closing_events(spark, root, 10_000))
    return on.select("key", "window_start_ms", "pane_size")


def _members(spark: SparkSession, root: str) -> DataFrame:
    return analytics.on_time_members(_closing_events(spark, root))


def run_group_pane_events(spark: SparkSession, root: str) -> DataFrame:
    return analytics.group_pane_events(_members(spark, root))


def run_sorted_pane_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sorted_pane_times(_members(spark, root))


def run_aggregate_panes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.aggregate_panes(_members(spark, root))


def run_window_corrections(spark: SparkSession, root: str) -> DataFrame:
    return analytics.window_corrections(_acc(spark, root))


def run_first_result_latency(spark: SparkSession, root: str) -> DataFrame:
    p = load_policy(spark, root, KEEP_LATE)
    acc = _acc(spark, root, p.size_ms, p.allowed_lateness_ms)
    return analytics.first_result_latency(acc, p.early_delay_ms)


def run_window_label(spark: SparkSession, root: str, size_ms: int = MINUTE_WINDOW_MS) -> DataFrame:
    c = clean_events(spark, root)
    start = c["event_ms"] - F.pmod(c["event_ms"], F.lit(size_ms))
    w = c.select("key", start.alias("window_start_ms")).distinct()
    return w.withColumn("window_label", window_label(F.col("window_start_ms"),
                                                     F.col("window_start_ms") + size_ms))

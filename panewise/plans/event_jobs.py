"""Jobs over the raw log and its clean events: validation, de-duplication,
key diagnostics, ordering, window assignment and a stand-in generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import analytics, clean, windows
from panewise.plans.common import clean_events
from panewise.session import save_table
from panewise.sources.tables import read_arrivals


def run_keyed_events(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with an event time, with the key and a timestamp."""
    return clean.keyed_events(read_arrivals(spark, root))


def run_count_ingested(spark: SparkSession, root: str) -> DataFrame:
    return clean.count_ingested(read_arrivals(spark, root))


def run_validate_arrivals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the clean events, and beside them the rows that cannot enter
    windowing as they stand, with the reason; return the latter."""
    arrivals = read_arrivals(spark, root)
    save_table(clean.first_deliveries(arrivals), folder, "clean-events")
    return save_table(clean.rejected_rows(arrivals), folder, "rejected-rows")


def run_clock_skew_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.clock_skew_rows(clean_events(spark, root))


def run_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hot_keys(clean_events(spark, root))


def run_key_variants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.key_variants(read_arrivals(spark, root))


def run_event_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_fingerprint(read_arrivals(spark, root))


def run_order_events(spark: SparkSession, root: str) -> DataFrame:
    first = clean.first_deliveries(read_arrivals(spark, root), include_missing_time=True)
    return analytics.order_events(first)


def run_event_local_time(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    first = clean.first_deliveries(read_arrivals(spark, root), include_missing_time=True)
    return analytics.event_local_time(first, zone)


def run_fixed_windows(spark: SparkSession, root: str, size_ms: int = 100_000) -> DataFrame:
    return windows.fixed_windows(clean_events(spark, root), size_ms)


def run_session_windows(spark: SparkSession, root: str, gap_ms: int = 5_000) -> DataFrame:
    return windows.session_windows(clean_events(spark, root), gap_ms)


def run_final_sessions(spark: SparkSession, root: str, gap_ms: int = 5_000) -> DataFrame:
    return windows.final_sessions(clean_events(spark, root), gap_ms)


def run_generate_events(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return analytics.generate_events(read_arrivals(spark, root), seed=seed)


def run_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.arrival_delay_quantiles(clean_events(spark, root))


def run_approx_distinct_keys_per_window(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_keys_per_window(clean_events(spark, root))


def run_out_of_order_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.out_of_order_rate(clean_events(spark, root))


def run_backlog_watermark(spark: SparkSession, root: str) -> DataFrame:
    return analytics.backlog_watermark(clean_events(spark, root))


SESSION_GAPS_MS = [1_000, 2_000, 5_000, 10_000, 30_000, 60_000, 300_000]


def run_session_gap_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Sessions formed by each candidate gap, to choose a session policy's
    gap: too small a gap splits bursts, too large one merges a key's day."""
    return windows.session_gap_sweep(clean_events(spark, root), SESSION_GAPS_MS)

"""Jobs that load the event log into kept tables, by hour of arrival.  All
hours that wait are loaded together, so a long backlog is read once.  A job started
again on the same ``folder`` goes on with what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import loads
from panewise.plans.common import TEN_DAYS_MS, watermark_index
from panewise.session import fresh_dir, save_table
from panewise.sources.tables import read_arrivals


def run_dedupe_redeliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each event once, as first delivered, with the number of its deliveries."""
    path = f"{folder or fresh_dir(spark, 'loads')}/deliveries"
    loads.load_deliveries(read_arrivals(spark, root), path)
    return loads.read_deliveries(spark, path)


def run_clean_table_loads(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the clean events; report what each hour's load added, repeated or
    rejected.  Rejected rows are written to a table of their own."""
    folder, rows = folder or fresh_dir(spark, "loads"), read_arrivals(spark, root)
    loads.load_events(rows, f"{folder}/loaded-events")
    save_table(rows.filter("event_ms IS NULL"), folder, "rejected-loads")
    return loads.load_report(rows, loads.read_loaded(spark, f"{folder}/loaded-events", loads.EVENTS))


def run_upsert_window_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events of each key's 100 s windows, ten days of lateness allowed."""
    folder, index, rows = folder or fresh_dir(spark, "loads"), watermark_index(spark, root), read_arrivals(spark, root)
    loads.load_events(rows, f"{folder}/loaded-events")
    events = loads.read_loaded(spark, f"{folder}/loaded-events", loads.EVENTS)
    loads.load_window_totals(rows, events, f"{folder}/window-totals", index, 100_000, TEN_DAYS_MS)
    return loads.read_window_totals(spark, f"{folder}/window-totals")


def run_active_device_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Active devices of each hour, after each hour in which it gained events."""
    folder, index, rows = folder or fresh_dir(spark, "loads"), watermark_index(spark, root), read_arrivals(spark, root)
    loads.load_events(rows, f"{folder}/loaded-events")
    events = loads.read_loaded(spark, f"{folder}/loaded-events", loads.EVENTS)
    loads.load_device_sketches(rows, events, f"{folder}/device-sketches", index, TEN_DAYS_MS)
    return loads.read_device_history(spark, f"{folder}/device-sketches")

"""From raw deliveries to clean events.

The log holds repeated deliveries (same event, later arrival, new offset),
replayed exact copies (same offset) and rows without an event time.  A clean
event is the first delivery of an event id -- least ``arrival_ms``, then
least ``log_offset`` -- among rows that have an event time.  Selecting it
takes one shuffle on ``event_id`` and one sort, and reads only the columns that
the caller goes on to use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

EVENT_FIELDS = ["key", "type", "event_ms", "tagged_late"]


def first_deliveries(arrivals: DataFrame, with_deliveries: bool = False,
                     include_missing_time: bool = False, more: Sequence[str] = ()) -> DataFrame:
    """One row per event id: its first delivery.

    Columns: event_id, key, type, event_ms, tagged_late, arrival_ms,
    log_offset [, deliveries] and ``more`` columns of that delivery.  Rows with a null event time are ignored
    unless ``include_missing_time``.
    """
    rows = arrivals if include_missing_time else arrivals.filter(F.col("event_ms").isNotNull())
    columns = ["event_id", *EVENT_FIELDS, "arrival_ms", "log_offset", *more]
    event = Window.partitionBy("event_id")
    # Nothing comes before the first delivery.  (A row number would be cut before the shuffle, at a second sort.)
    earlier = F.lag(F.lit(1)).over(event.orderBy("arrival_ms", "log_offset"))
    ranked = rows.select(*columns, earlier.alias("__earlier"))
    if with_deliveries:
        ranked = ranked.withColumn("deliveries", F.count(F.lit(1)).over(event))
        columns.append("deliveries")
    return ranked.filter(F.col("__earlier").isNull()).select(*columns)


def rejected_rows(arrivals: DataFrame) -> DataFrame:
    """Every raw row that is not a first delivery, with the reason:
    'null_event_ms' or 'repeated_delivery'.  Exact copies of a first delivery
    are listed once each (the first copy is accepted)."""
    timed = arrivals.filter(F.col("event_ms").isNotNull())
    # Rank deliveries per event id; the group of one id is its deliveries,
    # a handful of rows, so this window has no hot partition.
    w = Window.partitionBy("event_id").orderBy("arrival_ms", "log_offset")
    ranked = timed.select("log_offset", "event_id", "arrival_ms",
                          F.row_number().over(w).alias("__n"))
    repeated = ranked.filter(F.col("__n") > 1).select(
        "log_offset", "event_id", "arrival_ms", F.lit("repeated_delivery").alias("reason"))
    missing = arrivals.filter(F.col("event_ms").isNull()).select(
        "log_offset", "event_id", "arrival_ms", F.lit("null_event_ms").alias("reason"))
    return missing.unionByName(repeated)


def keyed_events(arrivals: DataFrame) -> DataFrame:
    """Every delivery with an event time, bound to its key and a timestamp
    event time (no de-duplication)."""
    return arrivals.filter(F.col("event_ms").isNotNull()).select(
        "event_id", "key", "type", F.timestamp_millis(F.col("event_ms")).alias("event_time"),
        "event_ms", "arrival_ms", "log_offset")


def observe_ingested(df: DataFrame, name: str = "ingested") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them: the counts (rows
    and rows with an event time) are read from the returned observation
    once an action on the returned DataFrame has run."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count(F.col("event_ms")).alias("rows_with_time"))
    return observed, obs


def count_ingested(arrivals: DataFrame) -> DataFrame:
    """Per raw key: deliveries, distinct events and distinct events with a
    time, before any windowing."""
    per_event = arrivals.groupBy("key", "event_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max(F.col("event_ms").isNotNull().cast("int")).alias("__timed"))
    return per_event.groupBy("key").agg(
        F.sum("__rows").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.sum("__timed").cast("long").alias("events_with_time"))


def clock_skew_rows(clean: DataFrame) -> DataFrame:
    """Clean events that reached the stream before their own event time."""
    return clean.filter(F.col("arrival_ms") < F.col("event_ms")).select(
        "event_id", "key", "event_ms", "arrival_ms",
        (F.col("event_ms") - F.col("arrival_ms")).alias("ahead_ms"))

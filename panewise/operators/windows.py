"""Window assignment: epoch-aligned fixed windows and per-key sessions.

Fixed windows are half-open ``[start, start + size)`` with ``start`` the
greatest multiple of the size not above the event time (also before 1970).

A session gathers a key's events whose intervals ``[t, t + gap)`` overlap,
so events exactly one gap apart are in different sessions.  Sessions are
found from the sorted event times of a key: a new session starts where an
event is a gap or more after its predecessor.  The predecessor and the
session start are running maxima computed with ``running_aggregate``,
which spreads a key that sends all day over many tasks instead of sorting
it in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.operators.scan import floor_div, null_safe_join, running_aggregate
from panewise.session import materialize

# Width of the event-time sub-ranges used to spread one key's session scan.
SESSION_SCAN_BUCKET_MS = 600_000


def window_start(event_ms: str | Column, size_ms: int) -> Column:
    c = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    return c - F.pmod(c, F.lit(size_ms))


def fixed_windows(clean: DataFrame, size_ms: int = 100_000) -> DataFrame:
    """Each clean event with its window bounds."""
    start = window_start("event_ms", size_ms)
    return clean.select("event_id", "key", "event_ms", start.alias("window_start_ms"),
                        (start + size_ms).alias("window_end_ms"))


def assign_sessions(events: DataFrame, gap_ms: int,
                    bucket_ms: int = SESSION_SCAN_BUCKET_MS,
                    order: Sequence[str] = ("event_ms", "event_id"), last: str = "event_ms") -> DataFrame:
    """Add ``session_start_ms`` to every row of ``events`` (key, event_id,
    event_ms, ...): the least event time of the row's final session.  A row may
    stand for several events of one session, up to the time in ``last``."""
    bucket = floor_div(F.col("event_ms"), bucket_ms)
    prev = running_aggregate(events, ["key"], order, bucket, last, "__prev_ms",
                             op="max", exclusive=True)
    starts = prev.withColumn(
        "__start_here",
        F.when(F.col("__prev_ms").isNull() | (F.col("event_ms") - F.col("__prev_ms") >= gap_ms),
               F.col("event_ms")))
    out = running_aggregate(starts, ["key"], order, bucket, "__start_here", "session_start_ms",
                            op="max")
    return out.drop("__prev_ms", "__start_here")


def session_windows(clean: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """Each clean event with the bounds of its final session."""
    tagged = assign_sessions(clean.select("event_id", "key", "event_ms"), gap_ms)
    ends = tagged.groupBy("key", "session_start_ms").agg(
        (F.max("event_ms") + gap_ms).alias("session_end_ms"))
    return null_safe_join(tagged, ends, ["key", "session_start_ms"]).select(
        "event_id", "key", "event_ms", "session_start_ms", "session_end_ms")


def final_sessions(clean: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """One row per final session: bounds, size and arrival span.

    Events in one cell of event time, a gap wide, are less than the gap apart and so
    in one session.  They are counted first, in one pass over the events, and the
    cells are written once for the scans that join them to sessions."""
    cells = clean.groupBy("key", floor_div(F.col("event_ms"), gap_ms).alias("cell")).agg(
        F.min("event_ms").alias("event_ms"), F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("events"),
        F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))
    tagged = assign_sessions(materialize(cells.drop("cell"), "session-cells"), gap_ms, order=["event_ms"], last="last_ms")
    return tagged.groupBy("key", "session_start_ms").agg(
        (F.max("last_ms") + gap_ms).alias("session_end_ms"),
        F.sum("events").alias("events"),
        F.min("first_arrival_ms").alias("first_arrival_ms"),
        F.max("last_arrival_ms").alias("last_arrival_ms"))


def session_gap_sweep(clean: DataFrame, gaps_ms: list[int],
                      bucket_ms: int = SESSION_SCAN_BUCKET_MS) -> DataFrame:
    """How many sessions each candidate gap forms over the whole log.

    A key's sorted event times start a new session wherever an event is at
    least the gap after its predecessor, so one ordered scan (the
    predecessor as an exclusive running maximum) and one aggregate with a
    conditional count per gap answer every candidate at once."""
    d = clean.select("key", "event_id", "event_ms")
    prev = running_aggregate(d, ["key"], ["event_ms", "event_id"], floor_div(F.col("event_ms"), bucket_ms),
                             "event_ms", "__prev_ms", op="max", exclusive=True)
    diff = F.col("event_ms") - F.col("__prev_ms")
    aggs = [F.count(F.lit(1)).alias("events")] + [
        F.count(F.when(F.col("__prev_ms").isNull() | (diff >= g), 1)).alias(f"s{i}")
        for i, g in enumerate(gaps_ms)]
    one = prev.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(int(g)).cast("long").alias("gap_ms"),
                                        F.col(f"s{i}").alias("sessions"))
                               for i, g in enumerate(gaps_ms)])).alias("__g")
    out = one.select("events", rows).select("__g.gap_ms", "__g.sessions", "events")
    mean = F.when(F.col("sessions") > 0, F.col("events") / F.col("sessions")).otherwise(F.lit(0.0))
    return out.withColumn("mean_events", mean.cast("double"))

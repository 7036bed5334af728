"""What a windowing job costs and loses under settings not chosen yet: the state
it holds for an allowed lateness, and the delay of a trailing watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators.lateness import HOUR_MS
from panewise.operators.scan import floor_div
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.windows import window_start


def _window_times(clean: DataFrame, index: WatermarkIndex, size_ms: int, shifts: Sequence[int]) -> DataFrame:
    """Per window start, the times ``t0``, ``t1``, ... at which the watermark
    reaches the window's end plus each of ``shifts``: looked up once for each
    window, not for each event."""
    times = clean.select(window_start("event_ms", size_ms).alias("window_start_ms")).distinct()
    for i, shift in enumerate(shifts):
        times = index.first_reaching(times, F.col("window_start_ms") + size_ms + shift, f"t{i}")
    return times


def _per_setting(values: Sequence[int], name: str, columns: dict[str, list[str | Column]]) -> Column:
    """Rows of (name, columns...), one for each value."""
    return F.explode(F.array(*[F.struct(F.lit(v).cast("long").alias(name), *[
        (F.col(c[i]) if isinstance(c[i], str) else c[i]).alias(k) for k, c in columns.items()]) for i, v in enumerate(values)])).alias("s")


def open_window_state(clean: DataFrame, index: WatermarkIndex, settings: Sequence[int], size_ms: int = 100_000) -> DataFrame:
    """Per allowed lateness and hour of arrival: windows that are open at the
    hour's end, and the events that they hold.

    A window opens with its first admitted event and closes when it expires.
    Both are changes (+1, -1) to the hour they fall in, and what is open is their
    running sum, so the events are read once for all settings.
    """
    n = range(len(settings))
    times = _window_times(clean, index, size_ms, settings)
    hour = floor_div(F.col("arrival_ms"), HOUR_MS)
    timed = (clean.select("key", "arrival_ms", window_start("event_ms", size_ms).alias("window_start_ms"))
             .join(times, "window_start_ms"))
    admitted = [F.col(f"t{i}").isNull() | (F.col("arrival_ms") < F.col(f"t{i}")) for i in n]
    ends = [floor_div(F.col(f"t{i}"), HOUR_MS).alias(f"end{i}") for i in n]
    arrived = timed.groupBy("key", "window_start_ms", hour.alias("hour"), *ends).agg(
        *[F.count(F.when(a, 1)).alias(f"n{i}") for i, a in enumerate(admitted)])
    windows = arrived.groupBy("key", "window_start_ms", *[f"end{i}" for i in n]).agg(
        *[F.min(F.when(F.col(f"n{i}") > 0, F.col("hour"))).alias(f"first{i}") for i in n],
        *[F.sum(f"n{i}").alias(f"n{i}") for i in n])

    def changes(df: DataFrame, hours: list, opened: list, held: list) -> DataFrame:
        rows = df.select(_per_setting(settings, "lateness_ms", {"hour": hours, "windows": opened, "events": held})).select("s.*")
        return rows.groupBy("lateness_ms", "hour").agg(F.sum("windows").alias("windows"), F.sum("events").alias("events"))

    zero = F.lit(0).cast("long")
    all_changes = (
        changes(arrived, [F.col("hour")] * len(settings), [zero] * len(settings), [f"n{i}" for i in n]).withColumn("arrivals", F.lit(True))
        .unionByName(changes(windows, [f"first{i}" for i in n], [zero + 1] * len(settings), [zero] * len(settings)).withColumn("arrivals", F.lit(False)))
        .unionByName(changes(windows, [F.when(F.col(f"n{i}") > 0, F.col(f"end{i}")) for i in n], [zero - 1] * len(settings),
                             [-F.col(f"n{i}") for i in n]).withColumn("arrivals", F.lit(False)))
        .filter("hour IS NOT NULL").groupBy("lateness_ms", "hour")
        .agg(F.sum("windows").alias("windows"), F.sum("events").alias("events"), F.max("arrivals").alias("arrivals")))
    # One row for each hour of the log: bounded by its duration.
    so_far = Window.partitionBy("lateness_ms").orderBy("hour")
    return (all_changes.withColumn("open_windows", F.sum("windows").over(so_far)).withColumn("held_events", F.sum("events").over(so_far))
            .filter("arrivals").select("lateness_ms", (F.col("hour") * HOUR_MS).alias("hour_start_ms"), "open_windows", "held_events"))


def watermark_delay_choice(clean: DataFrame, delays: Sequence[int], size_ms: int = 100_000) -> DataFrame:
    """Per delay of a watermark that trails the newest event seen: events that
    arrive after their window closed, windows that close, and the median wait
    between a window's end and its close."""
    newest = clean.groupBy("arrival_ms").agg(F.max("event_ms").alias("watermark_ms"))
    index = WatermarkIndex(newest.withColumnRenamed("arrival_ms", "at_ms"))
    times = _window_times(clean, index, size_ms, delays)
    timed = clean.select("arrival_ms", window_start("event_ms", size_ms).alias("window_start_ms")).join(times, "window_start_ms")
    n = range(len(delays))
    lost = timed.agg(F.count(F.lit(1)).alias("events"), *[F.count(F.when(F.col("arrival_ms") > F.col(f"t{i}"), 1)).alias(f"lost{i}") for i in n])
    losses = lost.select("events", _per_setting(delays, "delay_ms", {"lost": [f"lost{i}" for i in n]})).select("events", "s.*")
    closed = times.select("window_start_ms", _per_setting(delays, "delay_ms", {"close_ms": [f"t{i}" for i in n]})).select("window_start_ms", "s.*")
    waits = closed.withColumn("wait", F.col("close_ms") - F.col("window_start_ms") - size_ms).groupBy("delay_ms").agg(
        F.count("wait").alias("closed_windows"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").cast("long").alias("median_wait_ms"))
    return losses.join(waits, "delay_ms", "left").select(
        "delay_ms", "events", "lost", F.coalesce("closed_windows", F.lit(0)).alias("closed_windows"), "median_wait_ms")

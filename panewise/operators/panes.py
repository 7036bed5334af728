"""Panes of fixed windows: the results a windowing policy emits.

A pane is one emitted result for one key and window.  The rules, for a
window with ``close_at`` (first watermark step reaching its end) and
``expire_at`` (first step reaching end + allowed lateness; null = never,
so the end of input):

* admitted events arrive before ``expire_at``; the rest are dropped;
* EARLY: the first pending event sets a deadline ``arrival + delay``; if it
  falls before ``close_at`` a pane fires there holding everything arrived up
  to it, and the next arrival starts a new deadline;
* ON_TIME: at ``close_at`` a window with earlier arrivals emits once, even
  with nothing new;
* LATE: each distinct admitted arrival time at or after ``close_at`` emits;
* count triggers fire at the event that reaches each threshold position
  (thresholds count events since the previous pane, the last one repeats);
* at ``expire_at`` events still pending are flushed (closing pane); the
  pane emitted by the expiring step is the window's last.

Panes accumulate: each holds all admitted events of its window so far.

Everything is derived from counts of admitted events per key, window and
arrival instant, so a window's cost grows with its distinct arrival instants,
not with its events.  Triggers that act alone need only running sizes
(``window_arrivals``), whose ordered scan is split into arrival-time buckets so
one hot key cannot occupy a single task.  Triggers that depend on each other's
panes are fired together (``operators/firing.py``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.operators.firing import Triggers, fire_panes
from panewise.operators.lateness import with_fixed_window
from panewise.operators.scan import floor_div, running_aggregate
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.windows import window_start
from panewise.session import materialize

# Arrival-time sub-range used to spread one window's ordered scan.
ARRIVAL_BUCKET_MS = 10_000

WINDOW_KEYS = ["key", "window_start_ms"]

# Phases order what happens at the same instant: a watermark step first, then
# arrivals (and count panes that one of them fires), then the late panes that
# hold all of them, then processing-time deadlines.
PHASE_WATERMARK, PHASE_ARRIVAL, PHASE_LATE, PHASE_EARLY = range(4)

PANE_COLUMNS = ["key", "window_start_ms", "pane_index", "fired_at_ms", "timing", "pane_size",
                "new_rows", "is_first", "is_last"]

# Extra columns that place a pane in the stream's global firing order.
ORDER_COLUMNS = ["phase", "tie_event_id"]


def admitted_counts(clean: DataFrame, index: WatermarkIndex, size_ms: int, lateness_ms: int, *aggs: Column,
                    by: Sequence[str] = ()) -> DataFrame:
    """Admitted events per key, window (with its end, close and expiry) and
    arrival instant: ``new_rows``, and ``aggs`` over them.

    The events of a window that arrive together are admitted together, so they
    are counted first, and the watermark is looked up once for all of them.
    ``by`` are columns that follow from key, window and arrival."""
    counts = clean.groupBy("key", window_start("event_ms", size_ms).alias("event_ms"), "arrival_ms", *by).agg(
        F.count(F.lit(1)).alias("new_rows"), *aggs)
    return with_fixed_window(counts, index, size_ms, lateness_ms).filter("admitted").drop("event_ms", "admitted")


def window_arrivals(clean: DataFrame, index: WatermarkIndex, size_ms: int, lateness_ms: int,
                    with_ids: bool = False, reuse: bool = True) -> DataFrame:
    """Admitted events per key, window and arrival instant.

    Columns: key, window_start_ms, window_end_ms, close_at_ms,
    expire_at_ms, arrival_ms, new_rows (events arriving then),
    last_event_id, pane_size (admitted events of the window arrived up to
    then), arrival_rank (1-based rank of the instant in the window) and,
    with ``with_ids``, event_ids (the ids arriving then, ascending).
    """
    aggs = [F.max("event_id").alias("last_event_id")]
    if with_ids:
        aggs.append(F.array_sort(F.collect_list("event_id")).alias("event_ids"))
    bucket = floor_div(F.col("arrival_ms"), ARRIVAL_BUCKET_MS)
    # Dealt out by what the scan needs, the events are shuffled once for the counts and the scan.
    place = F.struct("key", window_start("event_ms", size_ms).alias("window_start_ms"), bucket.alias("bucket"))
    counts = admitted_counts(clean.withColumn("__place", place).repartition("__place"), index, size_ms, lateness_ms, *aggs, by=["__place"])
    acc = running_aggregate(counts, WINDOW_KEYS, ["arrival_ms"], bucket,
                            [("new_rows", "pane_size"), (F.lit(1).cast("long"), "arrival_rank")], dealt="__place")
    return materialize(acc, "window-arrivals") if reuse else acc


def _before_close(c: str = "arrival_ms") -> Column:
    return F.col("close_at_ms").isNull() | (F.col(c) < F.col("close_at_ms"))


def window_totals(acc: DataFrame) -> DataFrame:
    """Per window: its admitted ``total``."""
    return acc.groupBy("key", "window_start_ms", "close_at_ms", "expire_at_ms").agg(F.sum("new_rows").alias("total"))


def accumulating_panes(acc: DataFrame) -> DataFrame:
    return acc.select("key", "window_start_ms", "arrival_ms", "new_rows", "pane_size")


def on_time_panes(events: DataFrame) -> DataFrame:
    """The ON_TIME result of each window: events arrived before close_at
    (all events when the window closes only at end of input)."""
    return (events.filter(_before_close())
            .groupBy("key", "window_start_ms", "window_end_ms", "close_at_ms")
            .agg(F.count(F.lit(1)).alias("pane_size")))


def early_panes(acc: DataFrame, delay_ms: int) -> DataFrame:
    """The panes that fire ``delay_ms`` after the first pending event."""
    panes = fire_panes(acc.filter(_before_close()), Triggers(delay_ms=delay_ms, on_time=False, late=False))
    return panes.filter("timing = 'EARLY'").select("key", "window_start_ms", "fired_at_ms", "pane_size", "new_rows")


def late_panes(acc: DataFrame) -> DataFrame:
    """One pane per distinct admitted arrival time at or after close_at."""
    late = acc.filter(F.col("close_at_ms").isNotNull() & (F.col("arrival_ms") >= F.col("close_at_ms")))
    return late.select("key", "window_start_ms", F.col("arrival_ms").alias("fired_at_ms"),
                       "new_rows", "pane_size")


# --- count triggers -------------------------------------------------------

@dataclass(frozen=True)
class CountStages:
    """Count thresholds: fire after t1 events, then t2 more, ..., the last
    threshold repeating.  Thresholds (3, 10, 15) give positions 3, 13, 28,
    43, 58, ..."""

    thresholds: tuple[int, ...]

    @property
    def positions(self) -> list[int]:
        out, total = [], 0
        for t in self.thresholds:
            total += t
            out.append(total)
        return out

    def panes_upto(self, c: Column) -> Column:
        """Number of positions <= c."""
        p = self.positions
        last, every = p[-1], self.thresholds[-1]
        n = F.lit(0).cast("long")
        for pos in p[:-1]:
            n = n + F.when(c >= pos, 1).otherwise(0)
        return n + F.when(c >= last, F.lit(1) + floor_div(c - F.lit(last), every)).otherwise(0)

    def position(self, k: Column) -> Column:
        """Position of the k-th pane (1-based); 0 for k = 0."""
        p = self.positions
        expr = F.lit(p[-1]) + (k - len(p)) * self.thresholds[-1]
        for i in range(len(p) - 1, 0, -1):
            expr = F.when(k == i, F.lit(p[i - 1])).otherwise(expr)
        return F.when(k <= 0, F.lit(0)).otherwise(expr).cast("long")


def count_panes(acc: DataFrame, stages: CountStages) -> DataFrame:
    """Panes fired by the event reaching each threshold position, in the
    order (arrival_ms, event_id) of a window's admitted events.

    The running size at each arrival instant tells which positions fall on
    it; the firing event is picked from that instant's sorted ids, so no
    window-wide row numbering is needed.  ``acc`` needs ``event_ids``.
    """
    before = F.col("pane_size") - F.col("new_rows")
    k_lo = stages.panes_upto(before) + 1
    k_hi = stages.panes_upto(F.col("pane_size"))
    hits = acc.filter(k_hi >= k_lo).select(
        "key", "window_start_ms", "close_at_ms", "arrival_ms", "event_ids",
        before.alias("__before"), F.explode(F.sequence(k_lo, k_hi)).alias("__k"))
    pos = stages.position(F.col("__k"))
    return hits.select(
        "key", "window_start_ms", F.col("__k").cast("int").alias("pane_index"),
        F.element_at("event_ids", (pos - F.col("__before")).cast("int")).alias("fired_event_id"),
        F.col("arrival_ms").alias("fired_at_ms"), pos.alias("pane_size"),
        (pos - stages.position(F.col("__k") - 1)).alias("new_rows"), "close_at_ms")


def closing_panes(acc: DataFrame, stages: CountStages) -> DataFrame:
    """For count-triggered windows: the pane flushing events still pending
    after the last reached position, fired at expire_at (null = end of
    input).  Windows ending exactly on a position have none."""
    stats = window_totals(acc)
    reached = stages.panes_upto(F.col("total"))
    last_pos = stages.position(reached)
    return stats.filter(F.col("total") > last_pos).select(
        "key", "window_start_ms", F.col("expire_at_ms").alias("fired_at_ms"),
        F.col("total").alias("pane_size"), (F.col("total") - last_pos).alias("new_rows"),
        (reached + 1).cast("int").alias("pane_index"), "close_at_ms", "expire_at_ms")


# --- policies on fixed windows --------------------------------------------

def _pane(df: DataFrame, index: Column, fired: Column, phase: int, tie: Column, timing: Column,
          size: Column, new: Column, last: Column) -> DataFrame:
    return df.select("key", "window_start_ms", index.cast("int").alias("pane_index"),
                     fired.alias("fired_at_ms"), timing.alias("timing"), size.alias("pane_size"),
                     new.cast("long").alias("new_rows"), (index == 1).alias("is_first"),
                     last.alias("is_last"), F.lit(phase).alias("phase"), tie.cast("long").alias("tie_event_id"))


def fixed_policy_panes(clean: DataFrame, index: WatermarkIndex, size_ms: int, lateness_ms: int,
                       early_delay_ms: int | None = None, thresholds: Sequence[int] | None = None,
                       fires_on_time: bool = True, fires_late: bool = True) -> DataFrame:
    """All panes of a fixed-window policy, labelled and numbered.

    Counts alone fire until the window expires.  Beside other triggers they
    make early results, as a delay does: whichever comes first before the
    window closes.

    One row per pane with PANE_COLUMNS plus ``phase`` and ``tie_event_id``
    (the event that fired a count pane), which place the pane in the stream's
    global firing order.
    """
    thresholds = tuple(int(t) for t in thresholds or ())
    if thresholds and early_delay_ms is None and not (fires_on_time or fires_late):
        return _count_policy_panes(window_arrivals(clean, index, size_ms, lateness_ms, with_ids=True), CountStages(thresholds))
    panes = fire_panes(admitted_counts(clean, index, size_ms, lateness_ms),
                       Triggers(early_delay_ms, thresholds, fires_on_time, fires_late))
    if fires_on_time:
        # Only without lateness, or at the end of input, is nothing to come after the close.
        final = F.lit(True) if lateness_ms == 0 else F.col("fired_at_ms").isNull()
        panes = panes.withColumn("is_last", F.col("is_last") | ((F.col("timing") == "ON_TIME") & final))
    phase = F.when(F.col("timing") == "ON_TIME", PHASE_WATERMARK).when(F.col("timing") == "LATE", PHASE_LATE).otherwise(PHASE_EARLY)
    return panes.select(*PANE_COLUMNS, phase.alias("phase"), F.lit(None).cast("long").alias("tie_event_id"))


def dealt_policy_panes(events: DataFrame, index: WatermarkIndex, size_ms: int, lateness_ms: int, triggers: Triggers, place: str) -> DataFrame:
    """The panes of ``fixed_policy_panes`` without their flags and their place in
    the firing order, for events that are dealt out by the column ``place``: it
    follows from key and window, so nothing is shuffled here."""
    counts = admitted_counts(events, index, size_ms, lateness_ms, by=[place])
    if triggers.delay_ms is not None or triggers.on_time or triggers.late:
        return fire_panes(counts, triggers, dealt=True).select(*PANE_COLUMNS[:7])
    # Counts alone fire until the window expires; when it closed only tells their timing.
    panes = index.first_reaching(fire_panes(counts.withColumn("close_at_ms", F.col("expire_at_ms")), triggers, dealt=True),
                                 F.col("window_start_ms") + size_ms, "close_at_ms")
    timing = (F.when(F.col("is_last") & F.col("fired_at_ms").eqNullSafe(F.col("close_at_ms")), "ON_TIME")
              .when(~F.col("is_last") & _before_close("fired_at_ms"), "EARLY").otherwise("LATE"))
    return panes.withColumn("timing", timing).select(*PANE_COLUMNS[:7])


def _count_policy_panes(acc: DataFrame, stages: CountStages) -> DataFrame:
    c = count_panes(acc, stages)
    timing = F.when(F.col("close_at_ms").isNull() | (F.col("fired_at_ms") < F.col("close_at_ms")),
                    F.lit("EARLY")).otherwise(F.lit("LATE"))
    counted = _pane(c, F.col("pane_index"), F.col("fired_at_ms"), PHASE_ARRIVAL,
                    F.col("fired_event_id"), timing, F.col("pane_size"), F.col("new_rows"), F.lit(False))
    cl = closing_panes(acc, stages)
    same_step = F.col("close_at_ms").eqNullSafe(F.col("expire_at_ms"))
    closing = _pane(cl, F.col("pane_index"), F.col("fired_at_ms"), PHASE_WATERMARK, F.lit(None),
                    F.when(same_step, F.lit("ON_TIME")).otherwise(F.lit("LATE")),
                    F.col("pane_size"), F.col("new_rows"), F.lit(True))
    return counted.unionByName(closing)

"""The pane report: one row per firing in one global order.

The report numbers every firing across keys and windows (``firing_index``),
and gives two running counters at each firing: events ingested so far,
dropped ones included (``n_before``), and distinct events emitted in any
pane so far (``n_after``).  Since panes accumulate, an event is new in
exactly one pane, so ``n_after`` is the running sum of the panes' new rows.

Global order: firing time (end of input last); at equal time a watermark
step first, then arrivals (and the panes they fire, after their event),
then processing-time deadlines; then the firing event id, key and window.
All three counters come from one range-partitioned scan over the union of
panes and clean events, so no single task sees the whole stream.  Where no pane
is tied to one event, the events are first counted by arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.functions.labels import pane_csv_line, window_label
from panewise.operators.scan import LONG_MAX, global_scan
from panewise.session import materialize

REPORT_COLUMNS = ["firing_index", "window_label", "is_first", "is_last", "timing", "n_before",
                  "n_after", "pane_size"]


def report_counters(clean: DataFrame, panes: DataFrame, by_event: bool = True) -> DataFrame:
    """Add ``firing_index``, ``n_before`` and ``n_after`` to ``panes``
    (which need key, window_start_ms, pane_index, fired_at_ms, phase,
    tie_event_id, new_rows).  Without ``by_event``, all events of an instant
    come before or after a pane together."""
    panes = materialize(panes, "panes")  # firing them again for the range bounds would double the work
    t = F.coalesce(F.col("fired_at_ms"), F.lit(LONG_MAX))
    pane_rows = panes.select(
        "*", t.alias("__t"), F.lit(1).alias("__probe"), F.lit(0).cast("long").alias("__ingest"),
        F.lit(1).cast("long").alias("__fire"), F.col("new_rows").cast("long").alias("__emit"))
    events = (clean.select("arrival_ms", F.col("event_id").alias("tie_event_id"), F.lit(1).cast("long").alias("count")) if by_event
              else clean.groupBy("arrival_ms").count().withColumn("tie_event_id", F.lit(None).cast("long")))
    event_rows = events.select(
        F.col("arrival_ms").alias("__t"), F.lit(1).alias("phase"), "tie_event_id",
        F.lit(0).alias("__probe"), F.col("count").alias("__ingest"),
        F.lit(0).cast("long").alias("__fire"), F.lit(0).cast("long").alias("__emit"))
    union = pane_rows.unionByName(event_rows, allowMissingColumns=True)
    order = ["__t", "phase", "tie_event_id", "__probe", "key", "window_start_ms"]
    scanned = global_scan(union, order, [("__ingest", "n_before"), ("__fire", "firing_index"),
                                         ("__emit", "n_after")], keep=F.col("__probe") == 1)
    return scanned.drop("__t", "__probe", "__ingest", "__fire", "__emit")


def firing_order(panes: DataFrame) -> DataFrame:
    """Add ``firing_index`` (1-based global position) and ``n_after``."""
    t = F.coalesce(F.col("fired_at_ms"), F.lit(LONG_MAX))
    order = [t, F.col("phase"), F.col("tie_event_id"), F.col("key"), F.col("window_start_ms")]
    p = panes.withColumn("__one", F.lit(1).cast("long"))
    return global_scan(p, order, [("__one", "firing_index"), ("new_rows", "n_after")]).drop("__one")


def pane_report(clean: DataFrame, panes: DataFrame, size_ms: int | None = None, by_event: bool = True) -> DataFrame:
    """Eight-field report rows (plus key and window start) for ``panes``.

    Window bounds come from ``window_end_ms`` when present, else from
    ``size_ms``."""
    r = report_counters(clean, panes, by_event)
    end = F.col("window_end_ms") if "window_end_ms" in panes.columns else \
        F.col("window_start_ms") + F.lit(size_ms)
    r = r.withColumn("window_label", window_label(F.col("window_start_ms"), end))
    return r.select("key", "window_start_ms", "pane_index", *REPORT_COLUMNS)


def report_lines(report: DataFrame) -> DataFrame:
    """The report as text: one CSV line per firing, with its index."""
    return report.select("firing_index", "window_label", pane_csv_line().alias("line"))

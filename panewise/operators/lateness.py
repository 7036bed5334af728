"""Lateness, admission and loss.

An event is *late* when its event time is below the watermark at its
arrival.  Being late does not lose it: an event is *dropped* only when the
watermark at its arrival has passed its window's end plus the allowed
lateness (equivalently, it arrives at or after the window's ``expire_at``).
Every rule here is a per-event comparison against as-of lookups of the
watermark log, followed by ordinary (partially aggregated) group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators.clean import rejected_rows
from panewise.operators.scan import floor_div
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.windows import window_start

HOUR_MS = 3_600_000


def with_watermark_at_arrival(clean: DataFrame, index: WatermarkIndex) -> DataFrame:
    """Add ``watermark_ms``: the effective watermark when the row arrived."""
    return index.watermark_at(clean, "arrival_ms", "watermark_ms")


def flag_late(clean: DataFrame, index: WatermarkIndex) -> DataFrame:
    """Each clean event with the watermark at its arrival and ``is_late``."""
    d = with_watermark_at_arrival(clean, index)
    is_late = F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))
    return d.select("event_id", "key", "event_ms", "arrival_ms", "watermark_ms",
                    is_late.alias("is_late"))


def with_fixed_window(clean: DataFrame, index: WatermarkIndex, size_ms: int,
                      lateness_ms: int, close: bool = True) -> DataFrame:
    """Add window bounds, ``close_at_ms`` (first step reaching the window
    end), ``expire_at_ms`` (first step reaching end + lateness) and
    ``admitted`` (arrived before expiry, or the window never expires)."""
    start = window_start("event_ms", size_ms)
    d = clean.withColumn("window_start_ms", start).withColumn("window_end_ms", start + size_ms)
    if close:
        d = index.first_reaching(d, "window_end_ms", "close_at_ms")
    if lateness_ms == 0 and close:
        d = d.withColumn("expire_at_ms", F.col("close_at_ms"))
    else:
        d = index.first_reaching(d, F.col("window_end_ms") + lateness_ms, "expire_at_ms")
    admitted = F.col("expire_at_ms").isNull() | (F.col("arrival_ms") < F.col("expire_at_ms"))
    return d.withColumn("admitted", admitted)


def drop_expired(clean: DataFrame, index: WatermarkIndex, size_ms: int,
                 lateness_ms: int) -> DataFrame:
    """Events kept by a fixed-window policy with the given lateness."""
    d = with_fixed_window(clean, index, size_ms, lateness_ms, close=False)
    return d.filter("admitted").select("event_id", "key", "event_ms", "arrival_ms",
                                       "window_start_ms")


def window_loss(clean: DataFrame, index: WatermarkIndex, size_ms: int = 10_000,
                lateness_ms: int = 0) -> DataFrame:
    """Per key and window: events ingested, kept and lost."""
    d = with_fixed_window(clean, index, size_ms, lateness_ms, close=False)
    g = d.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("ingested"),
        F.sum(F.col("admitted").cast("long")).alias("kept"))
    return g.select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "ingested", "kept", (F.col("ingested") - F.col("kept")).alias("lost"))


def late_loss_audit(clean: DataFrame, index: WatermarkIndex, size_ms: int = 10_000,
                    lateness_ms: int = 0) -> DataFrame:
    """Per key: events ingested, emitted (admitted) and lost."""
    d = with_fixed_window(clean, index, size_ms, lateness_ms, close=False)
    g = d.groupBy("key").agg(F.count(F.lit(1)).alias("ingested"),
                             F.sum(F.col("admitted").cast("long")).alias("emitted"))
    return g.withColumn("lost", F.col("ingested") - F.col("emitted"))


def lost_events(clean: DataFrame, index: WatermarkIndex, size_ms: int = 10_000,
                lateness_ms: int = 0) -> DataFrame:
    """Every lost event with the watermark at its arrival and how far
    behind it the event was."""
    start = window_start("event_ms", size_ms)
    d = with_watermark_at_arrival(clean.withColumn("window_end_ms", start + size_ms), index)
    return d.filter(F.col("watermark_ms") >= F.col("window_end_ms") + lateness_ms).select(
        "event_id", "key", "event_ms", "arrival_ms", "window_end_ms", "watermark_ms",
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"))


def lateness_sweep(clean: DataFrame, index: WatermarkIndex, settings: list[int],
                   size_ms: int = 100_000) -> DataFrame:
    """Events lost by fixed windows for each allowed lateness in ``settings``,
    counted in one pass over the events."""
    start = window_start("event_ms", size_ms)
    d = with_watermark_at_arrival(clean.withColumn("__end", start + size_ms), index)
    aggs = [F.count(F.lit(1)).alias("ingested")] + [
        F.count(F.when(F.col("watermark_ms") >= F.col("__end") + lat, 1)).alias(f"lost_{i}")
        for i, lat in enumerate(settings)]
    one = d.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(lat).cast("long").alias("lateness_ms"), F.col(f"lost_{i}").alias("lost"))
        for i, lat in enumerate(settings)])).alias("__s")
    out = one.select("ingested", rows).select("__s.lateness_ms", "ingested", "__s.lost")
    share = F.when(F.col("ingested") > 0, F.col("lost") / F.col("ingested")).otherwise(F.lit(0.0))
    return out.withColumn("lost_share", share.cast("double"))


def minimal_lateness(clean: DataFrame, index: WatermarkIndex, size_ms: int = 100_000,
                     max_loss_share: float = 0.001, step_ms: int = 1_000) -> DataFrame:
    """The least multiple of ``step_ms`` as allowed lateness at which fixed
    windows lose at most ``max_loss_share`` of the events.

    An event is lost at lateness L when watermark - window end >= L.  Only
    multiples of ``step_ms`` matter, so the events are first reduced to a
    histogram of how many whole steps behind they were (bucket -1 holds
    events never lost); its running sums give the loss at every candidate.
    The histogram is bounded by the lateness range, not by the data.
    """
    start = window_start("event_ms", size_ms)
    d = with_watermark_at_arrival(clean.withColumn("__end", start + size_ms), index)
    behind = F.col("watermark_ms") - F.col("__end")
    q = F.when(behind >= 0, floor_div(behind, step_ms)).otherwise(F.lit(-1).cast("long"))
    hist = d.groupBy(q.alias("q")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.orderBy("q").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    lost_n = F.when(F.col("q") >= 0, F.col("n")).otherwise(F.lit(0))
    h = hist.select(
        "q",
        F.sum("n").over(whole).alias("ingested"),
        F.sum(lost_n).over(whole).alias("lost0"),
        F.sum(lost_n).over(upto).alias("upto"))
    allowed = F.floor(F.col("ingested") * F.lit(max_loss_share))
    lost_after = F.col("lost0") - F.col("upto")
    best = F.min(F.when((F.col("q") >= 0) & (lost_after <= allowed),
                        F.struct(F.col("q"), lost_after.alias("lost"))))
    res = h.agg(F.coalesce(F.max("ingested"), F.lit(0)).alias("ingested"),
                F.coalesce(F.max("lost0"), F.lit(0)).alias("lost0"),
                best.alias("__best"))
    zero_ok = F.col("lost0") <= F.floor(F.col("ingested") * F.lit(max_loss_share))
    lateness = F.when(zero_ok, F.lit(0)).otherwise((F.col("__best.q") + 1) * step_ms)
    lost = F.when(zero_ok, F.col("lost0")).otherwise(F.col("__best.lost"))
    return res.select(lateness.cast("long").alias("lateness_ms"), F.col("ingested").cast("long"),
                      lost.cast("long").alias("lost"))


def late_label_agreement(clean: DataFrame, index: WatermarkIndex) -> DataFrame:
    flagged = flag_late(clean, index).join(clean.select("event_id", "tagged_late"), "event_id")
    return flagged.groupBy("tagged_late", "is_late").agg(F.count(F.lit(1)).alias("events"))


def late_rate_by_key_hour(clean: DataFrame, index: WatermarkIndex) -> DataFrame:
    f = flag_late(clean, index)
    hour = (floor_div(F.col("arrival_ms"), HOUR_MS) * HOUR_MS).alias("hour_start_ms")
    g = f.groupBy("key", hour).agg(F.count(F.lit(1)).alias("arrivals"),
                                   F.sum(F.col("is_late").cast("long")).alias("late"))
    return g.withColumn("late_share", (F.col("late") / F.col("arrivals")).cast("double"))


def top_late_keys(clean: DataFrame, index: WatermarkIndex, k: int = 20) -> DataFrame:
    """The k non-null keys with the most late events (ties by key)."""
    f = flag_late(clean, index).filter(F.col("key").isNotNull())
    g = f.groupBy("key").agg(F.sum(F.col("is_late").cast("long")).alias("late_events"),
                             F.count(F.lit(1)).alias("events"))
    top = g.filter(F.col("late_events") > 0).orderBy(F.desc("late_events"), F.asc("key")).limit(k)
    w = Window.orderBy(F.desc("late_events"), F.asc("key"))
    return top.select(F.row_number().over(w).alias("rank"), "key", "late_events", "events")


def policy_losses(clean: DataFrame, index: WatermarkIndex, policies: list[dict]) -> DataFrame:
    """Events kept and lost by every policy, in one pass over the events.

    A fixed-window event ends with its window, a session event with its own
    interval (before merging); it is lost when the watermark at its arrival
    has reached end + lateness.
    """
    d = with_watermark_at_arrival(clean, index)
    aggs = [F.count(F.lit(1)).alias("ingested")]
    for i, p in enumerate(policies):
        size = int(p["size_ms"])
        if p["window_kind"] == "fixed":
            end = window_start("event_ms", size) + size
        else:
            end = F.col("event_ms") + size
        lost = F.col("watermark_ms") >= end + int(p["allowed_lateness_ms"])
        aggs.append(F.count(F.when(lost, 1)).alias(f"lost_{i}"))
    one = d.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(p["policy_id"])).cast("long").alias("policy_id"),
                 F.lit(p["policy_name"]).alias("policy_name"),
                 F.col(f"lost_{i}").alias("lost"))
        for i, p in enumerate(policies)])).alias("__p")
    out = one.select("ingested", rows)
    return out.select("__p.policy_id", "__p.policy_name", "ingested",
                      (F.col("ingested") - F.col("__p.lost")).alias("kept"), "__p.lost")


def dead_letter_rows(arrivals: DataFrame, clean: DataFrame, index: WatermarkIndex,
                     size_ms: int = 100_000, lateness_ms: int = 864_000_000) -> DataFrame:
    """Every raw row a fixed-window job does not count, with the reason:
    'null_event_ms', 'repeated_delivery' or 'expired'."""
    rejected = rejected_rows(arrivals)
    start = window_start("event_ms", size_ms)
    d = with_watermark_at_arrival(clean.withColumn("__end", start + size_ms), index)
    expired = d.filter(F.col("watermark_ms") >= F.col("__end") + lateness_ms).select(
        "log_offset", "event_id", "arrival_ms", F.lit("expired").alias("reason"))
    return rejected.unionByName(expired)

"""Devices that fall silent.

After each of its event times, a device is silent if nothing newer follows for a
given span of event time.  That is taken for true once the watermark has passed
the span, and taken back when a late event shows that the device was active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators.scan import floor_div
from panewise.operators.watermark import WatermarkIndex

#: Spans of silence that are looked at in one place.
SPANS = 6


def telling_events(events: DataFrame, index: WatermarkIndex, quiet_ms: int) -> DataFrame:
    """The events that decide about silence (key, event_ms, arrival_ms, moved).

    An event that the watermark had not passed when it came is there before any
    alert that it speaks against.  Of such events, only the first and the last in a
    stretch of ``quiet_ms`` tell anything: the last speaks against silence after all
    others, and the first is the next one for what comes before the stretch.  They
    are found before the events are shuffled.  Late events all stay, as each may
    withdraw an alert."""
    at, came = F.col("event_ms"), F.col("arrival_ms")
    passed = index.first_reaching(events, at + 1, "passed_ms")
    in_time = came.isNotNull() & F.coalesce(came < F.col("passed_ms"), F.lit(True))
    ends = passed.groupBy("key", floor_div(at, quiet_ms).alias("stretch"), F.when(~in_time, at).alias("late_ms")).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.min("arrival_ms").alias("arrival_ms"), F.max("moved").alias("moved"))
    return ends.select("key", F.explode(F.array_distinct(F.array("first", "last"))).alias("event_ms"), "arrival_ms", "moved")


def silence_alerts(events: DataFrame, index: WatermarkIndex, quiet_ms: int, moved: Column | None = None) -> DataFrame:
    """(key, silent_since_ms, alerted_at_ms, withdrawn_at_ms) of each alert.

    An event time is followed up to ``quiet_ms`` later, so its followers lie in
    its own stretch of that length or in the next one.  Both are scanned on
    their own.  The events that tell are dealt out by key and ``SPANS`` stretches, which
    spreads a busy device over many tasks; those of a first stretch go to the
    place before, too, as followers.  Events without a key belong to no device.

    With ``moved``, places where it is true for no event may be left out.
    """
    at, stretch = F.col("event_ms"), floor_div(F.col("event_ms"), quiet_ms)
    here = floor_div(at, quiet_ms * SPANS)
    places = F.array_distinct(F.array(here, floor_div(at - quiet_ms, quiet_ms * SPANS)))
    known = events.filter("key IS NOT NULL").select("key", "event_ms", "arrival_ms", (F.lit(True) if moved is None else moved).alias("moved"))
    dealt = telling_events(known, index, quiet_ms).select("*", F.explode(places).alias("span")).repartition("key", "span")
    times = dealt.groupBy("key", "span", "event_ms").agg(F.min("arrival_ms").alias("first_ms"), F.max("moved").alias("moved"))
    times = times.withColumn("moved", F.max("moved").over(Window.partitionBy("key", "span"))).filter("moved")
    # Each event time stands in its own stretch, and asks at the end of its span what the next one holds up to there.
    rows = F.explode(F.array(
        F.struct(stretch.alias("stretch"), at.alias("at"), F.lit(1).alias("asks"), F.col("first_ms").alias("came")),
        F.struct((stretch + 1).alias("stretch"), (at + quiet_ms).alias("at"), F.lit(0).alias("asks"), F.lit(None).cast("long").alias("came"))))
    # Scanned backwards, a stretch gives what follows within it; forwards, what the end of a span still meets.
    # An event at the very end of a span is outside: the asking row comes first.
    part = Window.partitionBy("key", "span", "stretch")
    within = part.orderBy(F.desc("at"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    until = part.orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    met = times.select("key", "span", at.alias("since"), rows.alias("r")).select("key", "span", "since", "r.*").select(
        "key", "span", "since", "came", F.when(F.col("asks") == 1, F.min("came").over(within)).otherwise(F.min("came").over(until)).alias("next_ms"))
    followed = met.groupBy("key", "span", "since").agg(F.min("came").alias("first_ms"), F.min("next_ms").alias("next_ms")).filter(
        F.col("span") == floor_div(F.col("since"), quiet_ms * SPANS))
    timed = index.first_reaching(followed, F.col("since") + quiet_ms, "alerted_at_ms")
    silent = (F.col("first_ms") < F.col("alerted_at_ms")) & F.coalesce(F.col("next_ms") >= F.col("alerted_at_ms"), F.lit(True))
    return timed.filter(silent).select("key", F.col("since").alias("silent_since_ms"), "alerted_at_ms", F.col("next_ms").alias("withdrawn_at_ms"))

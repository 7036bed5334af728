"""Per-key and per-window diagnostics of an out-of-order event log:
skew, key spelling variants, arrival delays, disorder, window close
latency, late corrections, first-result latency, pane members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.functions.labels import utc_wall_clock
from panewise.operators.scan import floor_div, global_scan, running_aggregate
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.windows import window_start

INT_MIN, INT_MAX = -2147483648, 2147483647

# Arrival-time sub-range for per-key ordered scans.
KEY_SCAN_BUCKET_MS = 60_000


def hot_keys(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all clean events.

    The total is one scalar, computed first; the per-key counts are
    partially aggregated, so the hot key itself never lands in one task.
    """
    total = clean.count()
    if total == 0:
        return clean.groupBy("key").agg(F.count(F.lit(1)).alias("events")) \
            .withColumn("share", F.lit(0.0)).limit(0)
    g = clean.groupBy("key").agg(F.count(F.lit(1)).alias("events"))
    return g.withColumn("share", (F.col("events") / F.lit(total)).cast("double")) \
        .filter(F.col("events") >= F.lit(min_share * total))


def normalize_key(c: str = "key") -> F.Column:
    """Trim surrounding white space and lower-case letter by letter.

    ``lower`` maps whole strings: it turns a capital sigma at a word's end
    into a final sigma and a dotted capital I into two characters, so these
    two are mapped first.
    """
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, "\u03a3\u0130", "\u03c3i"))


def key_variants(arrivals: DataFrame) -> DataFrame:
    """Normalized keys spelled by two or more distinct raw keys."""
    rows = arrivals.filter(F.col("key").isNotNull()).select("key", "event_id")
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("__n"))
    norm = per_key.select("key", normalize_key().alias("normalized_key"))
    groups = norm.groupBy("normalized_key").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("key")).alias("raw_keys"))
    multi = groups.filter(F.col("variants") >= 2)
    # Distinct events over all rows of the variant keys.
    variant_keys = multi.select("normalized_key", F.explode("raw_keys").alias("key"))
    ev = rows.join(variant_keys, "key").select("normalized_key", "event_id").distinct()
    counts = ev.groupBy("normalized_key").agg(F.count(F.lit(1)).alias("events"))
    return multi.join(counts, "normalized_key").select("normalized_key", "variants", "raw_keys", "events")


def arrival_delay_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival - event time
    per key (values taken from the data; rank error about 1/accuracy)."""
    delay = (F.col("arrival_ms") - F.col("event_ms"))
    g = clean.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return g.select("key", "events", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p90_ms"),
                    F.col("__q")[2].alias("p99_ms"))


def approx_distinct_keys_per_window(clean: DataFrame, size_ms: int = 100_000,
                                    rsd: float = 0.01) -> DataFrame:
    """Events and an approximate count of distinct keys per window."""
    d = clean.filter(F.col("key").isNotNull())
    return d.groupBy(window_start("event_ms", size_ms).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("key", rsd).alias("distinct_keys"))


def out_of_order_rate(clean: DataFrame) -> DataFrame:
    """Per key: events that arrived after an event of the key with a later
    event time."""
    prev = running_aggregate(clean.select("key", "event_id", "event_ms", "arrival_ms"), ["key"],
                             ["arrival_ms", "event_id"],
                             floor_div(F.col("arrival_ms"), KEY_SCAN_BUCKET_MS),
                             "event_ms", "__max_before", op="max", exclusive=True)
    flag = F.coalesce(F.col("event_ms") < F.col("__max_before"), F.lit(False)).cast("long")
    g = prev.groupBy("key").agg(F.count(F.lit(1)).alias("events"), F.sum(flag).alias("out_of_order"))
    return g.withColumn("share", (F.col("out_of_order") / F.col("events")).cast("double"))


def pane_latency(clean: DataFrame, index: WatermarkIndex, size_ms: int = 100_000) -> DataFrame:
    """Per window (across keys): how long after its end the watermark
    closed it.  Windows are few, so the lookup runs on distinct windows."""
    windows = clean.select(window_start("event_ms", size_ms).alias("window_start_ms")).distinct() \
        .withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    d = index.first_reaching(windows, "window_end_ms", "close_at_ms")
    return d.filter(F.col("close_at_ms").isNotNull()).select(
        "window_start_ms", "window_end_ms", "close_at_ms",
        (F.col("close_at_ms") - F.col("window_end_ms")).alias("wait_ms"))


def window_corrections(acc: DataFrame) -> DataFrame:
    """Per window with late events: the on-time size, late panes (distinct
    late arrival instants), late events and final size."""
    late = F.col("close_at_ms").isNotNull() & (F.col("arrival_ms") >= F.col("close_at_ms"))
    g = acc.groupBy("key", "window_start_ms").agg(
        F.sum(F.when(~late, F.col("new_rows")).otherwise(0)).alias("on_time_size"),
        F.count(F.when(late, 1)).alias("late_panes"),
        F.sum(F.when(late, F.col("new_rows")).otherwise(0)).alias("late_events"))
    return g.filter(F.col("late_panes") > 0).withColumn(
        "final_size", F.col("on_time_size") + F.col("late_events"))


def first_result_latency(acc: DataFrame, early_delay_ms: int = 5_000) -> DataFrame:
    """Per window: first admitted arrival, when and with which timing the
    first result is emitted."""
    g = acc.groupBy("key", "window_start_ms", "close_at_ms").agg(F.min("arrival_ms").alias("first_arrival_ms"))
    a, close = F.col("first_arrival_ms"), F.col("close_at_ms")
    early_at = a + early_delay_ms
    is_early = close.isNull() | (early_at < close)
    on_time = a < close
    result = F.when(is_early, early_at).when(on_time, close).otherwise(a)
    timing = F.when(is_early, F.lit("EARLY")).when(on_time, F.lit("ON_TIME")).otherwise(F.lit("LATE"))
    return g.select("key", "window_start_ms", "first_arrival_ms", result.alias("first_result_ms"),
                    timing.alias("first_timing"), (result - a).alias("latency_ms"))


def order_events(first: DataFrame) -> DataFrame:
    """Per key, events ordered by event time (missing times first, then
    event id) with position and the clamped difference to the previous
    event time."""
    nulls_first = F.when(F.col("event_ms").isNull(), F.lit(-(2 ** 62))).otherwise(
        floor_div(F.col("event_ms"), KEY_SCAN_BUCKET_MS))
    order = [F.col("event_ms").asc_nulls_first(), F.col("event_id")]
    d = first.select("key", "event_id", "event_ms").withColumn("__one", F.lit(1).cast("long"))
    d = running_aggregate(d, ["key"], order, nulls_first, [("__one", "position")])
    d = running_aggregate(d, ["key"], order, nulls_first, "event_ms", "__prev", op="max", exclusive=True)
    diff = F.col("event_ms") - F.col("__prev")
    # greatest and least skip nulls, so a missing difference must stay outside them.
    clamped = F.when(diff.isNotNull(), F.least(F.greatest(diff, F.lit(INT_MIN)), F.lit(INT_MAX)).cast("int"))
    return d.select("key", "event_id", "event_ms", "position", clamped.alias("diff_ms"))


def event_local_time(first: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each event's time as a wall-clock date-time in ``zone``."""
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock("event_ms"))
    return first.select("event_id", "event_ms", wall.alias("local_time"))


def event_fingerprint(arrivals: DataFrame) -> DataFrame:
    """One row per distinct event content with an identity string and the
    number of rows carrying it.  The string is the JSON of the five fields
    with nulls written as JSON null, so it differs exactly when a field
    differs."""
    fields = ["event_id", "key", "type", "event_ms", "tagged_late"]
    g = arrivals.groupBy(*fields).agg(F.count(F.lit(1)).alias("deliveries"))
    fp = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return g.select(*fields, fp.alias("fingerprint"), "deliveries")


def on_time_members(events: DataFrame) -> DataFrame:
    """Clean events in the on-time pane of their window (arrived before
    close_at, or all when the window closes only at end of input)."""
    return events.filter(F.col("close_at_ms").isNull() | (F.col("arrival_ms") < F.col("close_at_ms")))


def group_pane_events(members: DataFrame) -> DataFrame:
    return members.groupBy("key", "window_start_ms").agg(
        F.array_sort(F.collect_list("event_id")).alias("event_ids"),
        F.count(F.lit(1)).alias("pane_size"))


def sorted_pane_times(members: DataFrame) -> DataFrame:
    return members.groupBy("key", "window_start_ms").agg(
        F.array_sort(F.collect_list("event_ms")).alias("event_times"))


def aggregate_panes(members: DataFrame, *aggs: F.Column) -> DataFrame:
    """Run summary logic once per pane over its member events.

    ``aggs`` are aggregate expressions (partially aggregated, JVM-side);
    without them the summary is size, distinct types, event-time range and
    producer-tagged members."""
    if not aggs:
        aggs = (F.count(F.lit(1)).alias("pane_size"),
                F.count_distinct("type").alias("distinct_types"),
                F.min("event_ms").alias("first_event_ms"),
                F.max("event_ms").alias("last_event_ms"),
                F.count(F.when(F.col("tagged_late"), 1)).alias("late_tagged"))
    return members.groupBy("key", "window_start_ms").agg(*aggs)


def apply_to_panes(members: DataFrame, fn, schema) -> DataFrame:
    """Run a Python function once per pane: ``fn`` receives the pane's
    member rows as a pandas DataFrame and returns a pandas DataFrame of
    ``schema``.  Groups go to Python workers as Arrow batches; use
    ``aggregate_panes`` when the logic is expressible as aggregates."""
    return members.groupBy("key", "window_start_ms").applyInPandas(fn, schema)


def backlog_watermark(clean: DataFrame) -> DataFrame:
    """After the c-th on-time event arrives, the estimate is the c-th
    smallest event time of the whole on-time backlog.

    Two global ranks -- by arrival and by event time -- are computed with
    range-partitioned scans and matched with an equi-join on the rank.
    """
    backlog = clean.filter(~F.col("tagged_late")).select("event_id", "arrival_ms", "event_ms") \
        .withColumn("__one", F.lit(1).cast("long"))
    by_arrival = global_scan(backlog, ["arrival_ms", "event_id"], "__one", "seen")
    by_time = global_scan(backlog, ["event_ms", "event_id"], "__one", "__rank") \
        .select(F.col("__rank").alias("seen"), F.col("event_ms").alias("watermark_ms"))
    return by_arrival.join(by_time, "seen").select("event_id", "arrival_ms", "seen", "watermark_ms")


def generate_events(arrivals: DataFrame, n: int = 60, on_time: int = 50, seed: int = 42) -> DataFrame:
    """A jittered stand-in event table: per distinct key, ``n`` events about
    one second apart from the key's first event second, the last
    ``n - on_time`` labelled late.  Shifts and types come from a seeded hash
    of (key, k), ids from the key's rank, so the output does not depend on
    how the data is partitioned."""
    keys = arrivals.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("event_ms").alias("__first_ms")).filter(F.col("__first_ms").isNotNull())
    ranked = global_scan(keys.withColumn("__one", F.lit(1).cast("long")), ["key"], "__one", "__key_rank")
    rows = ranked.select("key", "__first_ms", "__key_rank",
                         F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    epoch = F.col("__first_ms") - F.pmod(F.col("__first_ms"), F.lit(1000))
    shift = F.lit(100) + F.pmod(F.xxhash64(F.col("key"), F.col("k"), F.lit(seed), F.lit("shift")), F.lit(2899))
    type_ = F.pmod(F.xxhash64(F.col("key"), F.col("k"), F.lit(seed), F.lit("type")), F.lit(10)).cast("int")
    return rows.select(
        "key", F.col("k").cast("int").alias("k"),
        ((F.col("__key_rank") - 1) * n + F.col("k") + 1).cast("long").alias("event_id"),
        (epoch + F.lit(1000) * (F.col("k") + 1) + shift).cast("long").alias("event_ms"),
        type_.alias("type"), (F.col("k") >= on_time).alias("tagged_late"))

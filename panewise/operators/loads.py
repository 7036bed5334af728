"""Tables that grow load by load.

A load is all rows whose arrival lies in one UTC hour; loads come in hour order,
one or several at a time.  Tables are only ever appended to, and a load appends
only what its table does not hold yet.  So a load that runs again changes
nothing, one that failed halfway is completed by running it again, and how the
log is split into loads leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panewise.operators.clean import EVENT_FIELDS, first_deliveries
from panewise.operators.lateness import HOUR_MS, with_fixed_window
from panewise.operators.scan import floor_div
from panewise.operators.watermark import WatermarkIndex
from panewise.sources.tables import ARRIVALS_SCHEMA

_fields = {f.name: f for f in ARRIVALS_SCHEMA}
EVENTS = T.StructType([_fields[c] for c in ("event_id", *EVENT_FIELDS, "arrival_ms", "log_offset")])
DELIVERIES = T.StructType([*EVENTS, T.StructField("deliveries", T.LongType())])
TOTALS = T.StructType([T.StructField("key", T.StringType()), *(T.StructField(c, T.LongType()) for c in (
    "window_start_ms", "arrival_hour_ms", "events", "first_arrival_ms", "last_arrival_ms"))])
SKETCHES = T.StructType([*(T.StructField(c, T.LongType()) for c in ("window_start_ms", "arrival_hour_ms", "new_events")),
                         T.StructField("devices", T.BinaryType())])


def hour_of(ms: str) -> F.Column:
    return floor_div(F.col(ms), HOUR_MS) * HOUR_MS


def read_loaded(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that loads append to; empty before the first one."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_events(rows: DataFrame, path: str) -> None:
    """Append each event with a time that the table does not hold yet, at its
    first delivery."""
    known = read_loaded(rows.sparkSession, path, EVENTS).select("event_id")
    first_deliveries(rows).join(known, "event_id", "left_anti").select(*EVENTS.names).write.mode("append").parquet(path)


def load_deliveries(rows: DataFrame, path: str) -> None:
    """Append how often each event was delivered at each instant."""
    known = read_loaded(rows.sparkSession, path, DELIVERIES).select("event_id", "arrival_ms")
    first = F.min_by(F.struct("log_offset", *EVENT_FIELDS), "log_offset").alias("first")
    instants = rows.filter("event_ms IS NOT NULL").groupBy("event_id", "arrival_ms").agg(first, F.count(F.lit(1)).alias("deliveries"))
    (instants.join(known, ["event_id", "arrival_ms"], "left_anti").select("*", "first.*").select(*DELIVERIES.names)
     .write.mode("append").parquet(path))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Each event once: its first delivery and how many there were."""
    first = F.min(F.struct("arrival_ms", "log_offset", *EVENT_FIELDS)).alias("first")
    merged = read_loaded(spark, path, DELIVERIES).groupBy("event_id").agg(first, F.sum("deliveries").alias("deliveries"))
    return merged.select("event_id", "first.*", "deliveries").select(*DELIVERIES.names)


def load_report(rows: DataFrame, events: DataFrame) -> DataFrame:
    """What each load of the raw ``rows`` brought the table of ``events``."""
    timed = F.when(F.col("event_ms").isNotNull(), F.col("log_offset"))
    loads = rows.groupBy(hour_of("arrival_ms").alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("event_ms").isNull(), 1)).alias("rejected"),
        F.count(timed).alias("timed"), F.count_distinct(timed).alias("offsets"))
    added = events.groupBy(hour_of("arrival_ms").alias("hour_start_ms")).agg(F.count(F.lit(1)).alias("new_events"))
    both = loads.join(added, "hour_start_ms", "left").withColumn("new_events", F.coalesce("new_events", F.lit(0)))
    return both.select("hour_start_ms", "rows", "rejected", (F.col("timed") - F.col("offsets")).alias("copies"), "new_events",
                       (F.col("offsets") - F.col("new_events")).alias("redeliveries"),
                       F.sum("new_events").over(Window.orderBy("hour_start_ms")).alias("table_events"))


def _append_new(changes: DataFrame, path: str, schema: T.StructType, keys: list[str]) -> None:
    known = read_loaded(changes.sparkSession, path, schema).select(*[F.col(k).alias(f"known_{k}") for k in keys])
    met = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
    changes.join(known, met, "left_anti").select(*schema.names).write.mode("append").parquet(path)


def _loaded_hours(rows: DataFrame, events: DataFrame) -> DataFrame:
    """The table's events that arrived in the hours of ``rows``."""
    low, high = rows.agg(F.min(hour_of("arrival_ms")), F.max(hour_of("arrival_ms"))).first()
    return events.filter(F.col("arrival_ms").between(low, high + HOUR_MS - 1)) if low is not None else events.limit(0)


def load_window_totals(rows: DataFrame, events: DataFrame, path: str, index: WatermarkIndex, size_ms: int, lateness_ms: int) -> None:
    """Append what the loads of ``rows`` add to each key's windows."""
    admitted = with_fixed_window(_loaded_hours(rows, events), index, size_ms, lateness_ms, close=False).filter("admitted")
    changes = admitted.groupBy("key", "window_start_ms", hour_of("arrival_ms").alias("arrival_hour_ms")).agg(
        F.count(F.lit(1)).alias("events"), F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))
    _append_new(changes, path, TOTALS, ["key", "window_start_ms", "arrival_hour_ms"])


def read_window_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_loaded(spark, path, TOTALS).groupBy("key", "window_start_ms").agg(
        F.sum("events").alias("events"), F.min("first_arrival_ms").alias("first_arrival_ms"), F.max("last_arrival_ms").alias("last_arrival_ms"))


def load_device_sketches(rows: DataFrame, events: DataFrame, path: str, index: WatermarkIndex, lateness_ms: int) -> None:
    """Append, for each hour of event time that gained events, a sketch of the
    keys that the new ones came from (standard error 0.8 %)."""
    keyed = _loaded_hours(rows, events).filter("key IS NOT NULL")
    admitted = with_fixed_window(keyed, index, HOUR_MS, lateness_ms, close=False).filter("admitted")
    changes = admitted.groupBy("window_start_ms", hour_of("arrival_ms").alias("arrival_hour_ms")).agg(
        F.count(F.lit(1)).alias("new_events"), F.hll_sketch_agg("key", 14).alias("devices"))
    _append_new(changes, path, SKETCHES, ["window_start_ms", "arrival_hour_ms"])


def read_device_history(spark: SparkSession, path: str) -> DataFrame:
    """Events and active devices of each hour as they stood after each load,
    from the sketches alone."""
    so_far = Window.partitionBy("window_start_ms").orderBy("arrival_hour_ms").rowsBetween(Window.unboundedPreceding, 0)
    return read_loaded(spark, path, SKETCHES).select(
        "window_start_ms", "arrival_hour_ms", "new_events", F.sum("new_events").over(so_far).alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("devices", F.lit(False)).over(so_far)).alias("devices"))

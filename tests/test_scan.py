"""The distributed scan and lookup helpers against plain single-partition
versions, on the odd tables (null keys, repeated rows, ties)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from panewise.operators.clean import first_deliveries
from panewise.operators.report import report_counters
from panewise.operators.scan import floor_div, global_scan, running_aggregate
from panewise.operators.watermark import WatermarkIndex
from panewise.sources.tables import read_arrivals, read_watermarks
from tests.helpers import canonical


def test_lookups_without_broadcast_equal_broadcast(spark, data_dir):
    root = f"{data_dir}/odd"
    clean = first_deliveries(read_arrivals(spark, root)).select("event_id", "event_ms", "arrival_ms")
    steps = read_watermarks(spark, root)
    small = WatermarkIndex(steps)
    big = WatermarkIndex(steps, max_broadcast_rows=0)
    assert small._at.broadcast and not big._at.broadcast

    def look(idx):
        d = idx.watermark_at(clean, "arrival_ms", "wm")
        d = idx.first_reaching(d, F.col("event_ms") + 10_000, "close")
        return d.toPandas()

    assert canonical(look(small)) == canonical(look(big))


def test_lookups_equal_a_direct_scan(spark, data_dir):
    root = f"{data_dir}/odd"
    clean = first_deliveries(read_arrivals(spark, root)).select("event_id", "arrival_ms")
    steps = read_watermarks(spark, root).filter(F.col("at_ms").isNotNull())
    got = WatermarkIndex(read_watermarks(spark, root)).watermark_at(clean, "arrival_ms", "wm").toPandas()
    s = steps.groupBy("at_ms").agg(F.max("watermark_ms").alias("w")).toPandas().sort_values("at_ms")
    s["eff"] = s.w.cummax().ffill()
    import bisect
    at, eff = s.at_ms.tolist(), s.eff.tolist()

    def at_time(t):
        i = bisect.bisect_right(at, t) - 1
        return None if i < 0 or eff[i] != eff[i] else int(eff[i])

    want = got[["event_id", "arrival_ms"]].copy()
    want["wm"] = [at_time(t) for t in want.arrival_ms]
    assert canonical(got[["event_id", "arrival_ms", "wm"]]) == canonical(want)


def test_running_aggregate_equals_plain_window(spark, data_dir):
    rows = read_arrivals(spark, f"{data_dir}/odd").select("key", "event_id", "arrival_ms", "log_offset", "type")
    order = ["arrival_ms", "log_offset"]
    rows = rows.dropDuplicates(["log_offset"])
    got = running_aggregate(rows, ["key"], order, floor_div(F.col("arrival_ms"), 60_000),
                            [(F.lit(1).cast("long"), "pos"), ("type", "type_sum")])
    got = running_aggregate(got, ["key"], order, floor_div(F.col("arrival_ms"), 60_000), "type", "prev_max",
                            op="max", exclusive=True)
    w = Window.partitionBy("key").orderBy(*order)
    want = rows.select("*", F.row_number().over(w).cast("long").alias("pos"),
                       F.sum("type").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("type_sum"),
                       F.max("type").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max"))
    cols = ["key", "log_offset", "pos", "type_sum", "prev_max"]
    assert canonical(got.select(*cols).toPandas()) == canonical(want.select(*cols).toPandas())


def test_global_scan_equals_row_number(spark, data_dir):
    rows = read_arrivals(spark, f"{data_dir}/odd").dropDuplicates(["log_offset"]) \
        .select("log_offset", "arrival_ms", F.lit(1).cast("long").alias("one"))
    got = global_scan(rows, ["arrival_ms", "log_offset"], "one", "pos")
    want = rows.select("log_offset", F.row_number().over(Window.orderBy("arrival_ms", "log_offset"))
                       .cast("long").alias("pos"))
    assert canonical(got.select("log_offset", "pos").toPandas()) == canonical(want.toPandas())


def test_global_scan_counts_rows_that_it_does_not_return(spark):
    rows = spark.range(1, 1001, 1, 7).select("id", (F.col("id") % 3 == 0).alias("wanted"))
    got = global_scan(rows, ["id"], [("id", "so_far"), (F.lit(1), "place")], keep="wanted").collect()
    assert sorted(map(tuple, got)) == [(n, True, n * (n + 1) // 2, n) for n in range(3, 1001, 3)]


def test_report_computes_panes_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    events = spark.range(100).select(F.col("id").alias("event_id"), F.col("id").alias("arrival_ms"))
    panes = spark.range(0, 100, 10, 2).selectExpr("'a' AS key", "0L AS window_start_ms", "1 AS pane_index", "id AS fired_at_ms", "3 AS phase",
                                                  "CAST(NULL AS LONG) AS tie_event_id", "10L AS new_rows")
    found = report_counters(events, panes.mapInPandas(count, panes.schema)).orderBy("firing_index").collect()
    assert [(r.firing_index, r.n_before, r.n_after) for r in found] == [(i + 1, 10 * i + 1, 10 * i + 10) for i in range(10)]
    assert computed.value == 10

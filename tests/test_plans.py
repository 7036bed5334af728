"""Plan checks: the fixed-window table path stays in the JVM but for one pass
over sorted counts where triggers depend on each other, and reads only the
columns it needs from the event log."""

from panewise.operators.clean import first_deliveries
from panewise.operators.lateness import late_loss_audit
from panewise.operators.panes import window_arrivals
from panewise.operators.scan import running_aggregate
from panewise.operators.watermark import WatermarkIndex
from panewise.plans import pane_jobs as pj
from panewise.plans.common import watermark_index
from panewise.sources.tables import read_arrivals

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "AggregateInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fixed_window_path_has_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clean = first_deliveries(read_arrivals(spark, root))
    idx = watermark_index(spark, root)
    for df in (window_arrivals(clean, idx, 100_000, 864_000_000, with_ids=True, reuse=False),
               late_loss_audit(clean, idx)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    for df in (pj.run_fixed_keep_late(spark, root), pj.run_fixed_drop_late(spark, root)):
        plan = _plan(df)
        assert [node for node in PYTHON_NODES if node in plan] == ["MapInArrow"] and plan.count("MapInArrow") == 1, plan


def test_event_scan_prunes_payload(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clean = first_deliveries(read_arrivals(spark, root))
    plan = _plan(late_loss_audit(clean, watermark_index(spark, root)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "event_id" in line]
    assert scans and all("payload" not in s for s in scans)
    assert all("IsNotNull(event_ms)" in s for s in scans)


def test_first_deliveries_take_one_shuffle_and_one_sort(spark, data_dir):
    plan = _plan(first_deliveries(read_arrivals(spark, f"{data_dir}/sf0.001"), with_deliveries=True))
    assert plan.count("Exchange ") == plan.count("Sort [") == 1, plan
    narrow = _plan(first_deliveries(read_arrivals(spark, f"{data_dir}/sf0.001")).select("event_id"))
    assert "tagged_late" not in narrow


def test_an_ordered_scan_shuffles_its_rows_once(spark, data_dir):
    rows = read_arrivals(spark, f"{data_dir}/sf0.001").select("key", "arrival_ms", "log_offset", "payload")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(running_aggregate(rows, ["key"], ["arrival_ms", "log_offset"], (rows.arrival_ms / 1000).cast("long"), "log_offset", "x"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The rows and the carries of their buckets are each dealt out once for the join; the totals take two small shuffles.
    assert plan.count("Exchange hashpartitioning(__part") == 2 and plan.count("Exchange ") == 4, plan


def test_window_scan_shuffles_counts_with_their_events(spark):
    """One shuffle of the events serves both their counts and the scan."""
    clean = spark.range(10).selectExpr("id AS event_id", "'a' AS key", "id AS event_ms", "id AS arrival_ms")
    steps = spark.createDataFrame([], "at_ms long, watermark_ms long")
    plan = _plan(window_arrivals(clean, WatermarkIndex(steps), 100_000, 0, with_ids=True, reuse=False))
    scan = plan.index("AS __inner0")
    assert "Exchange" not in plan[scan:plan.index("ObjectHashAggregate", scan)], plan

"""Stream results are appended once, whatever the batches, stops and growth of
the watermark log."""

import re

from pyspark.sql import functions as F

from panewise.operators.clean import first_deliveries
from panewise.operators.firing import Triggers
from panewise.operators.panes import dealt_policy_panes, fixed_policy_panes
from panewise.operators.watermark import WatermarkIndex
from panewise.plans import pane_jobs as pj
from panewise.plans.common import policy_rows
from panewise.sources.tables import read_arrivals, read_watermarks
from tests.helpers import canonical

COLUMNS = ["policy_id", "key", "window_start_ms", "pane_index", "fired_at_ms", "timing", "pane_size", "new_rows"]


def test_counts_alone_fire_until_the_window_expires(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    events, index = first_deliveries(read_arrivals(spark, root)), WatermarkIndex(read_watermarks(spark, root))
    whole = fixed_policy_panes(events, index, 100_000, 3_600_000, None, (3, 10), False, False)
    place = F.struct("key", F.floor(F.col("event_ms") / 100_000))
    dealt = dealt_policy_panes(events.withColumn("place", place).repartition("place"), index, 100_000, 3_600_000,
                               Triggers(None, (3, 10), False, False), "place")
    found = canonical(dealt.toPandas())
    assert found == canonical(whole.select(dealt.columns).toPandas()) and {r[4] for r in found} == {"EARLY", "LATE"}


def test_session_counts_hold_every_kept_event(spark, data_dir):
    from panewise.plans.lateness_jobs import run_policy_comparison
    root = f"{data_dir}/odd"
    kept = {r.policy_id: r.kept for r in run_policy_comparison(spark, root).collect()}
    found = pj.run_session_pane_counts(spark, root).toPandas()
    sessions = [p.policy_id for p in policy_rows(spark, root) if p.window_kind == "session"]
    assert found.groupby("policy_id").new_events.sum().to_dict() == {p: kept[p] for p in sessions}
    assert (found.pane_events >= found.new_events).all()

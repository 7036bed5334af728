"""The four standard policies on the 60-event scenario, including three
report rows documented for it (firings 1, 17 and 18 of the keep-late
policy)."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panewise.operators.clean import first_deliveries
from panewise.operators.panes import fixed_policy_panes
from panewise.operators.report import pane_report
from panewise.operators.watermark import WatermarkIndex
from panewise.plans.common import Policy
from tests.scenario import scenario

TEN_DAYS = 864_000_000
Q3 = Policy(103, "session_staged_count", "session", 5000, None, (3, 10, 15), False, False, TEN_DAYS)
Q4 = Policy(104, "session_watermark", "session", 5000, 8000, None, True, True, TEN_DAYS)


@pytest.fixture(scope="module")
def inputs(spark):
    arrivals, steps = scenario(spark)
    return first_deliveries(arrivals), WatermarkIndex(steps)


def _report(clean, index, **kw):
    panes = fixed_policy_panes(clean, index, **kw)
    size = kw["size_ms"]
    panes = panes.withColumn("window_end_ms", F.col("window_start_ms") + size)
    return pane_report(clean, panes).toPandas().sort_values("firing_index").reset_index(drop=True)


def test_keep_late_reproduces_published_rows(inputs):
    clean, index = inputs
    r = _report(clean, index, size_ms=100_000, lateness_ms=TEN_DAYS, early_delay_ms=5000)
    assert len(r) == 29
    row = {i + 1: r.iloc[i] for i in range(len(r))}
    a_label = "[2017-02-03T10:36:40.000Z..2017-02-03T10:38:20.000Z)"
    assert (row[1].window_label, row[1].is_first, row[1].timing, row[1].n_before, row[1].n_after,
            row[1].pane_size) == (a_label, True, "EARLY", 3, 3, 3)
    assert (row[17].timing, row[17].n_before, row[17].n_after, row[17].pane_size) == ("ON_TIME", 50, 49, 49)
    assert (row[18].timing, row[18].n_before, row[18].n_after, row[18].pane_size) == ("LATE", 51, 50, 50)
    for i in range(2, 17):
        assert (row[i].timing, row[i].pane_size, row[i].n_before, row[i].n_after) == ("EARLY", 3 * i, 3 * i, 3 * i)
    assert (row[19].is_first, row[19].timing, row[19].n_before, row[19].n_after, row[19].pane_size) == \
        (True, "EARLY", 51, 51, 1)
    for i in range(20, 29):
        assert (row[i].timing, row[i].n_before, row[i].n_after, row[i].pane_size) == ("LATE", i + 32, i + 32, i + 31)
    assert (row[29].is_last, row[29].timing, row[29].n_before, row[29].n_after, row[29].pane_size) == \
        (True, "ON_TIME", 60, 60, 1)


def test_drop_late_loses_the_ten_late_events(inputs):
    clean, index = inputs
    r = _report(clean, index, size_ms=10_000, lateness_ms=0, early_delay_ms=5000, fires_late=False)
    assert len(r) == 22
    on_time = r[r.timing == "ON_TIME"].sort_values("firing_index")
    assert list(on_time.pane_size) == [9, 10, 10, 10, 10, 1]
    assert list(on_time.n_before) == [10, 20, 30, 40, 50, 54]
    assert list(on_time.n_after) == [9, 19, 29, 39, 49, 50]
    assert on_time.is_last.all() and set(r.timing) == {"EARLY", "ON_TIME"}
    assert r.n_after.max() == 50


def test_two_keys_give_the_same_panes_per_key(spark):
    a1, s1 = scenario(spark, "k1")
    a2, _ = scenario(spark, "k2", id_offset=1000)
    clean = first_deliveries(a1.unionByName(a2))
    index = WatermarkIndex(s1)
    p = fixed_policy_panes(clean, index, 100_000, TEN_DAYS, early_delay_ms=5000).toPandas()
    cols = ["window_start_ms", "pane_index", "timing", "pane_size", "new_rows", "is_first", "is_last"]
    k1 = p[p.key == "k1"].sort_values(cols)[cols].reset_index(drop=True)
    k2 = p[p.key == "k2"].sort_values(cols)[cols].reset_index(drop=True)
    pd.testing.assert_frame_equal(k1, k2)
    r = pane_report(clean, p.pipe(lambda _: fixed_policy_panes(clean, index, 100_000, TEN_DAYS, early_delay_ms=5000))
                    .withColumn("window_end_ms", F.col("window_start_ms") + 100_000)).toPandas()
    assert r.n_after.max() == 120 and r.n_before.max() == 120

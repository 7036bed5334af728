"""Hand-worked boundary cases of the window, lateness and trigger rules.
Times are seconds from the Unix epoch; all inputs are made up for the
tests."""

import pytest

from panewise.operators.clean import first_deliveries
from panewise.operators.lateness import drop_expired, flag_late
from panewise.operators.panes import early_panes, fixed_policy_panes, window_arrivals
from panewise.operators.watermark import WatermarkIndex
from panewise.operators.windows import final_sessions, fixed_windows, session_windows
from panewise.plans.common import Policy
from panewise.sources.tables import ARRIVALS_SCHEMA, WATERMARK_SCHEMA

S = 1000  # one second in milliseconds
Q3 = Policy(103, "session_staged_count", "session", 5 * S, None, (3, 10, 15), False, False, 864_000_000)
Q4 = Policy(104, "session_watermark", "session", 5 * S, 8 * S, None, True, True, 864_000_000)


def events(spark, rows, key="k"):
    """rows: (event_id, event_s, arrival_s)."""
    data = [(eid, key, 0, int(round(e * S)), False, int(round(a * S)), eid, None) for eid, e, a in rows]
    return spark.createDataFrame(data, ARRIVALS_SCHEMA)


def steps(spark, pairs):
    return spark.createDataFrame([(int(a * S), None if w is None else int(w * S)) for a, w in pairs],
                                 WATERMARK_SCHEMA)


def test_window_edge(spark):
    c = first_deliveries(events(spark, [(1, 9.999, 20), (2, 10, 20)]))
    w = {r.event_id: r.window_start_ms for r in fixed_windows(c, 10 * S).collect()}
    assert w == {1: 0, 2: 10 * S}


def test_exact_gap_sessions(spark):
    c = first_deliveries(events(spark, [(1, 0, 20), (2, 5, 20), (3, 9.999, 20)]))
    s = sorted((r.session_start_ms, r.session_end_ms, r.events) for r in final_sessions(c, 5 * S).collect())
    assert s == [(0, 5 * S, 1), (5 * S, 14_999, 2)]
    per_event = {r.event_id: r.session_start_ms for r in session_windows(c, 5 * S).collect()}
    assert per_event == {1: 0, 2: 5 * S, 3: 5 * S}


def test_late_but_window_open_is_kept(spark):
    c = first_deliveries(events(spark, [(1, 11, 17)]))
    idx = WatermarkIndex(steps(spark, [(16, 16)]))
    assert flag_late(c, idx).first().is_late
    assert drop_expired(c, idx, 10 * S, 0).count() == 1


def test_expiry_edge(spark):
    c = first_deliveries(events(spark, [(1, 2, 30)]))
    kept = WatermarkIndex(steps(spark, [(29, 14.999)]))
    dropped = WatermarkIndex(steps(spark, [(29, 15)]))
    assert drop_expired(c, kept, 10 * S, 5 * S).count() == 1
    assert drop_expired(c, dropped, 10 * S, 5 * S).count() == 0


def test_no_watermark_yet(spark):
    c = first_deliveries(events(spark, [(1, 2, 1)]))
    idx = WatermarkIndex(steps(spark, [(5, None), (10, 100)]))
    r = flag_late(c, idx).first()
    assert r.watermark_ms is None and not r.is_late
    assert drop_expired(c, idx, 10 * S, 0).count() == 1


def test_deadline_chain_tie(spark):
    c = first_deliveries(events(spark, [(i + 1, 1, a) for i, a in enumerate([0, 2, 4, 5, 6, 20])]))
    idx = WatermarkIndex(steps(spark, [(1000, 0)]))
    acc = window_arrivals(c, idx, 100 * S, 0)
    e = sorted((r.fired_at_ms, r.pane_size) for r in early_panes(acc, 5 * S).collect())
    assert e == [(5 * S, 4), (11 * S, 5), (25 * S, 6)]


def test_late_only_window_has_one_first_late_pane(spark):
    c = first_deliveries(events(spark, [(1, 1, 20)]))
    idx = WatermarkIndex(steps(spark, [(12, 11), (1000, 10 ** 9)]))
    p = fixed_policy_panes(c, idx, 10 * S, 100 * S, early_delay_ms=5 * S).collect()
    assert [(r.timing, r.is_first, r.pane_size) for r in p] == [("LATE", True, 1)]


def test_simultaneous_late_rows_fire_once(spark):
    c = first_deliveries(events(spark, [(1, 1, 5), (2, 2, 20), (3, 3, 20)]))
    idx = WatermarkIndex(steps(spark, [(12, 11)]))
    p = fixed_policy_panes(c, idx, 10 * S, 100 * S, early_delay_ms=50 * S).toPandas()
    late = p[p.timing == "LATE"]
    assert list(late.pane_size) == [3] and list(late.new_rows) == [2]


def test_session_panes_do_not_depend_on_arrow_batch_size(spark, data_dir):
    from panewise.plans import pane_jobs as pj
    from tests.helpers import canonical
    root = f"{data_dir}/sf0.001"
    whole = pj.run_session_staged_count(spark, root).toPandas()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        pieces = pj.run_session_staged_count(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert canonical(whole) == canonical(pieces)


@pytest.mark.parametrize("early", [None, 3 * S])
@pytest.mark.parametrize("on_time", [False, True])
@pytest.mark.parametrize("late", [False, True])
def test_every_admitted_event_is_in_a_pane(spark, early, on_time, late):
    # Window 0 has events before and after its close at 12 s, window 10 only before, window 20 only after.
    c = first_deliveries(events(spark, [(1, 1, 2), (2, 2, 9), (3, 3, 15), (4, 11, 13), (5, 21, 45)]))
    idx = WatermarkIndex(steps(spark, [(12, 10), (30, 20), (40, 30)]))
    panes = fixed_policy_panes(c, idx, 10 * S, 100 * S, early_delay_ms=early, fires_on_time=on_time, fires_late=late).collect()
    for start, total in ((0, 3), (10 * S, 1), (20 * S, 1)):
        of_window = sorted((p for p in panes if p.window_start_ms == start), key=lambda p: p.pane_index)
        assert [p.pane_index for p in of_window] == list(range(1, len(of_window) + 1))
        assert sum(p.new_rows for p in of_window) == of_window[-1].pane_size == total

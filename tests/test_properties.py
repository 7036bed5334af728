"""Randomized properties on small made-up logs (ties, null times, repeated
deliveries, watermark regressions): fixed-window panes equal the
event-by-event simulation whatever the input partitioning, and the loss
audit balances."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panewise.operators.clean import first_deliveries
from panewise.operators.lateness import late_loss_audit, window_loss
from panewise.operators.panes import PANE_COLUMNS, fixed_policy_panes
from panewise.operators.watermark import WatermarkIndex
from panewise.sources.tables import ARRIVALS_SCHEMA, WATERMARK_SCHEMA
from tests import brute_force
from tests.helpers import canonical

S = 1000

event = st.tuples(st.integers(1, 25),                      # event id (repeats = redeliveries)
                  st.sampled_from(["a", "b", None]),         # key
                  st.one_of(st.none(), st.integers(0, 60)),  # event second (null allowed)
                  st.integers(0, 90))                        # arrival second
step = st.tuples(st.integers(0, 100), st.one_of(st.none(), st.integers(0, 80)))


def frames(spark, events, steps):
    rows, seen = [], {}
    for off, (eid, key, ev_s, arr_s) in enumerate(events):
        # A redelivery repeats the event's fields; only arrival and offset differ.
        key, ev_s = seen.setdefault(eid, (key, ev_s))
        rows.append((eid, key, eid % 10, None if ev_s is None else ev_s * S + eid, False, arr_s * S, off, None))
    arrivals = spark.createDataFrame(rows, ARRIVALS_SCHEMA)
    wm = spark.createDataFrame([(a * S, None if w is None else w * S) for a, w in steps], WATERMARK_SCHEMA)
    return arrivals, wm


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30), st.lists(step, min_size=1, max_size=12),
       st.sampled_from([(10 * S, 0, False), (20 * S, 30 * S, True)]))
def test_fixed_panes_equal_simulation(spark, events, steps, policy):
    size, lateness, late = policy
    arrivals, wm = frames(spark, events, steps)
    index = WatermarkIndex(wm)
    got = fixed_policy_panes(first_deliveries(arrivals.repartition(3)), index, size, lateness,
                             early_delay_ms=5 * S, fires_late=late).select(*PANE_COLUMNS).toPandas()
    want = brute_force.fixed_panes(arrivals.toPandas(), wm.toPandas(), size, lateness, 5 * S, late)
    assert canonical(got) == canonical(want)
    loss = window_loss(first_deliveries(arrivals), index, size, lateness).toPandas()
    audit = late_loss_audit(first_deliveries(arrivals), index, size, lateness).toPandas()
    assert (loss.ingested == loss.kept + loss.lost).all()
    assert audit.ingested.sum() == loss.ingested.sum() and audit.lost.sum() == loss.lost.sum()
    assert pd.Series(audit.lost >= 0).all()

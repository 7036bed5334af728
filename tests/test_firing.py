"""Panes of triggers that depend on each other, against a plain simulation of
made-up windows, whatever the batches their rows come in."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panewise.operators.firing import NEVER, ROW_COLUMNS, ROWS, Firing, Triggers
from panewise.plans import pane_jobs as pj
from tests import brute_force


def simulate(arrivals, close, expire, t):
    """(fired at, timing, size, new events) of each pane of one window."""
    panes, size, last, first, stage = [], 0, 0, None, 0

    def emit(at, timing):
        nonlocal last, first
        panes.append((at, timing, size, size - last))
        last, first = size, None

    early = [a for a in arrivals if a < close]
    for a in early:
        if first is not None and t.delay_ms is not None and a > first + t.delay_ms:
            emit(first + t.delay_ms, "EARLY")
        size += 1
        first = a if first is None else first
        if t.thresholds and size - last >= t.thresholds[min(stage, len(t.thresholds) - 1)]:
            stage += 1
            emit(a, "EARLY")
    if first is not None and t.delay_ms is not None and first + t.delay_ms < close:
        emit(first + t.delay_ms, "EARLY")
    if early and t.on_time:
        emit(close, "ON_TIME")
    late = arrivals[len(early):]
    for a, following in zip(late, [*late[1:], None]):
        size += 1
        if t.late and following != a:
            emit(a, "LATE")
    if size > last:
        emit(expire, "ON_TIME" if close == expire else "LATE")
    return panes


def test_panes_equal_the_simulation():
    rng, n = np.random.default_rng(4), 0
    for _ in range(400):
        delay = rng.choice([0, 3, 5, 20])
        t = Triggers(int(delay) or None, tuple(rng.integers(1, 6, rng.integers(0, 4)).tolist()), bool(rng.integers(2)), bool(rng.integers(2)))
        rows, want = [], []
        for w in range(rng.integers(1, 6)):
            close = int(rng.choice([NEVER, *rng.integers(5, 80, 9)]))
            expire = min(close + int(rng.choice([0, 30, NEVER])), NEVER)
            arrivals = sorted(a for a in rng.integers(0, 130, rng.integers(1, 60)).tolist() if a < expire)
            place = (None if w == 0 else f"k{w // 2}", w * 100)
            rows += [(*place, *(None if x == NEVER else x for x in (close, expire)), int(a), int(c)) for a, c in zip(*np.unique(arrivals, return_counts=True))]
            want += [(*place, i + 1, None if at == NEVER else at, *rest) for i, (at, *rest) in enumerate(simulate(arrivals, close, expire, t))]
        table = pa.Table.from_pylist([dict(zip(["key", *ROW_COLUMNS], r)) for r in rows], ROWS)
        firing, found, at = Firing(t), [], 0
        while at < len(table):
            step = int(rng.choice([1, 2, 5, 17, 1000]))
            found += firing.feed(table.slice(at, step), False).to_pylist()
            at += step
        found += firing.feed(ROWS.empty_table(), True).to_pylist()
        assert [tuple(r.values())[:7] for r in found] == want
        n += len(want)
    assert n > 5000


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_mixed_policy_on_the_log(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    events = brute_force.clean_events(pd.read_parquet(f"{root}/event_arrivals.parquet"))
    steps = brute_force.Steps(pd.read_parquet(f"{root}/watermark_steps.parquet"))
    events["window"] = events.event_ms.astype("int64") // 100_000 * 100_000
    want = []
    for (key, start), part in events.groupby(["key", "window"], dropna=False):
        close, expire = (NEVER if t is None else t for t in (steps.first_reaching(start + 100_000), steps.first_reaching(start + 864_100_000)))
        arrivals = sorted(a for a in part.arrival_ms.tolist() if a < expire)
        want += [(None if pd.isna(key) else key, start, i + 1, None if at == NEVER else at, *rest)
                 for i, (at, *rest) in enumerate(simulate(arrivals, close, expire, Triggers(5000, (3,))))]
    found = [tuple(r) for r in pj.run_count_or_delay_panes(spark, root).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_report_counts_in_firing_order(spark, data_dir):
    root = f"{data_dir}/odd"
    arrivals, steps = (pd.read_parquet(f"{root}/{t}.parquet") for t in ("event_arrivals", "watermark_steps"))
    panes = brute_force.fixed_panes(arrivals, steps, 100_000, 864_000_000, 5000, True)
    panes["at"] = panes.fired_at_ms.astype(float).fillna(np.inf)
    panes["rank"] = panes.timing.map({"ON_TIME": 0, "LATE": 1, "EARLY": 2})
    panes["name"] = [b"" if pd.isna(k) else b"1" + k.encode() for k in panes.key]
    panes = panes.sort_values(["at", "rank", "name", "window_start_ms"]).reset_index(drop=True)
    times = np.sort(brute_force.clean_events(arrivals).arrival_ms.to_numpy())
    before = np.where(panes["rank"] == 0, np.searchsorted(times, panes["at"]), np.searchsorted(times, panes["at"], "right"))
    found = pj.run_fixed_keep_late_report(spark, root).toPandas().sort_values("firing_index")
    assert found.firing_index.tolist() == list(range(1, len(panes) + 1))
    assert found.n_before.tolist() == before.tolist() and found.n_after.tolist() == panes.new_rows.cumsum().tolist()
    for c in ("window_start_ms", "timing", "pane_size", "is_first", "is_last"):
        assert found[c].tolist() == panes[c].tolist()

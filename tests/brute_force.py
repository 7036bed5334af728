"""Slow, event-by-event Python versions of the fixed-window pane rules,
used only to check the distributed operators on small tables."""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd


def clean_events(arrivals: pd.DataFrame) -> pd.DataFrame:
    a = arrivals[arrivals.event_ms.notna()].sort_values(["event_id", "arrival_ms", "log_offset"])
    return a.drop_duplicates("event_id").copy()


class Steps:
    def __init__(self, steps: pd.DataFrame):
        s = steps[steps.at_ms.notna()].groupby("at_ms").watermark_ms.max().sort_index()
        at, eff, best = [], [], None
        for t, w in s.items():
            if not pd.isna(w):
                best = w if best is None else max(best, w)
            if best is not None:
                at.append(int(t))
                eff.append(int(best))
        self.at, self.eff = at, eff

    def first_reaching(self, x: int):
        i = bisect.bisect_left(self.eff, x)
        return self.at[i] if i < len(self.at) else None

    def at_time(self, t: int):
        i = bisect.bisect_right(self.at, t) - 1
        return self.eff[i] if i >= 0 else None


def fixed_panes(arrivals: pd.DataFrame, steps: pd.DataFrame, size: int, lateness: int, delay: int,
                fires_late: bool) -> pd.DataFrame:
    c = clean_events(arrivals)
    st = Steps(steps)
    c["ws"] = c.event_ms.astype("int64") - np.mod(c.event_ms.astype("int64"), size)
    out = []
    for (key, ws), g in c.groupby(["key", "ws"], dropna=False):
        close = st.first_reaching(ws + size)
        expire = st.first_reaching(ws + size + lateness)
        g = g[[expire is None or a < expire for a in g.arrival_ms]].sort_values(["arrival_ms", "event_id"])
        arr = [int(a) for a in g.arrival_ms]
        if not arr:
            continue
        panes = []
        pre = [a for a in arr if close is None or a < close]
        i, last = 0, 0
        while i < len(pre):
            d = pre[i] + delay
            if close is not None and d >= close:
                break
            size_at = sum(1 for a in pre if a <= d)
            panes.append((d, "EARLY", size_at, size_at - last, False))
            last = size_at
            i = size_at
        if pre:
            panes.append((close, "ON_TIME", len(pre), len(pre) - last, close is None or lateness == 0))
            last = len(pre)
        if fires_late and close is not None:
            for t in sorted(set(a for a in arr if a >= close)):
                n = sum(1 for a in arr if a <= t)
                panes.append((t, "LATE", n, n - last, False))
                last = n
        for idx, (t, timing, n, new, is_last) in enumerate(panes, start=1):
            out.append((None if pd.isna(key) else key, int(ws), idx, t, timing, n, new, idx == 1, is_last))
    return pd.DataFrame(out, columns=["key", "window_start_ms", "pane_index", "fired_at_ms", "timing",
                                      "pane_size", "new_rows", "is_first", "is_last"])

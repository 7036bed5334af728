"""The panes of fixed windows under triggers that depend on each other.

Before a window closes, a pane may fire by count or by delay, whichever comes
first, and the arrival after it starts the next pane.  Which arrivals start a
pane follows from links: each arrival points to the one that would start the next
pane if it started one itself, and the links are doubled until the panes of all
windows are known.

Rows stream through a task by window and arrival.  What is held of a window is
one batch and the arrivals of the pane that is still open, never the whole
window; and since rows are counts per arrival instant, a busy key makes a task no
longer than the milliseconds it covers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers may not have this package installed; ship this module's functions with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEVER = 2 ** 62
ROW_COLUMNS = ["window_start_ms", "close_at_ms", "expire_at_ms", "arrival_ms", "new_rows"]
ROWS = pa.schema([("key", pa.string()), *((c, pa.int64()) for c in ROW_COLUMNS)])
PANE_SCHEMA = ("key string, window_start_ms long, pane_index int, fired_at_ms long, timing string, pane_size long, "
               "new_rows long, is_first boolean, is_last boolean")
TIMINGS = np.array(["EARLY", "ON_TIME", "LATE"])
EARLY, ON_TIME, LATE = range(3)


@dataclass(frozen=True)
class Triggers:
    """When a window emits: before it closes, ``thresholds`` new events (in
    turn, the last repeating) or ``delay_ms`` after the first new one; at its
    close; at once for each late arrival."""

    delay_ms: int | None = None
    thresholds: tuple[int, ...] = ()
    on_time: bool = True
    late: bool = True


@dataclass
class OpenWindow:
    """What is known of a window whose rows go on in the next batch."""

    size: int = 0       # events before the rows that are held
    emitted: int = 0    # events in its latest pane
    panes: int = 0
    stage: int = 0
    closed: bool = False


def _reached(links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Everything that the links lead to from ``starts``; a link to the last
    place leads nowhere."""
    reached = np.zeros(len(links), dtype=bool)
    reached[starts] = True
    while (links != len(links) - 1).any():
        reached[links[reached]] = True
        links = links[links]
    reached[-1] = False
    return reached


class Firing:
    """Panes of rows sorted by window and arrival, batch by batch."""

    def __init__(self, triggers: Triggers):
        self.t = triggers
        self.held: pa.Table | None = None
        self.open = OpenWindow()

    def feed(self, rows: pa.Table, end: bool) -> pa.Table:
        """The panes that ``rows`` settle; at the end, all that are left."""
        rows = rows.cast(ROWS)
        if self.held is not None:
            rows = pa.concat_tables([self.held, rows])
        if not len(rows):
            return pa.table([pa.array([], f.type) for f in self._columns(rows, *[np.zeros(0, dtype=np.int64)] * 7)], names=self.names)
        start, close, expire, arrival, new = (rows.column(c).fill_null(NEVER).to_numpy() for c in ROW_COLUMNS)
        key = rows.column("key").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (start[1:] != start[:-1])))
        window = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        close, expire = close[first], expire[first]
        states = [self.open] + [OpenWindow()] * (len(first) - 1)
        size0, emitted, panes, stage, closed = (np.array([getattr(s, f) for s in states]) for f in ("size", "emitted", "panes", "stage", "closed"))
        counted = np.cumsum(new)
        size = counted - np.append(0, counted[first[1:] - 1])[window] + size0[window]
        last = np.append(first[1:], len(rows)) - 1
        going_on = np.zeros(len(first), dtype=bool)
        going_on[-1] = not end
        before = arrival < close[window]
        passed = ~going_on | ~before[last]  # nothing more can come before the close
        fired = []  # (window, time, timing, size)

        pending = None
        if self.t.delay_ms is not None or self.t.thresholds:
            early, pending = self._early(window, arrival, new, size, before, close, stage, passed)
            fired.append(early)
        total_before = np.maximum.reduceat(np.where(before, size, 0), first)
        total_before = np.maximum(total_before, np.where(closed, 0, size0))
        if self.t.on_time:
            w = np.flatnonzero(passed & ~closed & (total_before > 0))
            fired.append((w, close[w], np.full(len(w), ON_TIME), total_before[w]))
        if self.t.late:
            r = np.flatnonzero(~before & (new > 0))
            fired.append((window[r], arrival[r], np.full(len(r), LATE), size[r]))
        w, time, timing, held = (np.concatenate(x) for x in zip(*fired)) if fired else [np.zeros(0, dtype=np.int64)] * 4
        # What is pending when the window expires makes its last pane.
        latest = emitted.copy()
        np.maximum.at(latest, w, held)
        rest = np.flatnonzero(~going_on & (size[last] > latest))
        w, time, timing, held = (np.concatenate(x) for x in zip((w, time, timing, held), (
            rest, expire[rest], np.where(close[rest] == expire[rest], ON_TIME, LATE), size[last[rest]])))
        closing = np.arange(len(w)) >= len(w) - len(rest)
        order = np.lexsort((timing, time, held, w))
        w, time, timing, held, closing = (x[order] for x in (w, time, timing, held, closing))
        new_window = np.append(True, w[1:] != w[:-1])[:len(w)]
        previous = np.where(new_window, emitted[w], np.append(0, held[:-1])[:len(w)])
        place = np.arange(len(w))
        index = place - np.maximum.accumulate(np.where(new_window, place, 0)) + panes[w] + 1 if len(w) else place

        self.held = None
        if not end:
            self._hold(rows, size, new, last, passed, pending, latest, panes, np.bincount(w, minlength=len(first)), stage)
        return pa.table(self._columns(rows, first[w], index, time, timing, held, held - previous, closing), names=self.names)

    def _early(self, window, arrival, new, size, before, close, stage, passed):
        """Panes before the close, and the open pane of the last window as
        (row, size before it, stage)."""
        delay, stages = self.t.delay_ms, self.t.thresholds or (NEVER,)
        rows = np.flatnonzero(before & (new > 0))
        if self.t.thresholds:  # one unit for each event
            unit = np.repeat(rows, new[rows])
            nth = np.arange(len(unit)) - np.repeat(np.cumsum(new[rows]) - new[rows], new[rows])
            upto = size[unit] - new[unit] + nth + 1
        else:
            unit, upto = rows, size[rows]
        n, of = len(unit), window[unit]
        begin = np.flatnonzero(np.append(True, of[1:] != of[:-1])[:n])
        past = np.append(begin[1:], n)[np.searchsorted(begin, np.arange(n), "right") - 1] if n else begin
        if delay is None:
            due, until = np.full(n, NEVER), past
        else:
            due, low = arrival[unit] + delay, int(arrival.min())
            span = int(arrival.max()) - low + delay + 2
            until = np.minimum(np.searchsorted(of * span + arrival[unit] - low, of * span + due - low, "right"), past)
        # Nodes are (stage, unit); a pane from one ends before unit ``stop``.
        nodes = len(stages) * n
        link, fires, stop, at = np.full(nodes + 1, nodes), np.zeros(nodes, bool), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        for k, threshold in enumerate(stages):
            part, full = slice(k * n, k * n + n), np.arange(n) + min(threshold, n + 1)
            by_count = full <= until
            seen = passed[of] | (until < past)  # arrivals up to the deadline are complete
            by_delay = ~by_count & (due < close[of]) & seen & (delay is not None)
            stop[part], fires[part] = np.where(by_count, full, until), by_count | by_delay
            at[part] = np.where(by_count, arrival[unit[np.minimum(full, n) - 1]] if n else 0, due)
            following = np.where(by_count, min(k + 1, len(stages) - 1), k) * n + stop[part]
            link[part] = np.where(fires[part] & (stop[part] < past), following, nodes)
        reached = np.flatnonzero(_reached(link, np.minimum(stage[of[begin]], len(stages) - 1) * n + begin))
        shot = reached[fires[reached]]
        pending = None
        if n and not passed[-1] and of[-1] == len(passed) - 1:
            latest = reached[np.isin(reached % n, np.arange(begin[-1], n))]
            node = int(latest[np.argmax(latest % n)])
            k, u = divmod(node, n)
            if fires[node]:  # its pane took all there is
                by_count = int(stop[node]) - u == stages[k]
                pending = (None, int(upto[-1]), min(k + by_count, len(stages) - 1))
            else:
                first_upto = int(upto[u]) - (1 if self.t.thresholds else int(new[unit[u]]))
                pending = (int(unit[u]), first_upto, k)
        return (of[shot % n] if n else of, at[shot], np.full(len(shot), EARLY), upto[stop[shot] - 1]), pending

    def _hold(self, rows, size, new, last, passed, pending, latest, panes, fired, stage) -> None:
        """Keep of the last window what its next panes need."""
        row, known, k = pending or (None, int(size[-1]), int(stage[-1]))
        self.open = OpenWindow(known, int(latest[-1]), int(panes[-1] + fired[-1]), k, bool(passed[-1]))
        marker = rows.slice(len(rows) - 1).set_column(rows.schema.get_field_index("new_rows"), "new_rows", pa.array([0]))
        if row is None:
            self.held = marker  # a row without events stands for the window
        else:
            counts = new[row:].copy()
            counts[0] = size[row] - known
            self.held = rows.slice(row).set_column(rows.schema.get_field_index("new_rows"), "new_rows", pa.array(counts))

    names = [c.split()[0] for c in PANE_SCHEMA.split(", ")]

    @staticmethod
    def _columns(rows, row, index, time, timing, size, new, closing) -> list[pa.Array]:
        take = pa.array(row)
        return [rows.column("key").combine_chunks().take(take), rows.column("window_start_ms").combine_chunks().take(take),
                pa.array(index.astype(np.int32)), pa.array(time, mask=time == NEVER), pa.array(TIMINGS[timing], pa.string()),
                pa.array(size), pa.array(new), pa.array(index == 1), pa.array(closing, pa.bool_())]


def fire_panes(counts: DataFrame, triggers: Triggers, dealt: bool = False) -> DataFrame:
    """All panes of the windows in ``counts``: admitted events per key, window
    (with its close and expiry) and arrival instant.  Where each window already
    lies in one partition, ``dealt`` saves the shuffle."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firing, schema = Firing(triggers), None
        for batch in batches:
            if len(batch):
                schema = batch.schema
                yield from firing.feed(pa.Table.from_batches([batch]), False).to_batches()
        if schema:
            yield from firing.feed(schema.empty_table(), True).to_batches()

    rows = counts.select("key", *ROW_COLUMNS)
    return ((rows if dealt else rows.repartition("key", "window_start_ms"))
            .sortWithinPartitions("key", "window_start_ms", "arrival_ms").mapInArrow(of_task, PANE_SCHEMA))

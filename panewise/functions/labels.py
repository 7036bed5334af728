"""Column expressions for rendering windows and report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window bounds are written as ISO-8601 UTC instants with milliseconds.
ISO_MS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def utc_wall_clock(ms: str | Column) -> Column:
    """The UTC wall-clock date-time (timestamp_ntz) of epoch milliseconds.

    It is counted from the epoch and never passes through the session's local
    time, in which an hour repeats when daylight saving ends.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    zero = F.lit(0)
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        zero, zero, zero, (c.cast("decimal(20,0)") / 1000).cast("decimal(18,6)"))


def iso_utc(ms: str | Column) -> Column:
    return F.date_format(utc_wall_clock(ms), ISO_MS_FORMAT)


def window_label(start_ms: str | Column, end_ms: str | Column) -> Column:
    """``[start..end)`` with both bounds in ISO UTC with milliseconds."""
    return F.concat(F.lit("["), iso_utc(start_ms), F.lit(".."), iso_utc(end_ms), F.lit(")"))


def csv_line(*cols: str | Column) -> Column:
    """Unquoted comma-separated fields; booleans print as true / false."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(",", *parts)


def pane_csv_line(firing_index: str = "firing_index", window: str = "window_label",
                  is_first: str = "is_first", is_last: str = "is_last", timing: str = "timing",
                  n_before: str = "n_before", n_after: str = "n_after", n: str = "pane_size") -> Column:
    """The eight-field report line: triggers, window, is_first, is_last,
    timing, n_before, n_after, N."""
    return csv_line(firing_index, window, is_first, is_last, timing, n_before, n_after, n)

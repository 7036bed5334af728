"""Column expressions that classify and parse pane-report text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.functions.labels import utc_wall_clock

INTEGER = r"^[+-]?[0-9]+$"
TIMINGS = ["EARLY", "ON_TIME", "LATE"]


def clean_line(c: str = "line") -> Column:
    """Drop one trailing carriage return, then surrounding white space."""
    no_cr = F.regexp_replace(F.col(c), "\r$", "")
    return F.regexp_replace(no_cr, r"^\s+|\s+$", "")


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def _int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER), c.try_cast("long"))


def parsed_line(text: Column) -> Column:
    """Struct with ``status`` ('empty', 'header', 'valid', 'malformed') and,
    for valid lines, the eight typed fields."""
    fields = F.split(text, ",", -1)
    f = [_field(fields, i) for i in range(1, 9)]
    triggers, n_before, n_after, n = _int(f[0]), _int(f[5]), _int(f[6]), _int(f[7])
    is_bool = [F.lower(f[2]).isin("true", "false"), F.lower(f[3]).isin("true", "false")]
    valid = ((F.size(fields) == 8) & triggers.isNotNull() & f[1].startswith("[") & f[1].endswith(")")
             & is_bool[0] & is_bool[1] & f[4].isin(*TIMINGS)
             & n_before.isNotNull() & n_after.isNotNull() & n.isNotNull())
    status = (F.when(text == "", "empty")
              .when(text.startswith("triggers,"), "header")
              .when(F.coalesce(valid, F.lit(False)), "valid")
              .otherwise("malformed"))
    ok = status == "valid"
    return F.struct(
        status.alias("status"),
        F.when(ok, triggers).alias("triggers"),
        F.when(ok, f[1]).alias("window"),
        F.when(ok, F.lower(f[2]) == "true").alias("is_first"),
        F.when(ok, F.lower(f[3]) == "true").alias("is_last"),
        F.when(ok, f[4]).alias("timing"),
        F.when(ok, n_before).alias("n_before"),
        F.when(ok, n_after).alias("n_after"),
        F.when(ok, n).alias("n"))


def window_day(window: Column) -> Column:
    """UTC date of (window end - 1 ms) for '[ISO..ISO)' labels with full
    dates; null for time-only labels."""
    end = F.regexp_extract(window, r"^\[(.*)\.\.(.*)\)$", 2)
    iso = end.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T")
    ts = F.try_to_timestamp(end, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    ts = F.coalesce(ts, F.try_to_timestamp(end, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    end_ms = F.unix_millis(ts) - 1
    day = F.to_date(utc_wall_clock(end_ms))
    return F.when(iso, day)

"""Shared inputs of the jobs: clean events, the watermark index and
policies, read from a folder of tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.clean import first_deliveries
from panewise.operators.watermark import WatermarkIndex
from panewise.sources.tables import read_arrivals, read_policies, read_watermarks, table_path

# The four standard policies and their ids in the policy table.
KEEP_LATE, DROP_LATE, SESSION_STAGED_COUNT, SESSION_WATERMARK = 101, 102, 103, 104

TEN_DAYS_MS = 864_000_000


@dataclass(frozen=True)
class Policy:
    """A windowing policy: window kind and size (or session gap), early
    delay, count thresholds, on-time and late firing, allowed lateness."""

    policy_id: int
    policy_name: str
    window_kind: str
    size_ms: int
    early_delay_ms: int | None
    count_thresholds: tuple[int, ...] | None
    fires_on_time: bool
    fires_late: bool
    allowed_lateness_ms: int
    accumulating: bool = True


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return first_deliveries(read_arrivals(spark, root))


_INDEXES: dict[tuple, WatermarkIndex] = {}


def watermark_index(spark: SparkSession, root: str) -> WatermarkIndex:
    """The watermark index of a table folder.  The index is small (one row
    per change of the watermark), so it is built once per session and
    folder, and rebuilt when the table's files change."""
    path = table_path(root, "watermark_steps")
    try:
        stamp = max(os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(path) for f in fs) \
            if os.path.isdir(path) else os.path.getmtime(path)
    except (OSError, ValueError):
        stamp = None
    cache_key = (spark.sparkContext.applicationId, path, stamp)
    if stamp is None or cache_key not in _INDEXES:
        index = WatermarkIndex(read_watermarks(spark, root))
        if stamp is None:
            return index
        _INDEXES[cache_key] = index
    return _INDEXES[cache_key]


def policy_rows(spark: SparkSession, root: str) -> list[Policy]:
    """The policy table is configuration (a handful of rows), read to the
    driver to parameterize the jobs."""
    return [to_policy(r.asDict()) for r in read_policies(spark, root).orderBy("policy_id").collect()]


def to_policy(r: dict) -> Policy:
    th = r.get("count_thresholds")
    return Policy(
        policy_id=int(r["policy_id"]), policy_name=r["policy_name"], window_kind=r["window_kind"],
        size_ms=int(r["size_ms"]),
        early_delay_ms=None if r.get("early_delay_ms") is None else int(r["early_delay_ms"]),
        count_thresholds=None if th is None else tuple(int(t) for t in th),
        fires_on_time=bool(r["fires_on_time"]), fires_late=bool(r["fires_late"]),
        allowed_lateness_ms=int(r["allowed_lateness_ms"]),
        accumulating=bool(r.get("accumulating", True)))


def load_policy(spark: SparkSession, root: str, policy_id: int) -> Policy:
    rows = read_policies(spark, root).filter(F.col("policy_id") == policy_id).collect()
    if not rows:
        raise KeyError(f"no policy {policy_id}")
    return to_policy(rows[0].asDict())

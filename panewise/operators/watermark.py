"""The stream's watermark: effective value, as-of lookups and log checks.

The effective watermark at processing time t is the greatest non-null
``watermark_ms`` logged at or before t; it never moves back.  Two lookups
drive every windowing rule:

* ``watermark_at(t)``: the effective watermark when a row arrives at t;
* ``first_reaching(x)``: the processing time of the first step whose
  effective watermark is >= x -- when a window ending at x closes, or when
  it expires (x = end + allowed lateness).  Null means "never, until the
  end of input".

Both are answered from the change points of the effective watermark (one
row per distinct value), a table that grows with the stream's duration, not
with its data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.operators.scan import MAX_BROADCAST_INDEX_ROWS, RangeIndex, floor_div, running_aggregate

HOUR_MS = 3_600_000


def step_maxima(steps: DataFrame) -> DataFrame:
    """One row per distinct step time: the greatest watermark logged then."""
    return (steps.filter(F.col("at_ms").isNotNull())
            .groupBy("at_ms").agg(F.max("watermark_ms").alias("watermark_ms")))


def effective_watermarks(steps: DataFrame) -> DataFrame:
    """Per distinct step time: ``at_ms``, ``watermark_ms`` (greatest logged
    at that time) and ``effective_ms`` (running maximum; null before the
    first estimate).  The running maximum is a bucketed scan, so a long
    watermark log is not ordered in one task."""
    per_time = step_maxima(steps)
    return running_aggregate(per_time, [], ["at_ms"], floor_div(F.col("at_ms"), HOUR_MS),
                             "watermark_ms", "effective_ms", op="max")


def watermark_changes(steps: DataFrame) -> DataFrame:
    """Change points of the effective watermark: ``at_ms`` where it first
    takes the value ``effective_ms``, the previous value and the next
    change time.

    The effective watermark never decreases, so the previous value is the
    running maximum of earlier values, and the next change time is the
    least later change time (a running maximum of negated times, scanned
    from the end)."""
    eff = effective_watermarks(steps).filter(F.col("effective_ms").isNotNull())
    changes = eff.groupBy("effective_ms").agg(F.min("at_ms").alias("at_ms"))
    bucket = floor_div(F.col("at_ms"), HOUR_MS)
    changes = running_aggregate(changes, [], ["at_ms"], bucket, "effective_ms", "prev_effective_ms",
                                op="max", exclusive=True)
    backwards = changes.withColumn("__neg_at", -F.col("at_ms"))
    backwards = running_aggregate(backwards, [], ["__neg_at"], floor_div(F.col("__neg_at"), HOUR_MS),
                                  "__neg_at", "__next_neg", op="max", exclusive=True)
    return backwards.select("effective_ms", "at_ms", (-F.col("__next_neg")).alias("next_at_ms"),
                            "prev_effective_ms")


class WatermarkIndex:
    """As-of lookups against the watermark log (see module docstring)."""

    def __init__(self, steps: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_INDEX_ROWS):
        self.changes = watermark_changes(steps).persist()
        row = self.changes.agg(F.count(F.lit(1)).alias("n"), F.min("at_ms").alias("at_min"),
                               F.max("at_ms").alias("at_max"), F.min("effective_ms").alias("wm_min"),
                               F.max("effective_ms").alias("wm_max")).first()
        n = row["n"]
        # Effective watermark holds on [at_ms, next_at_ms).
        self._at = RangeIndex(self.changes.select(
            F.col("at_ms").alias("lo"), F.col("next_at_ms").alias("hi"),
            F.col("effective_ms").alias("value")), max_broadcast_rows, stats=(n, row["at_min"], row["at_max"]))
        # A threshold x in (prev, effective] is first reached at at_ms.
        self._reach = RangeIndex(self.changes.select(
            (F.col("prev_effective_ms") + 1).alias("lo"), (F.col("effective_ms") + 1).alias("hi"),
            F.col("at_ms").alias("value")), max_broadcast_rows,
            stats=(n, row["wm_min"], None if row["wm_max"] is None else row["wm_max"] + 1))

    def watermark_at(self, df: DataFrame, time: str | Column, out: str = "watermark_ms") -> DataFrame:
        return self._at.lookup(df, time, out)

    def first_reaching(self, df: DataFrame, threshold: str | Column, out: str) -> DataFrame:
        return self._reach.lookup(df, threshold, out)

    def release(self) -> None:
        self.changes.unpersist()


def validate_watermarks(steps: DataFrame) -> DataFrame:
    """One row per distinct (at_ms, watermark_ms) pair with its copies, the
    effective watermark and a status: 'no_estimate', 'regressed' (below an
    earlier step's watermark) or 'ok'."""
    pairs = steps.groupBy("at_ms", "watermark_ms").agg(F.count(F.lit(1)).alias("copies"))
    eff = effective_watermarks(steps).select("at_ms", "effective_ms")
    # Greatest watermark of strictly earlier step times.
    prior = running_aggregate(step_maxima(steps), [], ["at_ms"], floor_div(F.col("at_ms"), HOUR_MS),
                              "watermark_ms", "prior_ms", op="max", exclusive=True).select("at_ms", "prior_ms")
    out = pairs.join(eff, "at_ms", "left").join(prior, "at_ms", "left")
    status = (F.when(F.col("watermark_ms").isNull(), "no_estimate")
              .when(F.col("watermark_ms") < F.col("prior_ms"), "regressed")
              .otherwise("ok"))
    return out.select("at_ms", "watermark_ms", "copies", "effective_ms", status.alias("status"))


def watermark_lag_series(steps: DataFrame) -> DataFrame:
    """Per UTC hour of processing time: how far the effective watermark
    trails the step time (min, max, mean over distinct steps)."""
    distinct_steps = steps.filter(F.col("at_ms").isNotNull()).select("at_ms", "watermark_ms").distinct()
    eff = effective_watermarks(steps).select("at_ms", "effective_ms") \
        .filter(F.col("effective_ms").isNotNull())
    lag = distinct_steps.join(eff, "at_ms").withColumn("lag_ms", F.col("at_ms") - F.col("effective_ms"))
    return (lag.groupBy((floor_div(F.col("at_ms"), HOUR_MS) * HOUR_MS).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("steps"), F.min("lag_ms").alias("min_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("mean_lag_ms")))


def watermark_stalls(steps: DataFrame, min_duration_ms: int = 60_000) -> DataFrame:
    """Maximal runs of step times with an unchanged effective watermark that
    last at least ``min_duration_ms`` (until the next higher value, or the
    run's last step when the watermark never moves again)."""
    eff = effective_watermarks(steps).filter(F.col("effective_ms").isNotNull())
    runs = eff.groupBy("effective_ms").agg(F.min("at_ms").alias("start_at_ms"),
                                           F.max("at_ms").alias("last_at_ms"))
    runs = runs.withColumn("__neg", -F.col("start_at_ms"))
    runs = running_aggregate(runs, [], ["__neg"], floor_div(F.col("__neg"), HOUR_MS), "__neg", "__next_neg",
                             op="max", exclusive=True).withColumn("next_start", -F.col("__next_neg"))
    end = F.coalesce(F.col("next_start"), F.col("last_at_ms"))
    return (runs.select("start_at_ms", end.alias("end_at_ms"),
                        F.col("effective_ms").alias("watermark_ms"),
                        (end - F.col("start_at_ms")).alias("duration_ms"))
            .filter(F.col("duration_ms") >= min_duration_ms))

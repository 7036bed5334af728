"""The 60-event teaching scenario: one key, 50 on-time events two seconds
apart, then 10 late ones, with a scripted watermark.  Times are offsets
from 2017-02-03T10:37:30Z; the shifts within each second are fixed (500 ms
on time, 700 ms late) so the expected panes are exact.  Made up for the
tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewise.sources.tables import ARRIVALS_SCHEMA, WATERMARK_SCHEMA

EPOCH = 1_486_118_250_000


def scenario(spark: SparkSession, key: str = "k1", id_offset: int = 0) -> tuple[DataFrame, DataFrame]:
    rows, steps = [], []
    on_time_times = [1000 * (k + 1) + 500 for k in range(50)]
    for k in range(50):
        arrival = 2000 * k
        rows.append((id_offset + k + 1, key, (k + 1) % 10, EPOCH + on_time_times[k], False,
                     EPOCH + arrival, id_offset + k, None))
        steps.append((EPOCH + arrival + 2000, EPOCH + sorted(on_time_times)[k]))
    for j in range(10):
        arrival = 103_000 + 2000 * j
        rows.append((id_offset + 51 + j, key, (51 + j) % 10, EPOCH + 1000 * (j + 1) + 700, True,
                     EPOCH + arrival, id_offset + 50 + j, None))
        steps.append((EPOCH + arrival + 2000, EPOCH + max(on_time_times) + 4000 + 2000 * j))
    return (spark.createDataFrame(rows, ARRIVALS_SCHEMA), spark.createDataFrame(steps, WATERMARK_SCHEMA))

"""Building blocks for ordered scans and interval lookups at scale.

Spark has no as-of join and an unpartitioned ``Window.orderBy`` sends every
row to one task.  The helpers here keep both operations distributed:

* ``running_aggregate`` computes a running sum / max in a total order,
  optionally per group, by cutting each group into sub-ranges ("buckets")
  of a column that grows with the order.  Bucket totals form a small table
  that is prefix-scanned, and each row adds its bucket's carry to the
  running value inside its bucket.  One hot group is therefore spread over
  as many tasks as it has buckets.
* ``RangeIndex`` looks up the interval ``[lo, hi)`` containing a value.  The
  intervals are exploded into fixed-width buckets and joined on the bucket
  with the range as a residual condition, so the probe side is never
  shuffled when the index is small enough to broadcast (a checked row
  count), and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panewise.session import materialize

# Largest interval index shipped to every task; beyond it a shuffle join is
# used (and adaptive execution splits skewed buckets).
MAX_BROADCAST_INDEX_ROWS = 2_000_000

LONG_MAX = 9223372036854775807


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where a null key matches a null key.

    Grouping treats a null key as one group, so joins on those groups must
    too.  The right side's key columns are dropped from the result.
    """
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in on])


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      bucket: Column, value: str | Column | Sequence[tuple[str | Column, str]],
                      out: str | None = None, op: str = "sum", exclusive: bool = False,
                      dealt: str | None = None) -> DataFrame:
    """Add running ``op`` (sum or max) columns within ``keys``.

    ``value``/``out`` name one input and output column, or ``value`` is a
    list of (input, output) pairs aggregated in the same pass.  ``order``
    must be a total order of the rows of a group and ``bucket`` a long
    column that never decreases along it (e.g. a time divided by a bucket
    width).  With ``exclusive`` the current row is not included.

    The rows are shuffled once, on (keys, bucket) packed into one column,
    which is never null itself and so serves the scan and the join alike.
    Bucket totals are summed before their shuffle, prefix-scanned per group
    and joined back, so a group is spread over as many tasks as it has
    buckets.  Where ``df`` is already dealt out by such a column, ``dealt``
    names it; it is dropped from the result.
    """
    keys = list(keys)
    pairs = [(value, out)] if out is not None else list(value)
    agg = F.sum if op == "sum" else F.max
    b = df.withColumn("__bucket", bucket)
    for i, (v, _) in enumerate(pairs):
        b = b.withColumn(f"__value{i}", col(v))
    totals = b.groupBy(*keys, "__bucket", *([dealt] if dealt else [])).agg(*[agg(f"__value{i}").alias(f"__t{i}") for i in range(len(pairs))])
    part = F.col(dealt) if dealt else F.struct(*keys, "__bucket")
    inner = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    b = b.withColumn("__part", part).drop("__bucket", *([dealt] if dealt else []))
    for i in range(len(pairs)):
        b = b.withColumn(f"__inner{i}", agg(f"__value{i}").over(inner))
    prior = (Window.partitionBy(*keys) if keys else Window).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(part.alias("__part"), *[
        agg(f"__t{i}").over(prior).alias(f"__carry{i}") for i in range(len(pairs))])
    j = b.join(carry, "__part")
    drop = ["__part"]
    for i, (_, o) in enumerate(pairs):
        c, n = F.col(f"__carry{i}"), F.col(f"__inner{i}")
        if op == "sum":
            result = F.coalesce(c, F.lit(0)) + F.coalesce(n, F.lit(0))
        else:
            result = F.greatest(c, n)
        j = j.withColumn(o, result)
        drop += [f"__value{i}", f"__carry{i}", f"__inner{i}"]
    return j.drop(*drop)


class RangeIndex:
    """Lookup of the interval ``[lo, hi)`` that contains a value.

    ``intervals`` has columns ``lo``, ``hi`` (null means unbounded) and
    ``value``; intervals must not overlap.  Building the index runs one small
    aggregate over the interval table to size the buckets and decide
    whether the index may be broadcast.
    """

    def __init__(self, intervals: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_INDEX_ROWS,
                 stats: tuple[int, int | None, int | None] | None = None):
        if stats is None:
            row = intervals.agg(
                F.count(F.lit(1)).alias("n"),
                F.least(F.min("lo"), F.min("hi")).alias("lo_min"),
                F.greatest(F.max("lo"), F.max("hi")).alias("hi_max"),
            ).first()
            stats = (row["n"], row["lo_min"], row["hi_max"])
        n, lo_min, hi_max = stats
        self.rows = int(n or 0)
        self.empty = self.rows == 0
        if self.empty:
            return
        if lo_min is None:  # a single interval unbounded on both sides
            lo_min = hi_max = 0
        span = max(int(hi_max) - int(lo_min), 1)
        self.width = max(span // self.rows + 1, 1)
        self.bmin = int(lo_min) // self.width
        self.bmax = int(hi_max) // self.width
        lo_b = F.coalesce(self._clamp(floor_div(F.col("lo"), self.width)), F.lit(self.bmin))
        hi_b = F.coalesce(self._clamp(floor_div(F.col("hi") - 1, self.width)), F.lit(self.bmax))
        exploded = intervals.select(
            F.explode(F.sequence(lo_b, F.greatest(lo_b, hi_b))).alias("bucket"),
            "lo", "hi", "value")
        n_exploded = self.rows + (self.bmax - self.bmin + 1)
        self.broadcast = n_exploded <= max_broadcast_rows
        self.table = exploded

    def _clamp(self, b: Column) -> Column:
        return F.least(F.greatest(b, F.lit(self.bmin)), F.lit(self.bmax))

    def lookup(self, df: DataFrame, probe: str | Column, out: str) -> DataFrame:
        """Add column ``out``: the ``value`` of the interval holding ``probe``
        (null when no interval holds it or the probe is null)."""
        if self.empty:
            value_type = "long"
            return df.withColumn(out, F.lit(None).cast(value_type))
        tag = out
        probe_c = f"__{tag}_probe"
        bucket_c = f"__{tag}_bucket"
        d = df.withColumn(probe_c, col(probe)) \
              .withColumn(bucket_c, self._clamp(floor_div(F.col(probe_c), self.width)))
        idx = self.table.select(F.col("bucket").alias(f"__{tag}_b"), F.col("lo").alias(f"__{tag}_lo"),
                                F.col("hi").alias(f"__{tag}_hi"), F.col("value").alias(out))
        if self.broadcast:
            idx = F.broadcast(idx)
        p = F.col(probe_c)
        cond = ((F.col(bucket_c) == F.col(f"__{tag}_b"))
                & (F.col(f"__{tag}_lo").isNull() | (F.col(f"__{tag}_lo") <= p))
                & (F.col(f"__{tag}_hi").isNull() | (p < F.col(f"__{tag}_hi"))))
        return d.join(idx, cond, "left").drop(probe_c, bucket_c, f"__{tag}_b", f"__{tag}_lo", f"__{tag}_hi")


def global_scan(df: DataFrame, order: Sequence[str | Column],
                value: str | Column | Sequence[tuple[str | Column, str]], out: str | None = None,
                partitions: int | None = None, keep: str | Column | None = None) -> DataFrame:
    """Add running sums over the whole DataFrame in ``order`` (a total
    order), e.g. a global 1-based position when the value is 1.  ``value``
    and ``out`` name one column, or ``value`` is a list of (input, output)
    pairs of whole numbers summed in the same pass.  Where ``keep`` is given,
    all rows count but only those for which it is true are returned.

    The rows are range-partitioned on the order (sampled bounds, so ties and
    hot values do not pile up in one task).  Each task sums up its sorted range
    as the rows pass, and they are written once, followed by a row with the
    range's totals.  The totals of earlier ranges -- one row per range, a proven
    bound -- are broadcast back as offsets.  Sampling reads ``df`` once more, so
    rows that are costly to compute should be materialized before.
    """
    pairs = [(value, out)] if out is not None else list(value)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names, sums = [c for c in df.columns if c not in {o for _, o in pairs}], [f"__sum{i}" for i in range(len(pairs))]
    order_cols = [o if isinstance(o, str) else f"__order{i}" for i, o in enumerate(order)]
    computed = [(o, c) for o, c in zip(order, order_cols) if not isinstance(o, str)]
    ranged = df.select(*[F.col(c) for c in names], *[F.coalesce(col(v).cast("long"), F.lit(0).cast("long")).alias(c) for (v, _), c in zip(pairs, sums)],
                       (F.lit(True) if keep is None else F.coalesce(col(keep), F.lit(False))).alias("__keep"),
                       *[o.alias(c) for o, c in computed])
    ranged = ranged.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).drop(*[c for _, c in computed])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, place, schema = [0] * len(sums), TaskContext.get().partitionId(), None
        for batch in batches:
            if not len(batch):
                continue
            schema, columns = batch.schema, list(batch.columns)
            for i, c in enumerate(sums):
                at = schema.get_field_index(c)
                running = np.cumsum(columns[at].to_numpy()) + total[i]
                columns[at], total[i] = pa.array(running), int(running[-1])
            kept = columns.pop()
            columns.append(pa.array(np.full(len(batch), place), pa.int32()))
            columns.append(pa.array(np.zeros(len(batch), dtype=bool)))
            yield pa.record_batch(columns, names=[*schema.names[:-1], "__pid", "__totals"]).filter(kept)
        if schema:
            last = {f.name: pa.nulls(1, f.type) for f in list(schema)[:-1]} | {c: pa.array([t], pa.int64()) for c, t in zip(sums, total)}
            yield pa.record_batch(last | {"__pid": pa.array([place], pa.int32()), "__totals": pa.array([True])})

    fields = [T.StructField(f.name, f.dataType) for f in ranged.drop("__keep").schema]
    scanned = materialize(ranged.mapInArrow(add_up, T.StructType([*fields, T.StructField("__pid", T.IntegerType()), T.StructField("__totals", T.BooleanType())])), "global-scan")
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scanned.filter("__totals").select("__pid", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__offset{i}") for i, c in enumerate(sums)])
    return scanned.filter("NOT __totals").join(F.broadcast(offsets), "__pid").select(
        *names, *[(F.col(f"__offset{i}") + F.col(c)).alias(o) for i, ((_, o), c) in enumerate(zip(pairs, sums))])

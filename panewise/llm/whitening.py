"""Principal components of embeddings, scaled to unit variance.

Covariances come from exact integers.  Each task packs the bits of its rows
into words, one bit of one dimension across 64 rows a word, after a shift by the
dimension's least value.  The ones that two such words share, weighted by the
worth of their bits, add up to the dimensions' cross-product.  Sums are centred
as integers before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1 / SCALE.
SCALE = 256
#: Greatest entry; of larger ones, products could leave the range of a decimal.
GREATEST = 2.0 ** 32
#: Words that are compared at once.
BLOCK_WORDS = 1 << 20
SUMS = "width int, a int, b int, total decimal(38,0)"
SCORES = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of one width."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of each two columns,
    as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits, width = int(shifted.max()).bit_length(), x.shape[1]
    rows = np.zeros((-len(x) % 64 + len(x), width), dtype=np.uint64)
    rows[:len(x)] = shifted
    rows = np.ascontiguousarray(rows.T)
    planes = [np.packbits((rows >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for p in range(bits)]
    step = max(1, BLOCK_WORDS // (width * (rows.shape[1] // 64)))
    total = np.zeros((width, width), dtype=object)
    for p, one in enumerate(planes):
        for q, other in enumerate(planes[:p + 1]):
            common = np.concatenate([np.bitwise_count(one[k:k + step, None] & other[None]).sum(axis=2, dtype=np.int64)
                                     for k in range(0, width, step)]).astype(object) << (p + q)
            total += common if p == q else common + common.T
    low, sums = low.astype(object), np.array([int(s) for s in shifted.sum(axis=0)], dtype=object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column("x").value_lengths().to_numpy()
        for width in np.unique(sizes).tolist():
            x = matrix(batch.column("x").filter(pa.array(sizes == width)))
            # A first column of ones makes the count and the sums products, too.
            products = cross_products(np.concatenate([np.ones((len(x), 1), dtype=np.int64), x], axis=1))
            totals[width] = totals.get(width, 0) + products
    for width, total in totals.items():
        a, b = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), width), pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
             pa.array([Decimal(v) for v in total[a, b]], pa.decimal128(38, 0))], names=["width", "a", "b", "total"])


class Whitening:
    """Count, sums and scaled components of the distinct vectors.

    ``components`` has a column for each component by falling variance; those
    of no variance are not a number, since nothing scales them to one.
    """

    def __init__(self, n: int, sums: list[int], products: np.ndarray, most: int):
        width = len(sums)
        self.n, self.sums = n, sums
        centred = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
        covariance = np.array([[int(v) / (n * n) for v in row] for row in centred]).reshape(width, width)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
        trace = float(np.trace(covariance))
        real = values > trace * width * np.finfo(float).eps
        self.explained = np.where(real, values / (trace or 1.0), 0.0) if trace else np.full(len(values), np.nan)
        self.components = vectors / np.sqrt(np.where(real, values, np.nan))
        scaled = self.components[:, real]
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(int(real.sum())))
        self.identity_error = float(error.max()) if real.any() else np.nan

    def scores(self, ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
        """A row for each vector and component."""
        count, most = self.components.shape[1], max(1, int(np.abs(x).max(initial=0)))
        exact = x if most * max(most, *map(abs, self.sums)) * len(self.sums) < 2 ** 62 else x.astype(object)
        squares, along = (exact * exact).sum(axis=1), exact @ np.array(self.sums, dtype=exact.dtype)
        rest = sum(s * s for s in self.sums)
        deviation = [Decimal(self.n * (self.n * int(q) - 2 * int(p)) + rest) for q, p in zip(squares, along)]
        whitened = (x - np.array([s / self.n for s in self.sums])) @ self.components
        rows = pa.array(np.repeat(np.arange(len(x)), count))
        each = lambda v: pa.array(np.tile(v, len(x)), from_pandas=True)  # not a number becomes null
        return pa.RecordBatch.from_arrays(
            [ids.take(rows), each(np.arange(1, count + 1, dtype=np.int32)), each(np.full(count, self.n)),
             pa.array(deviation, pa.decimal128(38, 0)).take(rows), pa.array(whitened.ravel(), from_pandas=True),
             each(self.explained), each(np.full(count, self.identity_error))],
            names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def _steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error)
    for each vector of ``vectors`` (vec_id, embedding) and component.

    Entries are first rounded down to whole steps.  Every distinct vector counts
    once in the fit: ``n`` of them.  ``deviation`` is the squared distance from
    n times the vector to their sum, ``explained`` the component's share of all
    variance, ``identity_error`` how far the covariance of the scores is from
    the identity at most.

    Vectors that are null or empty, or hold an entry that is null, not finite or
    2^32 or more, are left out; so are those that have not the most common number
    of dimensions (of two, the greater).  Ids may repeat or be null.  A component
    without variance has a null score.  Other columns are ignored.  The driver
    holds one number for each two dimensions.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v")).filter(
        (F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(F.abs(c.cast("double")) < GREATEST, F.lit(False))))
    steps = usable.select("vec_id", _steps(F.col("v")).alias("x"))
    sums = (steps.select("x").distinct().mapInArrow(_sum_products, SUMS)
            .groupBy("width", "a", "b").agg(F.sum("total").alias("total")).collect())
    counts = {r.width: int(r.total) for r in sums if r.a == r.b == 0}
    if not counts:
        return vectors.sparkSession.createDataFrame([], SCORES)
    width = max(counts, key=lambda w: (counts[w], w))
    products = np.zeros((width + 1, width + 1), dtype=object)
    for r in sums:
        if r.width == width:
            products[r.a, r.b] = products[r.b, r.a] = int(r.total)
    fit = Whitening(counts[width], products[0, 1:].tolist(), products[1:, 1:], components)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield fit.scores(batch.column("vec_id"), matrix(batch.column("x")))

    return steps.filter(F.size("x") == width).mapInArrow(score, SCORES)

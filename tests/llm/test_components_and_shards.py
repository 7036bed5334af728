"""Whitened components against numpy's own; balance of shards."""

import zlib
from itertools import product

import numpy as np

from panewise.llm.sharding import difference, shard_documents
from panewise.llm.whitening import cross_products, whiten


def test_cross_products_are_exact():
    rng = np.random.default_rng(5)
    for rows, width, most in ((1, 1, 1), (64, 3, 9), (1000, 7, 300), (70, 5, 2 ** 40)):
        x = rng.integers(-most, most + 1, (rows, width))
        assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_scores_are_those_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    vectors[250:] = vectors[0]
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows = [(k if k else None, v, 9) for k, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    found = whiten(table).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(x) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component in range(1, 5):
        part = found[found.component == component].sort_values("vec_id", na_position="first")
        want = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(part.whitened, want * np.sign(want[1] * part.whitened.iloc[1]))
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert [int(v) for v in part.deviation] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert whiten(table.limit(0)).count() == 0
    same = whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")).collect()
    assert [(r.n, r.whitened, int(r.deviation)) for r in same] == [(1, None, 0)] * 4


def spread(sizes, places, shards):
    sums = np.bincount(places, weights=sizes, minlength=shards)
    return sums.max() - sums.min()


def test_differences_even_out():
    rng = np.random.default_rng(7)
    for _ in range(20):
        sizes = rng.integers(1, 50, 7).tolist()
        best = min(spread(sizes, list(p), 3) for p in product(range(3), repeat=7))
        assert spread(sizes, difference(sizes, 3), 3) <= best + 12
    sizes = rng.integers(100, 100_000, 5000).tolist()
    assert spread(sizes, difference(sizes, 40), 40) <= 100
    # An item larger than its share has a shard of its own.
    places = difference([10 ** 9, *sizes], 40)
    assert (places == places[0]).sum() == 1
    assert difference([], 4).tolist() == [] and set(difference([5, 6], 1)) == {0}


def test_shards_keep_copies_together_and_number_every_row(spark):
    texts = [None, "", "é", *[f"text {k} " * (k % 37) for k in range(300)], *["copy"] * 150]
    rows = [(None if k % 50 == 7 else k // 2, t, 3) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shard_documents(docs, 5).toPandas()
    size = [len((t or "").encode()) + 16 for t in texts]
    assert sorted(zip(found["size"], found.text_crc32)) == sorted((s, zlib.crc32((t or "").encode())) for s, t in zip(size, texts))
    assert (found.groupby("text_crc32").shard.nunique() == 1).all()
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 5 and sums.max() - sums.min() <= 40
    assert shard_documents(docs.limit(0), 5).count() == 0

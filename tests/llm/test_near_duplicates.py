"""SimHash groups, vector groups and components against brute force."""

import re

import numpy as np
import xxhash

from panewise.llm.components import connected_components, spanning_links
from panewise.llm.simhash import near_duplicates, near_links, one_of_each
from panewise.llm.vector_dedup import near_vectors


def roots(near):
    child, parent = spanning_links(*np.nonzero(near), len(near))
    out = np.arange(len(near))
    out[child] = parent
    return out


def plain_fingerprint(text):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 4]).encode(), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_index_finds_every_component():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 1, dtype=np.uint64)
    codes = np.unique(np.concatenate([
        rng.integers(0, 1 << 63, 500, dtype=np.uint64), centre ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)),
        centre ^ rng.integers(0, 1 << 16, 900, dtype=np.uint64), np.array([0, 1, 2**64 - 1], dtype=np.uint64)]))
    for distance in (0, 1, 4):
        near = np.bitwise_count(codes[:, None] ^ codes) <= distance
        a, b = near_links(codes, distance)
        found = np.zeros_like(near)
        found[a, b] = True
        assert (roots(found) == roots(near)).all()


def test_documents_group_by_fingerprint(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here today " * 6
    texts = [base, base.upper(), base + "now", "other words entirely in this one", None, "", " \t\n", "One", "one", base[::-1]]
    rows = [(10 + k, t, "x") for k, t in enumerate(texts)] + [(3, base + "ok", "x"), (3, base + "ok", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    codes = np.array([plain_fingerprint(t) for _, t, _ in rows], dtype=np.uint64)
    root = roots(np.bitwise_count(codes[:, None] ^ codes) <= 4)
    want = sorted((r[0], f"{c:016x}", min(rows[j][0] for j in np.flatnonzero(root == k))) for r, c, k in zip(rows, codes, root))
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == sorted({c for _, _, c in want})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = ("".join(f"{w}{k} " for k in range(40)) for w in "abc")
    rows = [(1, a), (1, a), (2, a), (None, a), (1, b), (None, c), (None, c), (7, b)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, code string, place int")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)
    assert one_of_each(docs.limit(0)).count() == 0


def test_vectors_as_in_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 24))
    vectors = (centres[rng.integers(0, 60, 900)] + 0.12 * rng.standard_normal((900, 24))).astype(np.float32)
    vectors[100:160] = vectors[7]
    labels = rng.integers(0, 3, 900)
    rows = [(k, v.tolist(), int(c), "x") for k, (v, c) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, "x"), (1001, [0.0] * 24, 1, "x"), (1002, [float("nan")] * 24, 1, "x"), (1003, vectors[7].tolist(), None, "x"),
           (1004, [None] + [1.0] * 23, 1, "x"), (1005, [1.0, 2.0], 1, "x"), (1006, [], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, node string")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    want = [(k, int(near[k].sum()), int(r), k == r) for k, r in enumerate(roots(near))] + [(i, 0, i, True) for i, *_ in odd]
    assert near.sum() > 1000
    assert sorted(map(tuple, near_vectors(table, leaf_rows=150).collect())) == want
    assert near_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_near_vectors_stays_whole(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((6000, 64))
    vectors[::3] = vectors[0] + 0.09 * rng.standard_normal((2000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    assert near.sum() > 3_000_000
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, near_vectors(table, leaf_rows=100).collect()))
    assert found == [(k, int(near[k].sum()), int(r), k == r) for k, r in enumerate(roots(near))]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(60)] + [(1000, k) for k in range(1001, 1200)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(61)} | {k: 1000 for k in range(1000, 1200)}

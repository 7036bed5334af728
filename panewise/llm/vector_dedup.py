"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again along random directions and sends
those close to a split both ways.  How close follows from the distance at which
vectors still link, so near vectors share a leaf in nearly every tree, however
densely they lie.  Where a split would send too many both ways, the leaf stays
large and is compared block by block.  All pairs inside a leaf are compared
exactly; what the trees find is united.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.components import connected_components, spanning_links
from panewise.llm.groups import map_groups
from panewise.session import materialize

ROWS_AT_ONCE = 512
#: Random directions that the nodes of a tree choose from.
DIRECTIONS = 24


@dataclass
class Tree:
    """For each node the direction that it splits along (-1 at a leaf), the
    range of projections that goes both ways, and its first child; the second
    follows it."""

    directions: np.ndarray
    axis: list[int]
    low: list[float]
    high: list[float]
    child: list[int]

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of each vector, once for every leaf it reaches."""
        along = unit @ self.directions[:, :unit.shape[1]].T
        work, rows, leaves = [(0, np.arange(len(unit)))], [], []
        while work:
            node, at = work.pop()
            if self.axis[node] < 0:
                rows.append(at)
                leaves.append(np.full(len(at), node))
            elif len(at):
                p = along[at, self.axis[node]]
                work.append((self.child[node], at[p <= self.high[node]]))
                work.append((self.child[node] + 1, at[p >= self.low[node]]))
        return np.concatenate(rows), np.concatenate(leaves)


def _best_split(along: np.ndarray, band: float) -> tuple[int, float] | None:
    """The direction and place that leave the fewest pairs to compare, if any
    place sends at most a quarter of the rows both ways."""
    n, best, found = len(along), np.inf, None
    for axis, p in enumerate(np.sort(along, axis=0).T):
        places = p[(n * np.linspace(0.1, 0.9, 17)).astype(int)]
        left = np.searchsorted(p, places + band / 2, side="right") / n
        right = 1 - np.searchsorted(p, places - band / 2, side="left") / n
        pairs = np.where((left + right <= 1.25) & (np.maximum(left, right) <= 0.95), left ** 2 + right ** 2, np.inf)
        if pairs.min() < best:
            best, found = pairs.min(), (axis, float(places[pairs.argmin()]))
    return found


def plant(sample: np.ndarray, least: float, distance: float, rng: np.random.Generator) -> Tree:
    """Split the sample until a node holds at most ``least`` of its rows.

    Along a standard normal direction, vectors ``distance`` apart differ by
    that much on average (root mean square), so a band of this width rarely
    parts them."""
    directions = rng.standard_normal((DIRECTIONS, sample.shape[1]))
    along = sample @ directions.T
    tree, parts = Tree(directions, [], [], [], []), [np.arange(len(sample))]
    for at in parts:  # grows while nodes are split
        split = _best_split(along[at], distance) if len(at) > max(least, 16) else None
        axis, place = split or (-1, 0.0)
        tree.axis.append(axis)
        tree.low.append(place - distance / 2)
        tree.high.append(place + distance / 2)
        tree.child.append(len(parts))
        if split:
            p = along[at, axis]
            parts += [at[p <= tree.high[-1]], at[p >= tree.low[-1]]]
    return tree


def _unit(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _joining_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) links with the same components as all true cells.  Dense
    groups are taken out as a whole, so that their cells are never listed."""
    rows, columns = [], []
    while np.count_nonzero(near) > 16 * sum(near.shape):
        row = near.sum(axis=1).argmax()
        across, size = near[row], 0
        while size != (size := np.count_nonzero(across)):
            down = near[:, across].any(axis=1)
            across = near[down].any(axis=0)
        i, j = np.flatnonzero(down), np.flatnonzero(across)
        rows += [i, np.full(len(j), i[0])]
        columns += [np.full(len(i), j[0]), j]
        rows.append(i[:1])
        columns.append(j[:1])
        near = near & ~down[:, None]
    i, j = np.nonzero(near)
    return np.concatenate([*rows, i]), np.concatenate([*columns, j])


def _leaf_links(threshold: float):
    """Compare all pairs of a leaf, or of two blocks of a large one.  A pair
    counts only in the first of the leaves that both vectors reach, so the
    counts of all leaves add up."""
    def compare(group: pa.Table) -> pa.RecordBatch:
        n, leaf = len(group), group.column("leaf")[0].as_py()
        unit = _unit(group.column("embedding"), group.column("size")[0].as_py())
        copies = group.column("copies").to_numpy()
        paths = group.column("leaves").combine_chunks()
        owner = np.repeat(np.arange(n), np.diff(paths.offsets.to_numpy()))
        earlier = paths.flatten().to_numpy()
        rows = np.argsort(earlier[np.searchsorted(owner, np.arange(n))], kind="stable")  # those with leaves in common together
        owner, earlier = owner[earlier < leaf], earlier[earlier < leaf]
        names, column = np.unique(earlier, return_inverse=True)

        def reached(at: np.ndarray, among: np.ndarray) -> np.ndarray:
            row, place = np.full(n, -1), np.full(len(names), -1)
            row[at], place[among] = np.arange(len(at)), np.arange(len(among))
            some = (row[owner] >= 0) & (place[column] >= 0)
            out = np.zeros((len(at), len(among)), dtype=np.float32)
            out[row[owner[some]], place[column[some]]] = 1
            return out

        part = group.column("part").to_numpy()
        two_blocks = part[0] != group.column("other")[0].as_py()
        left, right = (rows[part[rows] == part.min()], rows[part[rows] != part.min()]) if two_blocks else (rows, rows)
        counts, links = np.zeros(n, dtype=np.int64), [(rows[:0], rows[:0])]
        for at in range(0, len(left), ROWS_AT_ONCE):
            i = left[at:at + ROWS_AT_ONCE]
            mine = np.zeros(n, dtype=bool)
            mine[i] = True
            among = np.unique(column[mine[owner]])
            paths_i = reached(i, among)
            met = np.zeros(len(names), dtype=bool)  # leaves that all of these rows reach: who is there was compared there
            met[among[paths_i.all(axis=0)]] = True
            done = np.zeros(n, dtype=bool)
            done[owner[met[column]]] = True
            j = right[~done[right]]
            near = unit[i] @ unit[j].T >= threshold
            near &= i[:, None] != j
            some = near.any(axis=0)
            j, near = j[some], near[:, some]
            near &= paths_i @ reached(j, among).T == 0
            a, b = _joining_links(near)
            links.append(spanning_links(i[a], j[b], n))
            counts[i] += near @ copies[j]
            if two_blocks:
                counts[j] += copies[i] @ near
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*links)), n)
        to = np.full(n, -1)
        to[a] = b
        some = np.flatnonzero((counts > 0) | (to >= 0))
        nodes = group.column("node").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.array(counts[some]), pa.array(nodes[to[some]], mask=to[some] < 0)],
            names=["node", "links", "to"])
    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.98, trees: int = 12, leaf_rows: int = 2048,
                 sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each vector.

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``threshold``.  n_links counts the other vectors
    linked directly, component_id is the smallest vec_id reachable, and a
    vector is kept if that is its own.  Vectors of different length never
    link.  A vector that is null, empty or zero, or holds a null or
    non-finite number, or whose label or id is null, links with nothing.

    The splits are fitted on at most ``sample_rows`` vectors; every vector is
    filed in every tree.  Leaves of more than four times ``leaf_rows`` are
    compared in blocks of that size, each pair of blocks on its own.  Identical vectors are compared once and counted as
    often as they occur.  Rows that share an id count as one node.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        F.xxhash64("embedding").alias("d1"), F.xxhash64(F.lit("second"), "embedding").alias("d2"))
    sound = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0"
                   " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
                   " AND exists(embedding, x -> x <> 0)")
    distinct = materialize(
        rows.filter(sound).groupBy("label", "d1", "d2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")), "vectors")
    total, widest = distinct.agg(F.count("*"), F.max("size")).first()
    if not total:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.filter(F.col("size") == widest).select("embedding").orderBy(F.xxhash64("d1")).limit(sample_rows).toArrow()
    unit, rng = _unit(sample.column(0), widest), np.random.default_rng(seed)
    distance = math.sqrt(max(0.0, 2 - 2 * threshold))
    forest = spark.sparkContext.broadcast([plant(unit, leaf_rows * len(unit) / total, distance, rng) for _ in range(trees)])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _unit(part.column("embedding"), size)
                found = [t.leaves(unit) for t in forest.value]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([k * (1 << 32) + n for k, (_, n) in enumerate(found)])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                offsets = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf))],
                    names=[*part.schema.names, "leaves"])

    filed = distinct.select("label", "node", "copies", "embedding", "size").mapInArrow(
        file, f"label {distinct.schema['label'].dataType.simpleString()}, node long, copies long,"
              f" embedding {distinct.schema['embedding'].dataType.simpleString()}, size int, leaves array<long>")
    placed = filed.withColumn("leaf", F.explode("leaves")).withColumn("class", F.xxhash64("label", "size"))
    large = materialize(placed.groupBy(F.col("leaf").alias("large_leaf"), F.col("class").alias("large_class"))
                        .agg(F.ceil(F.count("*") / (4 * leaf_rows)).alias("parts")).filter("parts > 1"), "large-leaves")
    blocks = (placed.join(large, (F.col("leaf") == F.col("large_leaf")) & (F.col("class") == F.col("large_class")), "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("block", F.expr("least(part, other) * parts + greatest(part, other)"))
              .drop("large_leaf", "large_class", "parts"))
    found = materialize(map_groups(
        blocks, ["leaf", "class", "block"], _leaf_links(threshold), "node long, links long, to long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("others"))
    groups = connected_components(found.filter("to IS NOT NULL").selectExpr("node AS a", "to AS b"))
    known = (distinct.select("label", "d1", "d2", "node", "copies").join(counts, "node", "left")
             .join(groups, "node", "left")
             .select(F.col("label").alias("of_label"), F.col("d1").alias("of_d1"), F.col("d2").alias("of_d2"),
                     (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    same = ((F.col("label") == F.col("of_label")) & (F.col("d1") == F.col("of_d1")) & (F.col("d2") == F.col("of_d2"))
            & F.col("vec_id").isNotNull())
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))

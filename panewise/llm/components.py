"""Connected components: of an edge table, by repeated star contraction, and
of the few links that one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint), where
    component is the smallest node that it reaches.

    Each round links all neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until every component is a star
    around its smallest node.  The least neighbour is pre-aggregated before
    the shuffle, and hubs meet their edges in joins that adaptive execution
    can split.  Each round's edges are written to the shared checkpoint
    folder.  Nulls and self-links are left out; an empty table gives none.
    """
    nodes = edges.selectExpr("cast(a AS bigint) a", "cast(b AS bigint) b").filter("a <> b").distinct()
    stars, before = materialize(nodes, "links"), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = stars.unionByName(stars.selectExpr("b AS a", "a AS b"))
        larger = (both.join(_least_neighbour(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        joined = larger.join(_least_neighbour(larger), "a")
        smaller = joined.selectExpr("inline(array(struct(b AS a, least AS b), struct(a, least AS b)))")
        stars = materialize(smaller.filter("a <> b").distinct(), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The same components over 0..n-1 with at most one link for each node."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        now = least.copy()
        for end in (least[a], least[b], a, b):
            np.minimum.at(now, end, low)
        now = now[now]
        if (now == least).all():
            break
        least = now
    child = np.flatnonzero(least != np.arange(n))
    return child, least[child]

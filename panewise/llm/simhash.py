"""SimHash fingerprints and near-duplicate groups.

Fingerprints within ``distance`` bits are found with a hierarchical index in
Gray order.  The 64 bits are divided into blocks; two near fingerprints agree
on some blocks, so each fingerprint is filed under every choice of blocks
that may agree.  Within such a group the fingerprints are sorted by Gray
rank, where neighbours differ in few bits, and nodes of eight keep the bits
that all of them share.  Two nodes are compared on these bits alone; a pair
that already differs too much there is dropped with everything below it, and
a pair whose members cannot differ too much is linked without being opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.components import connected_components, spanning_links
from panewise.llm.groups import map_groups
from panewise.session import materialize

FANOUT = 8
PAIRS_AT_ONCE = 1 << 18
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a text: a bit is set if it is set in
    over half of the shingles' XXH64 values.  No words give zero."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], dtype=np.uint64)
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_in += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_in * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, rows: bool = False) -> DataFrame:
    """(doc_id, code: the fingerprint as a signed bigint) of each document,
    and with ``rows`` its whole row as a struct."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column("text")), np.uint64, len(batch))
            others = {"row": batch.column("row")} if rows else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "code": pa.array(codes.view(np.int64))} | others)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        *([F.struct(*docs.columns).alias("row")] if rows else []))
    return texts.mapInArrow(of, "doc_id long, code long" + (f", row {texts.schema['row'].dataType.simpleString()}" if rows else ""))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _node_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From leaves to root: bits set in all, and in any, code below a node."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > FANOUT:
        every, some = levels[-1]
        at = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
    return levels


def near_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as positions) that join all pairs of distinct codes within
    ``distance`` bits, directly or through other such pairs."""
    order = np.argsort(gray_rank(codes), kind="stable")
    levels = _node_levels(codes[order])
    top = len(levels[-1][0])
    i, j = np.triu_indices(top)
    work, found = [(len(levels) - 1, i, j)], [(order[:0], order[:0])]
    while work:
        level, i, j = work.pop()
        if len(i) > PAIRS_AT_ONCE:
            work += [(level, i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:])]
            i, j = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
        every, some = levels[level]
        shared = ~(every[i] ^ some[i]) & ~(every[j] ^ some[j])
        open_ = np.bitwise_count((every[i] ^ every[j]) & shared) <= distance
        i, j = i[open_], j[open_]
        if not level:
            apart = i != j
            found.append((order[i[apart]], order[j[apart]]))
            continue
        width = FANOUT ** level
        close = np.bitwise_count((some[i] | some[j]) ^ (every[i] & every[j])) <= distance
        for a, b in zip(i[close], j[close]):
            members = np.unique(np.concatenate([order[a * width:(a + 1) * width], order[b * width:(b + 1) * width]]))
            found.append((members[1:], np.full(len(members) - 1, members[0])))
        i, j = i[~close], j[~close]
        below = len(levels[level - 1][0])
        step = np.arange(FANOUT)
        ci = (i[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
        cj = (j[:, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
        keep = (ci < below) & (cj < below) & (ci <= cj)
        if keep.any():
            work.append((level - 1, ci[keep], cj[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def block_masks(distance: int, agreeing: int) -> list[int]:
    """Masks of which at least one has no difference between any two codes
    within ``distance`` bits: all choices of ``agreeing`` out of
    ``distance + agreeing`` blocks."""
    n = distance + agreeing
    edges = [round(64 * k / n) for k in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(x) for x in combinations(blocks, agreeing)]


def near_code_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct codes (column ``code``) that give the
    same components as all pairs within ``distance`` bits."""
    expected = max(1.0, math.log2(max(1, codes.count())) - 12)  # bits to divide by, for groups of about 4,000
    agreeing = next((r for r in range(1, 5) if 64 * r / (distance + r) >= expected), 5)
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance, agreeing)]
    filed = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"))

    def links(group: pa.Table) -> pa.RecordBatch:
        code = group.column("code").to_numpy()
        a, b = near_links(code.view(np.uint64), distance)
        if len(a):
            a, b = spanning_links(a, b, len(code))
        return pa.RecordBatch.from_arrays([pa.array(code[a]), pa.array(code[b])], names=["a", "b"])

    return map_groups(filed, ["choice", "shared"], links, "a long, b long")


def code_groups(prints: DataFrame, distance: int) -> DataFrame:
    """(code, first_doc, component) of each distinct code in ``prints``."""
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("first_doc")), "codes")
    groups = connected_components(near_code_links(codes, distance))
    return codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "first_doc", F.coalesce("component", "code").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    Documents link if the SimHash fingerprints of their ``shingle``-word
    shingles differ in at most ``distance`` bits; component_id is the
    smallest doc_id reachable over links.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Repeated rows are returned as
    often as they occur; ids may repeat or be null (a null id names a group
    only if it has no other).  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    named = code_groups(prints, distance)
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(first, "component").select(F.col("code").alias("of_code"), "component_id")
    return prints.join(named, prints["code"] == named["of_code"]).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near copies: one with the group's smallest id,
    or any one if the group has no ids.

    Groups are told apart by their texts, so ids may repeat or be null: equal
    rows leave one, different texts under one id stay.
    """
    held = materialize(fingerprints(docs, shingle, rows=True).withColumn("place", F.monotonically_increasing_id()), "printed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups = code_groups(held, distance).select(F.col("code").alias("of_code"), "component")
    first = held.groupBy("code").agg(F.min(order).alias("first"))
    chosen = first.join(groups, first["code"] == groups["of_code"]).groupBy("component").agg(F.min("first").alias("first"))
    return held.join(chosen.select(F.col("first.place").alias("chosen")), F.col("place") == F.col("chosen"), "left_semi").select("row.*")

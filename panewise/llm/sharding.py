"""Documents dealt to shards of nearly equal size, copies of a text together.

The sizes are balanced by Karmarkar-Karp differencing: each item starts as a
partial partition of its own; the two with the largest spread are combined again
and again, the fullest shard of one with the emptiest of the other, so that only
differences are left to even out.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.session import materialize

#: Texts that hold more than this part of all bytes are dealt one by one; the
#: others together with those of the same hash, as so many items at most.
ITEMS = 1 << 14


def difference(sizes: list[int], shards: int) -> np.ndarray:
    """The shard of each item, sums of sizes being nearly equal."""
    if not sizes:
        return np.zeros(0, dtype=np.int64)
    parts = {k: np.array([size] + [0] * (shards - 1), dtype=np.int64) for k, size in enumerate(sizes)}
    heap = [(-size if shards > 1 else 0, k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = parts.pop(a) + parts.pop(b)[::-1]
        order = np.argsort(-sums, kind="stable")
        new = len(sizes) + len(merges)
        parts[new] = sums[order] - sums[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(parts[new][0]), new))
    # Back from the last partition: which shard each part of the earlier ones went to.
    places = {heap[0][1]: np.arange(shards)}
    for new in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[new - len(sizes)]
        of_sums = np.empty(shards, dtype=np.int64)
        of_sums[order] = places.pop(new)
        places[a], places[b] = of_sums, of_sums[::-1]
    return np.array([places[k][0] for k in range(len(sizes))])


def shard_documents(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is what a document takes in a shard: its text in UTF-8 and
    ``overhead`` bytes.  Slots number the documents of a shard from 0 without
    gaps.  Equal texts share a shard, so the size of the most copied one bounds
    the balance from below; a null text counts as empty.  Ids may repeat or be
    null: each row has a slot.  Other columns are ignored; an empty table gives
    no rows.  The driver deals at most twice ``ITEMS`` sums of sizes, however
    many documents there are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    groups = materialize(rows.groupBy("content").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "text-sizes")
    total, n = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    bucket = F.pmod("content", F.lit(ITEMS))
    large = F.when(F.col("size") > total // ITEMS, F.col("content"))
    items = groups.groupBy(large.alias("large"), F.when(large.isNull(), bucket).alias("bucket")).agg(F.sum("size").alias("size"))
    items = items.orderBy("large", "bucket").collect()
    dealt = [(r.large, r.bucket, int(s)) for r, s in zip(items, difference([r.size for r in items], shards))]
    plan = docs.sparkSession.createDataFrame(dealt, "large long, bucket long, shard int")
    alone = plan.filter("large IS NOT NULL").select(F.col("large").alias("content"), F.col("shard").alias("own_shard"))
    placed = (rows.join(F.broadcast(alone), "content", "left").withColumn("bucket", bucket)
              .join(F.broadcast(plan.filter("bucket IS NOT NULL").select("bucket", "shard")), "bucket", "left")
              .withColumn("shard", F.coalesce("own_shard", "shard")))
    # Slots are counted in shares of a shard, so that a large one is spread over tasks.
    share = F.pmod(F.xxhash64("doc_id", "content"), F.lit(max(64, n // (shards * 50_000)))).cast("int")
    placed = materialize(placed.select("doc_id", "size", "text_crc32", "shard", share.alias("share")), "sharded")
    sums = Window.partitionBy("shard").orderBy("share")
    before = placed.groupBy("shard", "share").count().select(
        "shard", "share", (F.sum("count").over(sums) - F.col("count")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "share").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("nth", nth).join(before, ["shard", "share"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") + F.col("before")).alias("slot"))

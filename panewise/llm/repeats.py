"""Find where keyed pieces of text occur again, without collecting groups.

Both exact-repeat operators cut documents into pieces, let every task settle
the repeats among its own rows, shuffle one row per remaining piece by its
key, and bring the places of repeated pieces back to their documents.  A
piece that a third of all documents share therefore reaches the shuffle once
per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes that a task looks at together; numpy needs about fifty times as much.
BLOCK_BYTES = 4 << 20

PIECES = "key long, content long, doc_id long, start int, size int, again boolean"


def text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut an Arrow batch with ``doc`` and binary ``text``, taken by id,
    into blocks of (row numbers, bytes of these rows, end of each in them)."""
    text = batch.column("text")
    if text.null_count:
        text = text.fill_null(b"")
    sizes = np.diff(np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset:text.offset + len(text) + 1])
    sizes = sizes.astype(np.int64)
    block, held = [], 0
    for r in np.argsort(ids_of(batch), kind="stable"):
        if block and held + sizes[r] > BLOCK_BYTES:
            yield _joined(text, sizes, block)
            block, held = [], 0
        block.append(r)
        held += sizes[r]
    if block:
        yield _joined(text, sizes, block)


def _joined(text: pa.BinaryArray, sizes: np.ndarray, rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.asarray(rows)
    data = b"".join(text.take(pa.array(rows)).to_pylist())
    return rows, np.frombuffer(data, dtype=np.uint8), np.cumsum(sizes[rows])


def ids_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc").to_numpy(zero_copy_only=False)


def pieces_batch(key, content, doc_id, start, size) -> pa.RecordBatch:
    """Rows of ``PIECES`` in document order.  A piece whose content occurs
    earlier among the same rows is settled here: it is marked ``again`` and
    gets a key of its own, so that it meets nobody in the shuffle."""
    content = content.view(np.int64)
    order = np.argsort(content, kind="stable")
    again = np.zeros(len(content), dtype=bool)
    same = (content[order[1:]] == content[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
    again[order[1:][same]] = True
    own = (doc_id.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (start.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    key = np.where(again, own, key.view(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(content), pa.array(doc_id.astype(np.int64)), pa.array(start.astype(np.int32)),
         pa.array(size.astype(np.int32)), pa.array(again)],
        names=["key", "content", "doc_id", "start", "size", "again"])


def repeated_pieces(pieces: DataFrame, partial: bool = False) -> DataFrame:
    """Places (doc_id, start, size, whole) of pieces that are not the first
    of their content, by document id and start.

    With ``partial``, the first piece of a content is returned too, with
    ``whole`` false, if other contents share its key: parts of those may match.
    """
    ordered = Window.partitionBy("key").orderBy("content", "doc_id", "start")
    met = (pieces
           .withColumn("before", F.lag("content").over(ordered))
           .withColumn("after", F.lead("content").over(ordered))
           .filter("again OR before IS NOT NULL OR after IS NOT NULL")
           .withColumn("whole", F.expr("again OR coalesce(before = content, false)")))
    if partial:
        last = F.max("content").over(Window.partitionBy("key"))
        met = met.withColumn("last", last).filter("whole OR before IS NOT NULL OR last <> content")
    else:
        met = met.filter("whole")
    return met.select("doc_id", "start", "size", "whole")


def with_places(docs: DataFrame, places: DataFrame, how: str = "left") -> DataFrame:
    """The documents, each with the starts and sizes of its own places."""
    own = (places.groupBy(F.col("doc_id").alias("place_doc"))
           .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("places")))
    joined = docs.join(own, docs["doc"] == own["place_doc"], how)
    return joined.select(*docs.columns, F.col("places.start").alias("starts"), F.col("places.size").alias("sizes"))


def document_bytes(docs: DataFrame, rest: bool = False) -> DataFrame:
    """(doc_id, doc, text as UTF-8 bytes), the only columns that the operators
    need; with ``rest`` all columns follow but the text, as one struct.

    ``doc`` orders the documents and tells them apart: it is the id, or for
    documents without one a number above all ids that follows from the text."""
    others = [F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")] if rest else []
    unnamed = F.lit(2 ** 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"),
                       F.col("text").cast("binary").alias("text"), *others)

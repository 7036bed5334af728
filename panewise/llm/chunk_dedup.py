"""Removal of passages that occur in more than one place.

Content-defined chunking finds the repeats.  A gear hash rolls over the bytes;
where it is least among its neighbours, a chunk ends.  A cut depends only on the
bytes around it, so an insertion shifts no cut behind it, and a copied passage
falls into the same chunks wherever it stands.  Chunks are deduplicated by digest.
Runs of repeated chunks are then compared byte by byte with the place where they
occurred before, which extends each match to its real ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.repeats import document_bytes, ids_of, text_blocks
from panewise.llm.suffix_dedup import window_minima
from panewise.session import materialize

GEAR_BYTES = 32
#: A cut has the least hash of as many positions on either side; where none falls
#: for ``LONGEST`` bytes, a chunk of that size is cut.
REACH, LONGEST = 16, 128
#: How far a match is followed beyond its chunks: further than a chunk with its surroundings.
EXTENT = LONGEST + GEAR_BYTES + REACH
GEAR = np.random.default_rng(1).integers(0, 2 ** 64, (2, 256), dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
CHUNKS = "key long, doc long, start int, size int, settled boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each position, a hash of the ``GEAR_BYTES`` bytes up to it."""
    h, done = (GEAR[0][data] >> np.uint64(32)).astype(np.uint32), 1
    while done < GEAR_BYTES:
        h[done:] = h[done:] + (h[:-done] << np.uint32(done))
        done *= 2
    return h


def cut_chunks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each chunk in documents that end at ``ends``."""
    most = np.uint32(2 ** 32 - 1)
    begins = np.append(0, ends[:-1])
    h = gear_hashes(data)
    # The first bytes of a document are hashed with the one before; no cut falls there.
    into = np.arange(len(data)) - np.repeat(begins, ends - begins)
    h[into < GEAR_BYTES - 1] = most
    padded = np.concatenate([np.full(REACH, most), h, np.full(REACH, most)])
    least = window_minima(padded, REACH)
    cuts = np.flatnonzero((h <= least[:len(h)]) & (h <= least[REACH + 1:REACH + 1 + len(h)]) & (h < most)) + 1
    if len(cuts) > 1:
        # Only in text that repeats itself are cuts this close: some whole periods make a chunk there.
        gaps, nth = np.diff(cuts), np.arange(len(cuts))
        chain = np.maximum.accumulate(np.where(np.append(False, gaps <= REACH), 0, nth))
        periods = -(-2 * REACH // np.append(gaps, 2 * REACH)[chain])
        cuts = cuts[(nth - chain) % np.maximum(periods, 1) == 0]
    starts = np.union1d(cuts, begins)
    starts = starts[starts < len(data)]
    sizes = np.diff(np.append(starts, len(data)))
    pieces = -(-sizes // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + nth * LONGEST
    return starts, np.diff(np.append(starts, len(data)))


def digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk's bytes."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, dtype=np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(GEAR[1][data] * powers[:-1]))
    back = np.cumprod(np.full(len(data) + 1, pow(_BASE, -1, 2 ** 64), dtype=np.uint64))
    h = (sums[starts + sizes] - sums[starts]) * back[starts]
    h ^= h >> np.uint64(32)
    h = h * GEAR[1][0] + sizes.astype(np.uint64)
    return h ^ (h >> np.uint64(29))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    unlike = a[:n] != b[:n]
    at = int(unlike.argmax()) if n else 0
    return at if n and unlike[at] else n


def extended(text: np.ndarray, start: int, end: int, other: np.ndarray, other_start: int) -> tuple[int, int]:
    """The equal stretch of ``text`` around start to end, compared with
    ``other`` from its ``other_start``; empty if the two are not equal there."""
    if common_length(text[start:end], other[other_start:]) < end - start:
        return start, start
    left = common_length(text[max(0, start - EXTENT):start][::-1], other[max(0, other_start - EXTENT):other_start][::-1])
    other_end = other_start + end - start
    return start - left, end + common_length(text[end:end + EXTENT], other[other_end:other_end + EXTENT])


def periods_before(text: bytes, a: int, b: int, least: int) -> int:
    """Where a match with another document, from a to b, begins if the text
    before it repeats in it: then what starts there also occurred before."""
    period = text.find(text[a - 1:a - 1 + least], a, b) - a + 1 if a else 0
    while period > 0 and a and text[a - 1] == text[a - 1 + period]:
        a -= 1
    return a


def runs_of(doc: np.ndarray, start: np.ndarray, size: np.ndarray, source: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of each run of neighbouring chunks that also were
    neighbours where they came from."""
    joined = (doc[1:] == doc[:-1]) & (source[1:] == source[:-1]) & (start[1:] == start[:-1] + size[:-1]) & (at[1:] == at[:-1] + size[:-1])
    first = np.flatnonzero(np.append(True, ~joined)[:len(doc)])
    return first, np.append(first[1:], len(doc))[:len(first)] - 1


def _chunks(least: int):
    """A row for each chunk; repeats among the texts that a task holds at once
    are settled here, so a passage that many documents share is shuffled once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(batch)
            for rows, data, ends in text_blocks(batch):
                if not len(data):
                    continue
                begins = np.append(0, ends[:-1])
                start, size = cut_chunks(data, ends)
                key, doc = digests(data, start, size), np.searchsorted(ends, start, side="right")
                order = np.argsort(key, kind="stable")
                new = np.append(True, key[order[1:]] != key[order[:-1]])
                source = np.empty(len(key), dtype=np.int64)
                source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                again = np.flatnonzero(source != np.arange(len(source)))
                first, last = runs_of(doc[again], start[again], size[again], doc[source[again]], start[source[again]])
                spans = []
                for a, b, s in zip(again[first].tolist(), again[last].tolist(), source[again[first]].tolist()):
                    own, other = slice(begins[doc[a]], ends[doc[a]]), slice(begins[doc[s]], ends[doc[s]])
                    x, y = extended(data[own], start[a] - own.start, start[b] + size[b] - own.start, data[other], start[s] - other.start)
                    if doc[a] != doc[s] and y - x >= least:
                        x = periods_before(data[own].tobytes(), x, y, least)
                    if y - x >= least:
                        spans.append((doc[a], x, y - x))
                spans = np.array(spans, dtype=np.int64).reshape(-1, 3)
                only = np.flatnonzero(source == np.arange(len(source)))
                # Settled rows meet nobody: their key is only there to spread them.
                keys = np.concatenate([key[only].view(np.int64), (spans[:, 1] * 1_000_003) ^ ids[rows[spans[:, 0]]]])
                docs = np.concatenate([doc[only], spans[:, 0]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids[rows[docs]]), pa.array(np.concatenate([start[only] - begins[doc[only]], spans[:, 1]]).astype(np.int32)),
                     pa.array(np.concatenate([size[only], spans[:, 2]]).astype(np.int32)), pa.array(np.arange(len(docs)) >= len(only))],
                    names=["key", "doc", "start", "size", "settled"])
    return cut


def repeated_runs(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(doc, start, size) of settled matches, and of runs of chunks that occurred
    before in another task's texts, with their place there (source, at)."""
    before = F.lag(F.struct("doc", "start")).over(Window.partitionBy("key", "settled").orderBy("doc", "start"))
    chunks = texts.select("doc", "text").mapInArrow(_chunks(least), CHUNKS).withColumn("before", before)
    met = materialize(chunks.filter(F.col("settled") | F.col("before").isNotNull()).select(
        "doc", "start", "size", "settled", F.col("before.doc").alias("source"), F.col("before.start").alias("at")), "repeated-chunks")
    by_start = Window.partitionBy("doc").orderBy("start")
    follows = ((F.lag("source").over(by_start) == F.col("source"))
               & (F.lag(F.col("start") + F.col("size")).over(by_start) == F.col("start"))
               & (F.lag(F.col("at") + F.col("size")).over(by_start) == F.col("at")))
    runs = (met.filter("NOT settled").withColumn("new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
            .withColumn("run", F.sum("new").over(by_start)).groupBy("doc", "run", "source")
            .agg(F.min("start").alias("start"), F.sum("size").cast("int").alias("size"), F.min("at").alias("at")))
    return met.filter("settled").select("doc", "start", "size"), runs.drop("run")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text at each asked place and around it."""
    for batch in batches:
        out = []
        for text, asked in zip(batch.column("text"), batch.column("asked")):
            text = text.as_py()
            for x in asked.as_py():
                low = max(0, x["at"] - EXTENT)
                out.append((x["doc"], x["start"], x["size"], x["at"] - low, text[low:x["at"] + x["size"] + EXTENT]))
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)],
                                         names=["doc", "start", "size", "at", "passage"])


def whole_words(text: bytes, a: int, b: int) -> tuple[int, int]:
    """The span drawn in to whole words, or to whole characters if it holds no
    white space."""
    if a and not text[a - 1:a].isspace():
        a = next((i + 1 for i in range(a, b) if text[i:i + 1].isspace()), a)  # the space stays between the words left
    if b < len(text) and not text[b:b + 1].isspace():
        b = next((i for i in range(b, a, -1) if text[i - 1:i].isspace()), b)
    while a < b and text[a] & 0xC0 == 0x80:
        a += 1
    while a < b < len(text) and text[b] & 0xC0 == 0x80:
        b -= 1
    return a, b


def _remove(least: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, matches in zip(batch.column("text"), batch.column("matches")):
                text, gone, at, kept = text.as_py(), [], 0, []
                data = np.frombuffer(text or b"", dtype=np.uint8)
                for m in matches.as_py() or []:
                    a, b = m["start"], m["start"] + m["size"]
                    if m["passage"] is not None:
                        a, b = extended(data, a, b, np.frombuffer(m["passage"], dtype=np.uint8), m["at"])
                        a = periods_before(text, a, b, least)
                    if b - a >= least:
                        gone.append((a, b))
                merged: list[list[int]] = []
                for a, b in sorted(gone):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                merged = [whole_words(text, a, b) for a, b in merged]
                for a, b in merged:
                    kept.append(text[at:a])
                    at = b
                texts.append(None if text is None else b"".join([*kept, text[at:]]).decode("utf-8", "replace"))
                spans.append([{"start": a, "length": b - a} for a, b in merged if b > a])
            others = {"rest": batch.column("rest")} if "rest" in batch.schema.names else {}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "removed": pa.array(spans, kind)} | others)
    return remove


def remove_repeated_passages(docs: DataFrame, least_bytes: int = 100, rest: bool = False) -> DataFrame:
    """Remove passages that already occurred in the corpus: in a document with
    a smaller id, or earlier in the same one.

    A passage is found by whole chunks (about 33 bytes) that it shares with the
    earlier place; from some 250 bytes on it can hardly be without one, shorter
    ones can.  It is removed up to its real ends, drawn in to whole words, if it
    has ``least_bytes`` or more.

    Returns (doc_id, text: what is left, removed: spans of start and length
    in UTF-8 bytes), and with ``rest`` a struct of all columns but the text.
    A null text stays null; a null id counts as greater than any other.  Rows
    that repeat an id with its text are judged alike.  A document that only
    repeats others is left with an empty text.
    """
    texts = document_bytes(docs, rest)
    settled, runs = repeated_runs(texts, least_bytes)
    asked = runs.groupBy("source").agg(F.collect_list(F.struct("doc", "start", "size", "at")).alias("asked"))
    passages = texts.select("doc", "text").join(asked, F.col("doc") == F.col("source")).select("text", "asked").mapInArrow(
        _passages, "doc long, start int, size int, at int, passage binary")
    matches = (passages.unionByName(settled, allowMissingColumns=True).groupBy(F.col("doc").alias("match_doc"))
               .agg(F.collect_list(F.struct("start", "size", "at", "passage")).alias("matches")))
    schema = "doc_id long, text string, removed array<struct<start: long, length: long>>"
    if rest:
        schema += f", rest {texts.schema['rest'].dataType.simpleString()}"
    joined = texts.join(matches, F.col("doc") == F.col("match_doc"), "left")
    return joined.drop("doc", "match_doc").mapInArrow(_remove(least_bytes), schema)

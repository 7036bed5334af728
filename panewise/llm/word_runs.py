"""Stretches of a text that go on repeating with one period of words.

The runs are found on a grammar, not on the text.  The word ids of many
documents are compressed together by Re-Pair: a round gives each pair of
neighbouring symbols that is more frequent than the pairs it overlaps a symbol
of its own, until one symbol is left of each document.  Every run then lies in
some smallest symbol, across the boundary between the two halves of its rule.
The runs across a boundary are computed once for a symbol and translated to all
places that it derives; of intervals with the same period, only the maximal ones
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that a task compresses together; numpy needs about fifty times as much.
BLOCK_BYTES = 2 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class RepeatIndex:
    """Where the ``gram`` words from each position on occur again in the same
    document, of half the words of the shortest run.  No run can do without."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, least: int):
        self.words, self.least, n = words, least, len(words)
        self.gram = gram = (least + 1) // 2
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        codes = np.zeros(n, dtype=np.uint64)
        for k in range(min(gram, n)):
            codes[:n - k] = codes[:n - k] * _FACTOR + words[k:].astype(np.uint64)
            codes ^= codes >> np.uint64(29)
        self.codes = codes + owner.astype(np.uint64) * _MIX
        whole = np.flatnonzero(np.arange(n) + gram <= ends[owner])
        self.places = whole[np.argsort(self.codes[whole], kind="stable")]
        self.sorted = self.codes[self.places]
        same = np.flatnonzero(self.sorted[1:] == self.sorted[:-1])
        self.next, self.previous = np.full(n + 1, 2 * n + 1), np.full(n + 1, -1)
        self.next[self.places[same]] = self.places[same + 1]
        self.previous[self.places[same + 1]] = self.places[same]
        self.repeating = np.unique(owner[self.places[same]])

    def near(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether words around ``middle`` occur again within begin and end."""
        found = np.zeros(len(begin), dtype=bool)
        for back in range(self.gram + 1):
            at = np.maximum(middle - back, begin)
            found |= (at + self.gram <= end) & ((self.next[at] + self.gram <= end) | (self.previous[at] >= begin))
        return found

    def _candidates(self, begin: int, middle: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(first place, distance) of equal words, one place near ``middle``."""
        firsts, distances = [], []
        near = np.arange(max(begin, middle - self.gram), min(middle, end - self.gram) + 1)
        groups = (self.sorted.searchsorted(self.codes[near], side) for side in ("left", "right"))
        for at, a, b in zip(near.tolist(), *groups):
            met = self.places[a:b]
            met = met[met.searchsorted(begin):met.searchsorted(end - self.gram, "right")]
            met = met[met != at]
            firsts.append(np.minimum(met, at))
            distances.append(np.abs(met - at))
        first, distance = np.concatenate(firsts), np.concatenate(distances)
        # At least a period of words is equal, so half a period on one side of the place is.
        half = np.maximum(distance // 2, self.gram)
        right, left = first + half - self.gram, first - half
        fits = (2 * distance <= end - begin) & (
            (half == self.gram)
            | (self.codes[right] == self.codes[np.minimum(right + distance, end - 1)])
            | ((left >= begin) & (self.codes[np.maximum(left, begin)] == self.codes[np.maximum(left, begin) + distance])))
        order = np.argsort(distance[fits], kind="stable")
        return first[fits][order], distance[fits][order]

    def _equal(self, a: int, b: int, most: int, step: int) -> int:
        """How many words from a and from b on are equal, going by ``step``."""
        done, size = 0, 32
        while done < most:
            size = min(size, most - done)
            if step > 0:
                unlike = self.words[a + done:a + done + size] != self.words[b + done:b + done + size]
            else:
                unlike = (self.words[a - done - size + 1:a - done + 1] != self.words[b - done - size + 1:b - done + 1])[::-1]
            at = int(unlike.argmax())
            if unlike[at]:
                return done + at
            done, size = done + size, size * 4
        return most

    def crossing(self, begin: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """(start from ``begin``, length, period) of the runs between begin and
        end that touch ``middle``."""
        runs = []
        first, distance = self._candidates(begin, middle, end)
        while len(first):
            at, period = int(first[0]), int(distance[0])
            start = at - self._equal(at - 1, at + period - 1, at - begin, -1)
            stop = at + period + self._equal(at, at + period, end - at - period, 1)
            if stop - start >= max(self.least, 2 * period):
                runs.append((start - begin, stop - start, period))
                known = distance % period == 0
            else:
                known = distance == period
            left = ~(known & (first >= start) & (first + distance + self.gram <= stop))
            left[0] = False
            first, distance = first[left], distance[left]
        return runs


def pair_up(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that a round joins to their right neighbours, and for each
    the number of its pair: a pair wins over less frequent ones it overlaps."""
    pair = symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:]
    _, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
    rank = (count[kind].astype(np.uint64) << np.uint64(32)) | ((kind.astype(np.uint64) + np.uint64(1)) * _FACTOR >> np.uint64(33)) | np.uint64(1)
    # Of a symbol that repeats (a a a a), every other pair is free.
    chained = np.append(False, pair[1:] == pair[:-1])
    place = np.arange(len(pair))
    odd = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 1
    rank[odd | (owner[1:] != owner[:-1])] = 0
    padded = np.concatenate([[0], rank, [0]]).astype(np.uint64)
    won = np.flatnonzero((rank > padded[:-2]) & (rank >= padded[2:]))
    return won, kind[won]


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = 12) -> np.ndarray:
    """(start, length, period) of every run in documents of word ids, which lie
    one behind the other up to their ``ends``; by start, then period.

    A run is a stretch of at least ``least`` words and two periods in which
    words one smallest period apart are equal, and that no neighbour extends.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(words) < 2:
        return none
    index = RepeatIndex(words, ends, least)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at = np.flatnonzero(np.isin(owner, index.repeating))  # no run without words that occur again
    symbols, owner, size, found = words[at].astype(np.int64), owner[at], np.ones(len(at), dtype=np.int64), []
    while len(symbols) > 1:
        won, kind = pair_up(symbols, owner)
        if not len(won):
            break
        whole = size[won] + size[won + 1]
        names, first, kind = np.unique(kind, return_index=True, return_inverse=True)
        begin, middle, end = at[won][first], at[won + 1][first], at[won][first] + whole[first]
        for k in np.flatnonzero((whole[first] >= least) & index.near(begin, middle, end)):
            runs = np.array(index.crossing(int(begin[k]), int(middle[k]), int(end[k])), dtype=np.int64).reshape(-1, 3)
            places = at[won[kind == k]] if len(runs) else none[:, 0]
            found.append((runs[None] + np.stack([places, places * 0, places * 0], axis=1)[:, None]).reshape(-1, 3))
        base = int(symbols.max()) + 1
        symbols[won], size[won] = base + kind, whole
        keep = np.ones(len(symbols), dtype=bool)
        keep[won + 1] = False
        at, owner, size = at[keep], owner[keep], size[keep]
        _, symbols = np.unique(symbols[keep], return_inverse=True)
    return maximal(np.concatenate(found)) if found else none


def maximal(runs: np.ndarray) -> np.ndarray:
    """The runs that lie in no longer one of the same period."""
    start, length, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    reach = np.unique(period, return_inverse=True)[1] * ((start + length).max(initial=0) + 1) + start + length
    new = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    runs = np.stack([start, length, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words, of each run only the first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(depth, runs[:, 0] + runs[:, 1], 1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def _of_block(ids: pa.Array, texts: list[bytes], least: int) -> pa.RecordBatch:
    split = [t.split() for t in texts]  # bytes are split at ASCII white space only
    ends = np.cumsum([len(s) for s in split])
    flat = pa.array([w for s in split for w in s], pa.binary())
    runs = find_runs(flat.dictionary_encode().indices.to_numpy(), ends, least)
    cuts = np.searchsorted(runs[:, 0], np.append(0, ends))
    runs[:, 0] -= np.repeat(np.append(0, ends[:-1]), np.diff(cuts))
    left = [collapse(s, runs[a:b]) for s, a, b in zip(split, cuts, cuts[1:])]
    columns = [pa.array(c) for c in runs.T.copy()]
    listed = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.StructArray.from_arrays(columns, fields=list(RUNS.value_type)))
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(ends, prepend=0)), listed, pa.array(left, pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, n_words, runs: word number, length and period of each, by start
    and period; collapsed: the text with the first period of each run only, its
    words joined by one space) of every document.

    Words are what ASCII white space separates.  ``least`` is the shortest run,
    in words.  A null or empty text has no words and no runs.  Rows are judged
    one by one, so ids may repeat or be null; other columns are ignored, and an
    empty table gives no rows.  A document is held in one task, whole.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, texts = 0, 0, []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or b""
                if texts and held + len(text) > BLOCK_BYTES:
                    yield _of_block(batch.column("doc_id").slice(begin, len(texts)), texts, least)
                    begin, held, texts = row, 0, []
                texts.append(text)
                held += len(text)
            if texts:
                yield _of_block(batch.column("doc_id").slice(begin, len(texts)), texts, least)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        of_batches, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

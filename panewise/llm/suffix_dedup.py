"""Exact removal of long byte strings that occurred before in the corpus.

The corpus order comes from prefix-free parsing, cut to the match length.
A rolling hash runs over each document; every string of ``length`` bytes is
filed under the least hash inside it, its trigger.  Neighbouring strings with
the same trigger form a phrase.  The trigger is part of the string, so equal
strings always lie in phrases with equal triggers.

* dictionary: the distinct phrases, sorted by trigger and content;
* parse: the phrases of a document in order, kept as (document, start).

A phrase that is not the first of its content repeats as a whole.  Only
phrases that share a trigger but differ elsewhere need the order of their
suffixes: these are sorted by their first ``length`` bytes, of which equal
ones stand together, first place first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panewise.llm.repeats import (PIECES, document_bytes, ids_of, pieces_batch, repeated_pieces, text_blocks,
                                  with_places)
from panewise.session import materialize

GRAM = 32
_A, _B, _C, _D, _E = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.ndarray(n + GRAM - 8, dtype="<u8", buffer=data, strides=(1,)) * _A
    h ^= h >> np.uint64(32)
    h = h[:-8] * _B + h[8:]
    h ^= h >> np.uint64(29)
    h = h[:-16] * _C + h[16:]
    h ^= h >> np.uint64(32)
    h *= _D
    h ^= h >> np.uint64(29)
    return h


def string_hashes(grams: np.ndarray, at: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``length`` bytes from each position in ``at``."""
    h = np.zeros(len(at), dtype=np.uint64)
    for step in [*range(0, length - GRAM, GRAM), length - GRAM]:
        h = (h ^ grams[at + step]) * factor
        h ^= h >> np.uint64(31)
    return h


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _cut_phrases(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = ids_of(batch), []
            for rows, data, ends in text_blocks(batch):
                if len(data) < length:
                    continue
                grams = gram_hashes(data)
                triggers = window_minima(grams, length - GRAM + 1)
                begins = np.concatenate([[0], ends[:-1]])
                # A phrase also ends where its trigger begins, so no string occurs twice in one phrase.
                new = np.ones(len(triggers), dtype=bool)
                new[1:] = (triggers[1:] != triggers[:-1]) | (grams[:len(triggers) - 1] == triggers[:-1])
                past = np.maximum(ends - length + 1, begins)
                for edge in (begins, past):
                    new[edge[edge < len(new)]] = True
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(triggers)))
                doc = np.searchsorted(ends, first, side="right")
                inside = first < past[doc]
                first, size, doc = first[inside], size[inside], doc[inside]
                content = string_hashes(grams, first, length, _E) * _B
                content = (content ^ string_hashes(grams, first + size - 1, length, _E)) * _C + size.astype(np.uint64)
                parts.append((triggers[first], content, ids[rows[doc]], first - begins[doc], size))
            if parts:
                yield pieces_batch(*(np.concatenate(x) for x in zip(*parts)))
    return cut


def _cut_suffixes(length: int):
    """Every string that starts inside one of the given phrases."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = ids_of(batch), []
            for r in np.argsort(ids, kind="stable"):
                grams = gram_hashes(np.frombuffer(batch.column("text")[r].as_py(), dtype=np.uint8))
                starts, sizes = (np.asarray(batch.column(c)[r].values) for c in ("starts", "sizes"))
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                parts.append((string_hashes(grams, at, length, _E), string_hashes(grams, at, length, _C) >> np.uint64(32),
                              np.full(len(at), ids[r]), at, np.ones(len(at), dtype=np.int32)))
            if parts:
                yield pieces_batch(*(np.concatenate(x) for x in zip(*parts)))
    return cut


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return edges[::2], edges[1::2] - edges[::2]


def _remove(length: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans, sizes = [], [], []
            for text, starts, runs in zip(*(batch.column(c) for c in ("text", "starts", "sizes"))):
                text = text.as_py() or b""
                sizes.append(len(text))
                if not starts.is_valid:
                    kept.append(text)
                    spans.append([])
                    continue
                gone = covered(len(text), np.asarray(starts.values), np.asarray(runs.values), length)
                kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
                spans.append([{"start": int(a), "length": int(n)} for a, n in zip(*spans_of(gone))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])
    return remove


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Places (doc_id, start, size) from which ``size`` neighbouring strings of
    ``length`` bytes begin that all begin earlier in the corpus, too."""
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    phrases = materialize(repeated_pieces(texts.mapInArrow(_cut_phrases(length), PIECES), partial=True), "phrases")
    shared = with_places(texts, phrases.filter("NOT whole"), how="inner")
    suffixes = repeated_pieces(shared.mapInArrow(_cut_suffixes(length), PIECES))
    return phrases.filter("whole").unionByName(suffixes)


def covered(n: int, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which of a document's ``n`` bytes the strings at its places cover."""
    depth = np.zeros(n + 1, dtype=np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, np.minimum(starts + sizes + length - 1, n), 1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts
    earlier: in a document with a smaller id, or earlier in the same one.

    Returns (doc_id, n_bytes, removed: spans of start and length, kept: the
    remaining bytes).  Strings are judged on the input and never cross
    documents.  A null text is empty; a null id counts as greater than any other; rows
    that repeat an id with its text are judged alike, each keeping its first
    places.  Other columns are ignored.  ``length`` is at least 32.
    """
    texts = document_bytes(docs)
    places = repeated_strings(texts, length)
    return with_places(texts, places).mapInArrow(
        _remove(length), "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")

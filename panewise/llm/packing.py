"""Packing of tokenized documents into sequences of one length.

Best-two-fit, on counts of lengths: there are at most ``capacity`` different
ones, however many documents there are.  A sequence is filled greedily; then
its smallest document gives way to two unpacked ones that fill the gap more
tightly.  The resulting pattern is repeated as often as the counts allow, and
documents take their places in the patterns by their rank among those of
their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panewise.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
WORDS_KEPT = 600_000
#: Words of letters that normalization leaves as they are but for case, and a full stop or comma.
LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
PLAIN = LETTERS[:-1] + "[.,]?$"
_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of white-space separated words, each encoded once.

    The tokenizer drops white space, lowers case and marks the last token of a
    word, so ``PLAIN`` words can be encoded together and told apart afterwards;
    a comma or full stop behind them is a word of its own.  All others are
    encoded one by one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}  # of each word in ``starts``, which bound its ids
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype="<u4")
        self.learn(["", ".", ","])

    def learn(self, words: list[str]) -> None:
        plain = pc.match_substring_regex(pa.array(words, pa.string()), LETTERS).to_numpy(zero_copy_only=False)
        found: list[tuple[list[str], np.ndarray, np.ndarray]] = []
        alone = [w for w, p in zip(words, plain) if not p]
        together = [w for w, p in zip(words, plain) if p]
        parts = [together[at:at + 64] for at in range(0, len(together), 64)]
        for part, x in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(x.ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                found.append((part, ids, ends))
            else:
                alone += part
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        found.append((alone, np.array([i for ids in encoded for i in ids], dtype="<u4"), np.cumsum([len(ids) for ids in encoded], dtype=np.int64)))
        for part, ids, ends in found:
            self.places.update(zip(part, range(len(self.places), len(self.places) + len(part))))
        shift = np.cumsum([len(self.ids), *(len(ids) for _, ids, _ in found)])
        self.starts = np.concatenate([self.starts, *(ends + at for (_, _, ends), at in zip(found, shift))])
        self.ids = np.concatenate([self.ids, *(ids for _, ids, _ in found)])

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        plain = pc.match_substring_regex(words.dictionary, PLAIN)
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words.dictionary, ".,")), words.dictionary).dictionary_encode()
        known = stems.dictionary.to_pylist()
        places = list(map(self.places.get, known))
        if new := [w for w, at in zip(known, places) if at is None]:
            if len(self.places) + len(new) > WORDS_KEPT:
                self.forget()
                new = [w for w in known if w not in self.places]
            self.learn(new)
            places = [self.places[w] for w in known]
        first = np.array(places, dtype=np.int64)[stems.indices.to_numpy()]
        second = np.full(len(first), self.places[""])
        for mark in ".,":
            second[pc.and_(plain, pc.ends_with(words.dictionary, mark)).to_numpy(zero_copy_only=False)] = self.places[mark]
        unit = np.stack([first, second], axis=1)[words.indices.to_numpy()].ravel()
        sizes = self.starts[unit + 1] - self.starts[unit]
        upto = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[unit] - upto[:-1], sizes) + np.arange(upto[-1])]
        cuts = upto[2 * (split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py())]
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))


def _word_ids(path: str, texts: pa.StringArray) -> Iterator[np.ndarray]:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path].encode(texts)


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Token ids of each document and an end mark (id 0), cut only where there
    are more than ``capacity``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                texts = part.column("text").fill_null("")
                for doc, ids in zip(part.column("doc_id").to_pylist(), _word_ids(tokenizer, texts)):
                    ids = np.append(ids, np.uint32(0)).astype("<u4")
                    for n, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start:start + capacity]
                        rows.append((doc, n, start, len(piece), zlib.crc32(piece.tobytes()), piece if with_ids else None))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, how many such sequences), using every count."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while left.any():
        free, bin_, gap = left.copy(), [], capacity
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            bin_.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and len(bin_) > 1:
            room = gap + bin_[-1]
            small = np.flatnonzero(free[:room])
            partner = room - small  # the largest length that still fits beside each
            best = np.maximum.accumulate(np.where(free[:room + 1] > 0, np.arange(room + 1), 0))[partner]
            twice = (best == small) & (free[small] < 2)
            total = np.where((best > 0) & ~twice, small + best, 0)
            if total.size and total.max() > bin_[-1]:
                k = int(total.argmax())
                bin_[-1:] = sorted((int(small[k]), int(best[k])), reverse=True)
        used = Counter(bin_)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        patterns.append((bin_, times))
    return patterns


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every
    piece, and its token ids if ``with_ids``.

    ``tokenizer`` is the path of a word-level BPE file that every executor can
    read.  Documents longer than ``capacity`` tokens are cut into full pieces
    and a rest; all others stay whole.  Sequences are gapless from offset 0.
    A null or empty text is an end mark alone.  Ids may repeat or be null:
    each row is packed.  Other columns are ignored; an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenize_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    # Ranks within a length: counted in shares, so a length that most pieces have is spread over tasks.
    shares = max(64, pieces.count() // 50_000)
    share = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(shares)).cast("int")
    pieces = pieces.withColumn("share", share)
    sums = Window.partitionBy("length").orderBy("share")
    sizes = materialize(pieces.groupBy("length", "share").count()
                        .withColumn("before", F.sum("count").over(sums) - F.col("count")), "length-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, taken, sequence = [], Counter(), 0
    for lengths, times in plan_patterns(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    by_length: dict[int, list] = {}
    for length, first, end, shift, offset in slots:
        by_length.setdefault(length, []).append((first, end, shift, offset))
    plan = spark.createDataFrame(list(by_length.items()),
                                 "of_length long, slots array<struct<first: long, end: long, shift: long, offset: long>>")
    nth = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = (pieces.join(sizes.drop("count").withColumnsRenamed({"length": "l", "share": "s"}),
                          (F.col("length") == F.col("l")) & (F.col("share") == F.col("s")))
              .withColumn("rank", nth + F.col("before")))
    slot = F.expr("filter(slots, x -> x.first <= rank AND rank < x.end)[0]")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (ranked.join(F.broadcast(plan), F.col("length") == F.col("of_length")).withColumn("slot", slot)
            .select(*columns, (F.col("rank") + F.col("slot.shift")).alias("sequence_id"), F.col("slot.offset").alias("offset"),
                    *(["ids"] if with_ids else [])))

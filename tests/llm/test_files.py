"""WARC round trips and packed sequences."""

import hashlib
import os
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panewise.llm.packing import WordTokenizer, pack_documents, plan_patterns
from panewise.llm.warc import archive_index, read_archives, write_archives
from panewise.session import fresh_dir


def test_archives_read_back(spark):
    big = "é" * 700
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40  # made up to look like records
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""),
             (8, "u", forged), (9, "u", "z" * 3_000_000), (9, "u", "z" * 3_000_000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    want = sorted((p, len(b), hashlib.sha1(b).hexdigest(), "revisit" if p < 3 else "response", 3 if p < 3 else None)
                  for p, _, h in pages for b in [(h or "").encode()])
    path = fresh_dir(spark, "archives")
    assert sorted(map(tuple, archive_index(table, path).collect())) == want
    found = read_archives(spark, path).filter("record_type = 'revisit'").select("refers_to").collect()
    assert [r.refers_to for r in found] == ["<urn:page:3>"] * 2
    assert {bytes(r.payload) for r in read_archives(spark, path).filter("record_id = '<urn:page:8>'").collect()} == {forged.encode()}
    empty = fresh_dir(spark, "archives")
    write_archives(table.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_patterns_use_every_length_once():
    rng = np.random.default_rng(2)
    for capacity, n in ((10, 50), (100, 3000), (64, 1)):
        counts = {int(k): int(c) for k, c in zip(*np.unique(rng.integers(1, capacity + 1, n), return_counts=True))}
        used = defaultdict(int)
        patterns = plan_patterns(counts, capacity)
        for lengths, times in patterns:
            assert sum(lengths) <= capacity and times > 0
            for length in lengths:
                used[length] += times
        assert used == counts
        assert sum(t for _, t in patterns) <= 1.3 * sum(k * c for k, c in counts.items()) / capacity + 1


def test_every_character_in_a_sentence_has_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    signs = [chr(c) for c in range(0x20000) if unicodedata.category(chr(c))[0] in "LMNPSZC" and not 0xD800 <= c < 0xE000]
    texts = [f"hello {c} world a{c}b, again{c}. x" for c in signs]
    plain = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in WordTokenizer(path).encode(pa.array(texts))] == [x.ids for x in plain]


def test_packed_pieces_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World. it's A.B 12 ... İstanbul ΟΔΟΣ, tab\there", None, "", "word " * 5000, "éa Å x,. <|endoftext|>"] + \
            [f"text {k} " * (k % 90) for k in range(200)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(3, texts[3], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(path)
    want = defaultdict(int)
    for doc, t, _ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for n in range(0, len(ids), 512):
            want[doc, n // 512, n, len(ids[n:n + 512]), zlib.crc32(ids[n:n + 512].tobytes())] += 1
    found, sequences = defaultdict(int), defaultdict(list)
    for r in pack_documents(docs, path, 512).collect():
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == want
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 512
    assert pack_documents(docs.limit(0), path, 512).count() == 0

"""Exact string removal and passage removal against plain versions."""

import random

import pytest

from panewise.llm.chunk_dedup import remove_repeated_passages
from panewise.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, source string, key long, start int"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéß", k=r.randint(2, 9))) for _ in range(n))


def documents():
    passage = words(1, 70)
    rows = [(k, words(100 + k, 60) + " " + (passage if k % 3 == 0 else "") + " " + words(200 + k, 40)) for k in range(12)]
    copied = rows[4][1]
    rows += [(20, copied), (21, copied), (22, copied.replace("a", "b", 3)), (30, None), (31, ""), (32, "x" * 700),
             (33, "ab" * 400), (34, "y" * 99), (35, "line of text \n" * 60), (36, passage * 3)]
    return [(i, t, "s", 1, 2) for i, t in rows]


def plain_removal(rows, length):
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("length", [32, 57, 100])
def test_strings_as_in_a_plain_scan(spark, length):
    rows = documents()
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == plain_removal(rows, length)
    for r in found:
        assert r.n_bytes - len(r.kept) == sum(s.length for s in r.removed)


def test_repeated_passages_go_and_the_rest_stays(spark):
    rows = documents()
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    passage = words(1, 70).split()
    assert found[0].text == rows[0][1]
    for k in (3, 6, 9):
        left = found[k].text.split()
        assert sum(w in left for w in passage) < 25
        assert set(words(100 + k, 60).split()[:-12]) <= set(left)
    for k in (1, 2, 4, 5, 7, 8):
        assert found[k].text == rows[k][1] and not found[k].removed
    assert found[20].text == found[21].text == "" and found[30].text is None and found[31].text == ""


def test_short_and_periodic_passages_go_up_to_their_ends(spark):
    rows = []
    for k in range(60):
        passage = words(1000 + k, 25) if k % 3 else "again and " * 20
        rows += [(2 * k + side, f"{words(5000 + 2 * k + side, 30)} <{2 * k + side}> {passage} <{2 * k + side}>", "s", 1, 2) for side in (0, 1)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    for k in range(60):
        assert found[2 * k + 1].text.split() == words(5000 + 2 * k + 1, 30).split() + [f"<{2 * k + 1}>"] * 2


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_strings(empty).count() == remove_repeated_passages(empty).count() == 0


def test_documents_without_an_id_have_places_of_their_own(spark):
    rows = [(None, words(300 + k, 60), "s", 1, 2) for k in range(5)] + [(1, words(300, 60), "s", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(bytes(r.kept).decode() for r in remove_repeated_strings(docs).collect()) == sorted([""] + [r[1] for r in rows[:0:-1]])
    assert sorted(r.text for r in remove_repeated_passages(docs).collect()) == sorted([""] + [r[1] for r in rows[:0:-1]])


def test_removal_is_about_that_of_a_plain_scan(spark):
    # Short matches may be missed and words are kept whole, so it can only remove less, and not much less.
    rows = documents()
    plain = plain_removal(rows, 100)
    for parts in (1, 4):
        for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect():
            assert len(plain[r.doc_id]) <= len((r.text or "").encode()) <= len(plain[r.doc_id]) + 150

"""Periodic runs against a search of every period."""

import numpy as np

from panewise.llm.word_runs import find_runs, periodic_runs


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)  # of one stretch, the smallest period comes first
            start = max(end, start + 1)
    return sorted(([s, n, p] for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    kind, n = rng.integers(0, 4), int(rng.integers(0, 90))
    if kind == 0:
        words = rng.integers(0, rng.integers(1, 4), n)
    elif kind == 1:
        words = np.resize(rng.integers(0, 6, rng.integers(1, 30)), n)
    elif kind == 2:  # a Fibonacci word, in which runs overlap everywhere
        a, b = [0], [0, 1]
        while len(b) < 90:
            a, b = b, b + a
        words = np.array(b[:n])
    else:
        loop = rng.integers(0, 50, rng.integers(1, 12))
        words = np.concatenate([np.tile(loop, rng.integers(1, 4)) if rng.random() < .5 else rng.integers(0, 50, 9) for _ in range(6)])
    if len(words) and rng.random() < .3:
        words[rng.integers(0, len(words))] = 77
    return words.astype(np.int32)


def test_runs_equal_those_of_a_full_search():
    rng, n = np.random.default_rng(3), 0
    for _ in range(400):
        docs = [made_up_words(rng) for _ in range(rng.integers(1, 5))]
        least = int(rng.choice([12, 12, 7, 4, 2]))
        ends = np.cumsum([len(d) for d in docs])
        want = [[s + at, length, p] for d, at in zip(docs, ends - [len(d) for d in docs]) for s, length, p in every_run(d.tolist(), least)]
        assert find_runs(np.concatenate(docs), ends, least).tolist() == want
        n += len(want)
    assert n > 1000


def test_a_text_keeps_the_first_period_of_each_run(spark):
    unusual = "no break\x1c "  # only ASCII white space parts words
    rows = [(1, "x " + "one two\tthree\n" * 5 + "end", 0), (2, None, 0), (3, "", 0), (4, " \n ", 0), (None, "a " * 11, 0),
            (5, (unusual + " ") * 12, 0), (5, "b " * 500_000, 0), (6, "a b c d e f g h i j k l", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, 17, [(1, 15, 3)], "x one two three end"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (None, 11, [], " ".join("a" * 11)),
        (5, 12, [(0, 12, 1)], unusual), (5, 500_000, [(0, 500_000, 1)], "b"), (6, 12, [], "a b c d e f g h i j k l")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0

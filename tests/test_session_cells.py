"""Sessions found from counts of small cells of event time."""

import random

from panewise.operators.windows import final_sessions

GAP = 5
SCHEMA = "event_id long, key string, event_ms long, arrival_ms long"


def sessions_one_by_one(rows):
    found = {}
    for i, key, at, came in sorted(rows, key=lambda r: (str(r[1]), r[2])):
        sessions = found.setdefault(key, [])
        if not sessions or at - sessions[-1][-1][0] >= GAP:
            sessions.append([])
        sessions[-1].append((at, came))
    return {(key, s[0][0], s[-1][0] + GAP, len(s), min(c for _, c in s), max(c for _, c in s)) for key, every in found.items() for s in every}


def test_sessions_are_those_of_single_events_and_each_is_read_once(spark):
    rng = random.Random(3)
    # Made-up events, also before 1970, without a key, at equal times and just a gap apart.
    times = [(rng.choice(["a", "b", None]), rng.randint(-400, 400)) for _ in range(200)] + [("c", t) for t in (-10, -5, -1, -1, 0, 4, 9, 13, 18)]
    rows = [(i, key, at, at + rng.randint(0, 50)) for i, (key, at) in enumerate(times)]
    read = spark.sparkContext.accumulator(0)

    def passed(row):
        read.add(1)
        return row

    found = final_sessions(spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(passed), SCHEMA, verifySchema=False), GAP)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(sessions_one_by_one(rows), key=str)
    assert read.value == len(rows)


def test_no_events_have_no_sessions(spark):
    assert not final_sessions(spark.createDataFrame([], SCHEMA), GAP).collect()

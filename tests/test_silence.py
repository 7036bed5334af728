"""Alerts of silent devices, wherever the spans of silence begin and end."""

import random
import re

from pyspark.sql import functions as F

from panewise.operators.silence import silence_alerts, telling_events
from panewise.operators.watermark import WatermarkIndex

QUIET = 10


def test_alerts_are_found_with_one_shuffle_of_the_events(spark):
    rng = random.Random(5)
    # Made-up devices; the watermark trails the clock by 20.
    rows = [(k, t, t + rng.choice([0, 3, 25, 60])) for k in "abc" for t in (rng.randint(-200, 400) for _ in range(60))]
    steps = {at: at - 20 for at in range(-300, 420, 4)}
    expected = set()
    for key, since, _ in rows:
        alert = next((at for at, mark in steps.items() if mark >= since + QUIET), None)
        first = min(a for k, t, a in rows if (k, t) == (key, since))
        later = min((a for k, t, a in rows if k == key and since < t < since + QUIET), default=None)
        if alert is not None and first < alert and (later is None or later >= alert):
            expected.add((key, since, alert, later))
    events = spark.createDataFrame(rows, "key string, event_ms long, arrival_ms long")
    found = silence_alerts(events, WatermarkIndex(spark.createDataFrame(list(steps.items()), "at_ms long, watermark_ms long")), QUIET)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(r[3] for r in expected) and not all(r[3] for r in expected)
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    physical = found._jdf.queryExecution().sparkPlan().toString()
    assert "Repartition" in plan and "Union" not in physical and len(re.findall(r"RepartitionByExpression", plan)) == 1


def alerts_one_by_one(rows, steps):
    """What ``silence_alerts`` finds, by looking at every pair of events."""
    found = set()
    for key, since, _ in rows:
        alert = next((at for at, mark in steps.items() if mark >= since + QUIET), None)
        first = min((a for k, t, a in rows if (k, t) == (key, since) and a is not None), default=None)
        later = min((a for k, t, a in rows if k == key and since < t < since + QUIET and a is not None), default=None)
        if key is not None and None not in (alert, first) and first < alert and (later is None or later >= alert):
            found.add((key, since, alert, later))
    return found


def test_busy_devices_and_odd_rows_give_the_same_alerts(spark):
    rng = random.Random(7)
    steps = {at: at - 20 for at in range(-300, 420, 4)}
    times = [rng.choice([0, 100, 135]) + rng.randint(0, 30) for _ in range(150)]
    # Made-up devices that send several events a span, some late, without a key or an arrival, or twice.
    rows = [(rng.choice(["a", "b", None]), t, rng.choice([None, *[t + 3] * 12, t + 40, t + 90])) for t in times]
    rows += rows[:40] + [("lone", 50, 51), ("lone", 55, None), ("late", 0, 1), ("late", 9, 200), ("late", 9, 150)]
    events = spark.createDataFrame(rows, "key string, event_ms long, arrival_ms long")
    index = WatermarkIndex(spark.createDataFrame(list(steps.items()), "at_ms long, watermark_ms long"))
    expected = alerts_one_by_one(rows, steps)
    assert sorted(map(tuple, silence_alerts(events, index, QUIET).collect()), key=str) == sorted(expected, key=str)
    assert ("late", 0, 32, 150) in expected and {r[0] for r in expected} == {"a", "b", "lone", "late"}
    assert not silence_alerts(events.limit(0), index, QUIET).collect()


def test_only_the_first_and_last_event_in_time_are_kept_of_a_span(spark):
    steps = {at: at - 20 for at in range(-300, 420, 4)}
    index = WatermarkIndex(spark.createDataFrame(list(steps.items()), "at_ms long, watermark_ms long"))
    events = spark.createDataFrame([("a", t, t + 1) for t in range(100)] + [("a", 33, 300), ("a", 34, 301)], "key string, event_ms long, arrival_ms long")
    kept = telling_events(events.withColumn("moved", F.lit(True)), index, QUIET)
    assert sorted(r.event_ms for r in kept.collect()) == sorted([*range(0, 100, 10), *range(9, 100, 10), 33, 34])
    # They are chosen before the events are dealt out.
    plan = silence_alerts(events, index, QUIET)._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert "Aggregate" in plan.partition("RepartitionByExpression")[2]

"""Hand-worked rows: event order, wall clocks, key spellings and the report
files."""

import os
import time

import pytest

from panewise.functions.labels import window_label
from panewise.operators.analytics import event_local_time, key_variants, order_events
from panewise.session import fresh_dir
from panewise.sources.report_files import read_report_text, write_report_text, written_batches


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_first_event_and_missing_times_have_no_difference(spark):
    rows = [(1, "a", 1000), (2, "a", 5_000_000_000), (3, "a", None), (4, "b", 7), (5, "b", 9)]
    found = order_events(spark.createDataFrame(rows, "event_id long, key string, event_ms long")).collect()
    assert sorted((r.key, r.position, r.event_id, r.diff_ms) for r in found) == [
        ("a", 1, 3, None), ("a", 2, 1, None), ("a", 3, 2, 2 ** 31 - 1), ("b", 1, 4, None), ("b", 2, 5, 2)]


def test_times_in_the_hour_that_repeats(spark, zone):
    # 2026-11-01 05:30 and 06:30 UTC are both 01:30 in New York.
    times = spark.createDataFrame([(1, 1793511000000), (2, 1793514600000), (3, -1)], "event_id long, event_ms long")
    labels = times.orderBy("event_id").select(window_label("event_ms", "event_ms").alias("l")).collect()
    assert [r.l[1:25] for r in labels] == ["2026-11-01T05:30:00.000Z", "2026-11-01T06:30:00.000Z", "1969-12-31T23:59:59.999Z"]
    for name, hours in (("UTC", (5, 6)), ("America/New_York", (1, 1)), ("Europe/Paris", (6, 7))):
        found = event_local_time(times, name).orderBy("event_id").collect()
        assert tuple(r.local_time.hour for r in found[:2]) == hours


def test_keys_are_lowered_letter_by_letter(spark):
    rows = [("ΟΔΟΣ", 1), ("οδοσ ", 2), ("İx", 3), ("ix", 3), ("alone", 4)]
    found = key_variants(spark.createDataFrame(rows, "key string, event_id long")).collect()
    assert sorted((r.normalized_key, r.variants, r.events) for r in found) == [("ix", 2, 1), ("οδοσ", 2, 2)]


def test_one_file_for_each_day_and_batch(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(f"2026-05-0{1 + k // 300}", k // 60, k, str(k)) for k in range(600)]
    path = fresh_dir(spark, "report")
    write_report_text(spark.createDataFrame(rows, "day string, batch int, firing_index int, line string").repartition(7), path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.option("recursiveFileLookup", "true").text(path).select("value", "_metadata.file_path").groupBy("file_path").count()
    assert [r["count"] for r in files.collect()] == [60] * 10


def test_no_folder_of_a_report_holds_more_than_a_thousand_files(spark):
    rows = [("2026-05-01", k, k, str(k)) for k in range(2_500)]
    path = fresh_dir(spark, "report")
    write_report_text(spark.createDataFrame(rows, "day string, batch int, firing_index int, line string"), path)
    local = path.removeprefix("file:")
    assert max(len(folders) + len(files) for _, folders, files in os.walk(local)) == 1_000
    assert {(r.batch, r.files, r.lines, r.first_line) for r in written_batches(spark, path).collect()} == {(k, 1, 1, str(k)) for k in range(2_500)}


def test_lines_are_read_as_fast_from_a_long_path(spark):
    path = "/".join([fresh_dir(spark, "report"), *["long" * 50] * 12])
    lines = spark.range(5_000).selectExpr("'2026-05-01' AS day", "0 AS batch", "id AS firing_index", "string(id) AS line")
    write_report_text(lines, path)
    began = time.monotonic()
    found = read_report_text(spark, path).select("file_name", "line_no", "line").collect()
    assert time.monotonic() - began < 10
    assert {tuple(r) for r in found} == {("day=2026-05-01/000000/batch=0.txt", k + 1, str(k)) for k in range(5_000)}

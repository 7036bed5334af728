"""Loads leave no trace of how often and in what pieces they ran."""

import pandas as pd
from pyspark.sql import functions as F

from panewise.operators import loads
from panewise.plans import load_jobs
from panewise.sources.tables import ARRIVALS_SCHEMA, read_arrivals
from tests import brute_force
from tests.helpers import canonical


def test_any_split_into_loads_gives_the_same_tables(spark, data_dir, tmp_path):
    rows = read_arrivals(spark, f"{data_dir}/sf0.001")
    middle = rows.agg(F.percentile_approx("arrival_ms", 0.5)).first()[0] // loads.HOUR_MS * loads.HOUR_MS
    parts = [rows.filter(F.col("arrival_ms") < middle), rows.filter(F.col("arrival_ms") >= middle)]
    tables = []
    for name, batches in (("whole", [rows]), ("parts", parts), ("again", [parts[0], parts[0], parts[1], rows])):
        for batch in batches:
            loads.load_events(batch, f"{tmp_path}/{name}-events")
            loads.load_deliveries(batch, f"{tmp_path}/{name}-deliveries")
        events = loads.read_loaded(spark, f"{tmp_path}/{name}-events", loads.EVENTS)
        deliveries = loads.read_deliveries(spark, f"{tmp_path}/{name}-deliveries")
        tables.append([canonical(t.toPandas()) for t in (events, deliveries, loads.load_report(rows, events))])
    assert tables[0] == tables[1] == tables[2] and len(tables[0][0]) == len(tables[0][1]) > 0


def test_device_history_follows_the_exact_counts(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    found = load_jobs.run_active_device_history(spark, root, str(tmp_path)).toPandas()
    events = brute_force.clean_events(pd.read_parquet(f"{root}/event_arrivals.parquet")).dropna(subset="key")
    steps = brute_force.Steps(pd.read_parquet(f"{root}/watermark_steps.parquet"))
    hour = loads.HOUR_MS
    events["window"], events["load"] = events.event_ms.astype("int64") // hour * hour, events.arrival_ms // hour * hour
    expiry = {w: steps.first_reaching(w + hour + 864_000_000) or float("inf") for w in events.window.unique()}
    events = events[events.arrival_ms < events.window.map(expiry)]
    assert len(found) == len(events.groupby(["window", "load"]))
    for r in found.itertuples():
        held = events[(events.window == r.window_start_ms) & (events.load <= r.arrival_hour_ms)]
        exact = held.key.nunique()
        assert len(held) == r.events and (held.load == r.arrival_hour_ms).sum() == r.new_events
        assert abs(r.devices - exact) <= 0.05 * exact + 1


def test_a_backlog_of_days_is_loaded_at_once(spark, data_dir, tmp_path):
    day = 86_400_000
    rows = [(n, "k", 1, n * day, False, n * day + 5, n, None) for n in range(6)]  # made up: an event a day
    spark.createDataFrame(rows, ARRIVALS_SCHEMA).write.parquet(f"{tmp_path}/event_arrivals.parquet")
    spark.createDataFrame([(1, 1)], "at_ms long, watermark_ms long").write.parquet(f"{tmp_path}/watermark_steps.parquet")
    found = load_jobs.run_upsert_window_totals(spark, str(tmp_path), f"{tmp_path}/kept")
    assert [r.events for r in found.collect()] == [1] * 6
    written = {f.name.split("-", 2)[2] for f in (tmp_path / "kept" / "loaded-events").glob("part-*")}
    assert len(written) <= 3  # one load, and the empty table before and after it

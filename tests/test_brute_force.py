"""The distributed pane operators against an event-by-event simulation on
real tables, and laws of the queries whose output is approximate, random
or free in format."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panewise.operators import panes as P
from panewise.plans import event_jobs as ev
from panewise.plans import pane_jobs as pj
from panewise.plans import report_jobs as rj
from panewise.plans.common import clean_events, watermark_index
from panewise.sources.report_files import read_report_text
from tests import brute_force
from tests.helpers import canonical, duck

TEN_DAYS = 864_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, pd.read_parquet(f"{root}/event_arrivals.parquet"), pd.read_parquet(f"{root}/watermark_steps.parquet")


@pytest.mark.parametrize("size,lateness,fires_late", [(100_000, TEN_DAYS, True), (10_000, 0, False)])
def test_fixed_policy_matches_simulation(spark, tables, size, lateness, fires_late):
    root, arrivals, steps = tables
    got = P.fixed_policy_panes(clean_events(spark, root), watermark_index(spark, root), size, lateness,
                               early_delay_ms=5000, fires_late=fires_late).select(*P.PANE_COLUMNS).toPandas()
    want = brute_force.fixed_panes(arrivals, steps, size, lateness, 5000, fires_late)
    assert canonical(got) == canonical(want)


def test_pane_sizes_never_shrink_and_new_rows_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    p = pj.run_fixed_keep_late(spark, root).toPandas().sort_values(["key", "window_start_ms", "pane_index"])
    for _, g in p.groupby(["key", "window_start_ms"], dropna=False):
        assert g.pane_size.is_monotonic_increasing
        assert g.new_rows.sum() == g.pane_size.iloc[-1]
        assert list(g.pane_index) == list(range(1, len(g) + 1))


def test_more_lateness_never_loses_more(spark, data_dir):
    from panewise.plans.lateness_jobs import run_lateness_sweep
    s = run_lateness_sweep(spark, f"{data_dir}/sf0.001").toPandas().sort_values("lateness_ms")
    assert s.lost.is_monotonic_decreasing


def test_quantiles_are_close_in_rank(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = ev.run_arrival_delay_quantiles(spark, root).toPandas()
    c = clean_events(spark, root).select("key", (F.col("arrival_ms") - F.col("event_ms")).alias("d")).toPandas()
    for row in got.itertuples():
        d = sorted(c[c.key.isna()].d if row.key is None else c[c.key == row.key].d)
        n = len(d)
        assert n == row.events
        for q, v in [(0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)]:
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_keys_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = ev.run_approx_distinct_keys_per_window(spark, root).toPandas()
    exact = duck(root).sql("""
        WITH c AS (SELECT DISTINCT ON (event_id) * FROM event_arrivals WHERE event_ms IS NOT NULL
                   ORDER BY event_id, arrival_ms, log_offset)
        SELECT event_ms - ((event_ms % 100000) + 100000) % 100000 AS window_start_ms, count(*) AS events,
               count(DISTINCT key) AS exact FROM c WHERE key IS NOT NULL GROUP BY 1""").df()
    m = got.merge(exact, on="window_start_ms")
    assert len(m) == len(got) == len(exact)
    assert (m.events_x == m.events_y).all()
    assert ((m.distinct_keys - m.exact).abs() <= 0.05 * m.exact + 1).all()


def test_generated_events_follow_their_laws(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = ev.run_generate_events(spark, root).toPandas()
    b = ev.run_generate_events(spark, root).toPandas()
    assert canonical(a) == canonical(b)
    first = pd.read_parquet(f"{root}/event_arrivals.parquet").dropna(subset=["key", "event_ms"]) \
        .groupby("key").event_ms.min()
    a["epoch"] = a.key.map(first) // 1000 * 1000
    off = a.event_ms - a.epoch - 1000 * a.k
    assert off.between(1100, 3998).all()
    assert a.event_id.is_unique and a.type.between(0, 9).all()
    assert (a.groupby("key").tagged_late.sum() == 10).all() and (a.groupby("key").size() == 60).all()


def test_fingerprints_identify_contents(spark, data_dir):
    root = f"{data_dir}/odd"
    f = ev.run_event_fingerprint(spark, root).toPandas()
    contents = f[["event_id", "key", "type", "event_ms", "tagged_late"]].astype(str).agg("|".join, axis=1)
    assert f.fingerprint.nunique() == len(f) == contents.nunique()
    assert f.deliveries.sum() == len(pd.read_parquet(f"{root}/event_arrivals.parquet"))


def test_written_report_reads_back(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    lines = rj.run_write_pane_report(spark, root, out_root=str(tmp_path)).toPandas()
    report = pj.run_pane_csv_line(spark, root).toPandas()
    assert sorted(lines.line) == sorted(report.line)
    per_file = lines.groupby("file_name").line_no.max()
    assert (per_file <= rj.BATCH_LINES).all()
    run_dirs = os.listdir(tmp_path)
    assert len(run_dirs) == 1 and run_dirs[0].endswith("Z")
    back = read_report_text(spark, str(tmp_path / run_dirs[0]))
    from panewise.operators.report_runs import classify_lines
    assert classify_lines(back).filter("status != 'valid'").count() == 0


def test_report_run_audit_balances(spark, data_dir, tmp_path):
    audit = rj.run_windowed_report_run(spark, f"{data_dir}/sf0.001", out_root=str(tmp_path)).first()
    assert audit.n_before == audit.ingested and audit.lost == audit.ingested - audit.n_after
    assert audit.lost >= 0


def test_user_logic_per_pane(spark, data_dir):
    from pyspark.sql import types as T

    from panewise.operators.analytics import aggregate_panes, apply_to_panes, on_time_members
    from panewise.operators.lateness import with_fixed_window
    root = f"{data_dir}/sf0.001"
    members = on_time_members(with_fixed_window(clean_events(spark, root), watermark_index(spark, root),
                                                100_000, 0))
    sums = aggregate_panes(members, F.sum("type").alias("type_sum"), F.count(F.lit(1)).alias("n")).toPandas()
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("window_start_ms", T.LongType()),
                           T.StructField("type_sum", T.LongType()), T.StructField("n", T.LongType())])

    def summarize(pdf):
        return pd.DataFrame({"key": [pdf.key.iloc[0]], "window_start_ms": [pdf.window_start_ms.iloc[0]],
                             "type_sum": [int(pdf.type.sum())], "n": [len(pdf)]})

    by_python = apply_to_panes(members.select("key", "window_start_ms", "type"), summarize, schema).toPandas()
    assert canonical(sums[["key", "window_start_ms", "type_sum", "n"]]) == canonical(by_python)


def test_observed_ingestion(spark, data_dir):
    from panewise.operators.clean import observe_ingested
    from panewise.sources.tables import read_arrivals
    root = f"{data_dir}/odd"
    df, obs = observe_ingested(read_arrivals(spark, root))
    n = df.filter(F.col("event_ms").isNotNull()).count()
    raw = pd.read_parquet(f"{root}/event_arrivals.parquet")
    assert obs.get == {"rows": len(raw), "rows_with_time": int(raw.event_ms.notna().sum())}
    assert n == int(raw.event_ms.notna().sum())

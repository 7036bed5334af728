"""Checks write what they accept and what they set aside, once."""

from panewise.plans import event_jobs as ev
from panewise.plans import lateness_jobs as lj
from panewise.plans import load_jobs as ld
from panewise.plans import report_jobs as rj
from panewise.session import save_table
from tests.helpers import canonical


def test_written_tables_hold_every_row_and_survive_a_rerun(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/odd", str(tmp_path)
    jobs = [ev.run_validate_arrivals, ld.run_dedupe_redeliveries, lj.run_dropped_rows_dead_letter, lj.run_validate_watermarks,
            lj.run_window_loss_report, rj.run_parse_report_lines, rj.run_inspect_latest_report]
    names = ["clean-events", "rejected-rows", "deliveries", "dropped-rows", "effective-watermark", "rows-without-time",
             "window-loss", "malformed-lines", "malformed-latest-lines"]
    seen = []
    for _ in range(2):
        for job in jobs:
            job(spark, root, folder)
        seen.append([canonical(spark.read.parquet(f"{folder}/{n}").toPandas()) for n in names])
    assert seen[0] == seen[1] and all(seen[0][:3])
    assert len(seen[0][0]) == len({row[0] for row in seen[0][2]})


def test_what_an_aborted_write_left_is_no_table(spark, tmp_path):
    (tmp_path / "numbers" / "_temporary").mkdir(parents=True)
    for n in (3, 5):
        assert save_table(spark.range(n), str(tmp_path), "numbers").count() == 3
    assert (tmp_path / "numbers" / "_temporary").exists()

"""DuckDB statements stating what queries return, over the input tables
registered as views under their names.  Each statement lives in its own
``.sql`` file beside this module, named for what it computes."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"

# Query name -> statement file.
STATEMENT_FILES: dict[str, str] = {
    "accumulating_panes": "accumulated_sizes_by_arrival.sql",
    "aggregate_panes": "on_time_pane_summaries.sql",
    "backlog_watermark": "backlog_watermark_estimates.sql",
    "clean_table_loads": "clean_events_by_load.sql",
    "clock_skew_rows": "events_ahead_of_arrival.sql",
    "closing_panes": "staged_count_closing_panes.sql",
    "count_ingested": "ingested_per_key.sql",
    "daily_report_batches": "report_lines_by_day_and_batch.sql",
    "dedupe_redeliveries": "first_deliveries_with_counts.sql",
    "drop_expired": "kept_events_keep_late_policy.sql",
    "dropped_rows_dead_letter": "dead_letter_rows_keep_late.sql",
    "event_local_time": "event_times_utc_wall_clock.sql",
    "final_sessions": "final_five_second_sessions.sql",
    "firing_index": "staged_count_firing_order.sql",
    "first_count_pane": "third_event_panes.sql",
    "first_result_latency": "first_result_per_window.sql",
    "fixed_windows": "event_fixed_windows.sql",
    "flag_late": "late_flags.sql",
    "group_pane_events": "on_time_pane_event_ids.sql",
    "hot_keys": "keys_with_one_percent.sql",
    "inspect_latest_report": "newest_report_valid_rows.sql",
    "key_variants": "key_spelling_variants.sql",
    "keyed_events": "timed_deliveries.sql",
    "late_label_agreement": "late_label_vs_watermark.sql",
    "late_loss_audit": "late_loss_by_key.sql",
    "late_panes": "late_corrections_keep_late.sql",
    "late_rate_by_key_hour": "late_share_by_key_and_hour.sql",
    "lateness_sweep": "loss_by_allowed_lateness.sql",
    "lost_event_list": "lost_events_ten_second_windows.sql",
    "minimal_lateness_search": "least_lateness_for_target_loss.sql",
    "on_time_panes": "on_time_pane_sizes.sql",
    "open_window_state": "open_windows_by_hour.sql",
    "order_events": "events_in_event_time_order.sql",
    "out_of_order_rate": "out_of_order_share_by_key.sql",
    "pane_flags": "staged_count_pane_flags.sql",
    "pane_latency": "window_close_delay.sql",
    "pane_size": "final_pane_sizes_ten_second_windows.sql",
    "pane_timing": "staged_count_pane_timing.sql",
    "parse_report_lines": "report_line_status.sql",
    "policy_comparison": "kept_and_lost_by_policy.sql",
    "read_latest_report": "newest_report_raw_lines.sql",
    "repeated_count_panes": "every_fifteen_events_panes.sql",
    "report_drop_check": "report_runs_with_drops.sql",
    "report_run_summary": "report_run_overview.sql",
    "running_emitted": "staged_count_emitted_so_far.sql",
    "running_ingested": "staged_count_ingested_so_far.sql",
    "session_gap_sweep": "sessions_per_candidate_gap.sql",
    "session_windows": "event_session_bounds.sql",
    "silent_device_alerts": "alerts_of_silent_devices.sql",
    "sorted_pane_times": "on_time_pane_event_times.sql",
    "staged_count_panes": "staged_count_pane_positions.sql",
    "stream_change_files": "changed_totals_by_hour.sql",
    "stream_dedupe_events": "first_deliveries.sql",
    "stream_drop_late_counts": "admitted_window_counts_no_lateness.sql",
    "stream_late_monitor": "late_arrivals_per_minute.sql",
    "stream_restart_window_counts": "admitted_window_counts_ten_days.sql",
    "stream_session_counts": "admitted_session_counts.sql",
    "stream_window_counts": "admitted_window_counts_ten_days.sql",
    "top_late_keys": "keys_with_most_late_events.sql",
    "upsert_window_totals": "window_totals_first_deliveries.sql",
    "validate_arrivals": "rejected_deliveries.sql",
    "validate_watermarks": "watermark_step_checks.sql",
    "watermark_delay_choice": "losses_and_waits_by_watermark_delay.sql",
    "watermark_lag_series": "watermark_lag_by_hour.sql",
    "watermark_stalls": "watermark_stall_periods.sql",
    "window_corrections": "late_corrections_per_window.sql",
    "window_label": "window_labels_iso.sql",
    "window_loss_report": "window_loss_by_key_and_window.sql",
    "window_temperature_sums": "temperatures_by_window.sql",
}


def reference_statements() -> dict[str, str]:
    return {name: (HERE / f).read_text() for name, f in STATEMENT_FILES.items()}

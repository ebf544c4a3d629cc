"""Every query that has reference SQL gives the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from pemonth.operators import analytics, bars, long_run, ratios, snapshots, valuation
from pemonth.plans import jobs
from tests.frames import assert_same_rows, data_dir, duck, rows_of_duck

CASES = {
    "yoy_change": (jobs.yoy_change, analytics.YOY_CHANGE_SQL),
    "recent_yoy": (jobs.recent_yoy, analytics.RECENT_YOY_SQL),
    "yearly_ratio_stats": (jobs.yearly_ratio_stats, analytics.YEARLY_RATIO_STATS_SQL),
    "ratio_percentile": (jobs.ratio_percentile, analytics.RATIO_PERCENTILE_SQL),
    "latest_snapshot": (jobs.latest_snapshot, analytics.LATEST_SNAPSHOT_SQL),
    "last_n_months": (jobs.last_n_months, analytics.LAST_N_MONTHS_SQL),
    "missing_ratio_months": (jobs.missing_ratio_months, analytics.MISSING_RATIO_MONTHS_SQL),
    "ratio_coverage": (jobs.ratio_coverage, analytics.RATIO_COVERAGE_SQL),
    "source_counts": (jobs.source_counts, analytics.SOURCE_COUNTS_SQL),
    "implied_eps": (jobs.implied_eps, analytics.IMPLIED_EPS_SQL),
    "store_integrity_audit": (jobs.store_integrity_audit, analytics.STORE_INTEGRITY_AUDIT_SQL),
    "calendar_gaps": (jobs.calendar_gaps, analytics.CALENDAR_GAPS_SQL),
    "yearly_coverage": (jobs.yearly_coverage, analytics.YEARLY_COVERAGE_SQL),
    "valuation_dashboard": (jobs.valuation_dashboard, analytics.VALUATION_DASHBOARD_SQL),
    "monthly_bars": (jobs.monthly_bars, bars.MONTHLY_BARS_SQL),
    "price_history_scan": (jobs.price_history_scan, bars.PRICE_HISTORY_SCAN_SQL),
    "tick_quarantine": (jobs.tick_quarantine, bars.TICK_QUARANTINE_SQL),
    "normalize_bars": (jobs.normalize_bars, bars.NORMALIZE_BARS_SQL),
    "vendor_bar_quarantine": (jobs.vendor_bar_quarantine, bars.VENDOR_BAR_QUARANTINE_SQL),
    "clean_ratios": (jobs.clean_ratios, ratios.CLEAN_RATIOS_SQL),
    "ratio_history_load": (jobs.ratio_history_load, ratios.RATIO_HISTORY_LOAD_SQL),
    "ratio_source_verdict": (jobs.ratio_source_verdict, ratios.RATIO_SOURCE_VERDICT_SQL),
    "ratio_quarantine": (jobs.ratio_quarantine, ratios.RATIO_QUARANTINE_SQL),
    "ratio_restatements": (jobs.ratio_restatements, ratios.RATIO_RESTATEMENTS_SQL),
    "usable_responses": (jobs.usable_responses, snapshots.USABLE_RESPONSES_SQL),
    "snapshot_ratio_extract": (jobs.snapshot_ratio_extract, snapshots.SNAPSHOT_RATIO_EXTRACT_SQL),
    "live_ratio_snapshot": (jobs.live_ratio_snapshot, snapshots.LIVE_RATIO_SNAPSHOT_SQL),
    "monthly_live_ratios": (jobs.monthly_live_ratios, snapshots.MONTHLY_LIVE_RATIOS_SQL),
    "response_audit": (jobs.response_audit, snapshots.RESPONSE_AUDIT_SQL),
    "late_print_impact": (jobs.late_print_impact, bars.LATE_PRINT_IMPACT_SQL),
    "returns_after_valuation": (jobs.returns_after_valuation, analytics.RETURNS_AFTER_VALUATION_SQL),
    "touched_months": (jobs.touched_months, jobs.TOUCHED_MONTHS_SQL),
    "overlay_live": (jobs.overlay_live, valuation.OVERLAY_LIVE_SQL),
    "live_overrides": (jobs.live_overrides, valuation.LIVE_OVERRIDES_SQL),
    "valuation_table": (jobs.valuation_table, valuation.VALUATION_TABLE_SQL),
    "run_preview": (jobs.run_preview, valuation.RUN_PREVIEW_SQL),
    "unmatched_ratios": (jobs.unmatched_ratios, valuation.UNMATCHED_RATIOS_SQL),
    "refresh_report": (jobs.refresh_report, valuation.REFRESH_REPORT_SQL),
    "series_extent": (jobs.series_extent, valuation.SERIES_EXTENT_SQL),
    "monthly_valuation_yoy": (jobs.monthly_valuation_yoy, valuation.MONTHLY_VALUATION_YOY_SQL),
    "bar_reconciliation": (jobs.bar_reconciliation, analytics.BAR_RECONCILIATION_SQL),
    "records_export": (jobs.records_export, valuation.RECORDS_EXPORT_SQL),
    "streaming_monthly_bars": (jobs.streaming_monthly_bars, bars.MONTHLY_BARS_SQL),
    "streaming_live_ratio": (jobs.streaming_live_ratio, snapshots.MONTHLY_LIVE_RATIOS_SQL),
    "ratio_source_drift": (jobs.ratio_source_drift, ratios.RATIO_SOURCE_DRIFT_SQL),
    "live_capture_rate": (jobs.live_capture_rate, snapshots.LIVE_CAPTURE_RATE_SQL),
    "unmatched_names": (jobs.unmatched_names, snapshots.UNMATCHED_NAMES_SQL),
    "daily_valuation": (jobs.daily_valuation, long_run.DAILY_VALUATION_SQL),
    "ten_year_ratio": (jobs.ten_year_ratio, long_run.TEN_YEAR_RATIO_SQL),
    "price_change_drivers": (jobs.price_change_drivers, long_run.PRICE_CHANGE_DRIVERS_SQL),
    "price_declines": (jobs.price_declines, long_run.PRICE_DECLINES_SQL),
}

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job, sql = CASES[name]
    cols, want = rows_of_duck(duck(root), sql)
    assert_same_rows(job(spark, root), cols, want)

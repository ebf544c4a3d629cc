"""Physical plans: no Python in the hot path, no single-task exchange, filters
and column pruning reach the scans, the month rollup is a hash aggregate."""

import pytest

from pemonth.operators import analytics, bars, ratios, snapshots, valuation
from pemonth.params import RunParams
from pemonth.plans import refresh
from pemonth.sources.landed import Landed
from tests.frames import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_plans(spark):
    root = data_dir("sf0.001")
    t = Landed(spark, root)
    p = RunParams()
    history = ratios.ratio_history_load(t.ratio_history, t.ratio_fallback)
    live = snapshots.live_ratio_snapshot(t.responses, t.listings, p)
    scan = bars.price_history_scan(t.ticks, t.listings, p)
    return {
        "monthly_bars": bars.monthly_bars(t.ticks),
        "price_history_scan": scan,
        "normalize_bars": bars.normalize_bars(t.vendor_bars, t.listings),
        "tick_quarantine": bars.tick_quarantine(t.ticks, t.listings, p),
        "ratio_history_load": history,
        "snapshot_ratio_extract": snapshots.snapshot_ratio_extract(t.responses, t.listings),
        "response_audit": snapshots.response_audit(t.responses, t.listings),
        "valuation_table": valuation.valuation_table(scan, valuation.overlay_live(history, live), p),
        "yoy_change": analytics.yoy_change(t.valuations),
        "ratio_percentile": analytics.ratio_percentile(t.valuations),
        "approx_ratio_percentile": analytics.approx_ratio_percentile(t.valuations),
        "last_n_months": analytics.last_n_months(t.valuations),
        "valuation_dashboard": analytics.valuation_dashboard(t.valuations),
        "calendar_gaps": analytics.calendar_gaps(t.valuations),
        "store_integrity_audit": analytics.store_integrity_audit(t.valuations),
    }


@pytest.fixture(scope="module")
def plans(spark):
    return {k: plan_text(v) for k, v in lazy_plans(spark).items()}


def test_no_python_and_no_single_task_exchange(plans):
    for name, text in plans.items():
        assert not any(n in text for n in PYTHON_NODES), name
        assert "SinglePartition" not in text, name


def test_print_window_is_pushed_to_the_scan(spark):
    t = Landed(spark, data_dir("sf0.001"))
    df = bars.price_history_scan(t.ticks, t.listings, RunParams())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts,2026-06-21T00:00), GreaterThanOrEqual(ts,2006-06-20T00:00)" in text


def test_month_rollup_is_a_hash_aggregate(spark):
    t = Landed(spark, data_dir("sf0.001"))
    text = plan_text(bars.monthly_bars(t.ticks))
    assert "HashAggregate(keys=[ticker" in text and "partial_min_by" in text


def test_stored_analytics_read_only_needed_columns(spark):
    t = Landed(spark, data_dir("sf0.001"))
    text = plan_text(analytics.last_n_months(t.valuations))
    assert "ReadSchema: struct<date:date,ticker:string,close:decimal(12,2),pe_ratio:decimal(8,2)>" in text


def test_reply_reduction_is_a_hash_aggregate(spark):
    t = Landed(spark, data_dir("sf0.001"))
    text = plan_text(snapshots.snapshot_ratio_extract(t.responses, t.listings))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_windows_are_partitioned_by_ticker(plans):
    for name in ("ratio_percentile", "last_n_months", "valuation_dashboard"):
        assert "Window [" in plans[name] and "hashpartitioning(ticker" in plans[name], name


def test_refresh_inputs_cut_lineage(spark):
    inputs = refresh.RunInputs.landed(spark, data_dir("sf0.001"))
    b = refresh.bars_for_run(inputs, RunParams())
    text = plan_text(b)
    # The prints are gone from the plan: it starts from the written rollup.
    assert "ticks.parquet" not in text and "SortAggregate" not in text


def test_a_run_for_a_few_tickers_reads_only_theirs(spark):
    root = data_dir("sf0.001")
    t = Landed(spark, root)
    few = [r.ticker for r in t.listings.orderBy("ticker").limit(2).collect()]
    inputs = refresh.RunInputs.landed(spark, root, few)
    assert f"In(ticker, [{','.join(few)}])" in plan_text(bars.monthly_bars(inputs.ticks))
    sort = lambda df: sorted(map(str, df.drop("updated_at").collect()))
    whole = refresh.build_rows(refresh.RunInputs.landed(spark, root), RunParams())
    part = refresh.build_rows(inputs, RunParams())
    assert sort(part) == sort(whole.where(whole.ticker.isin(few))) and part.count() > 0
    spark.conf.set("pemonth.tickers", few[0])
    try:
        assert {r.ticker for r in refresh.RunInputs.landed(spark, root).listings.collect()} == {few[0]}
    finally:
        spark.conf.unset("pemonth.tickers")

"""Whole jobs: streams equal their batch counterparts whatever the batch sizes
and restarts, refreshes repeat cleanly, exports respect the file limit."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pemonth.operators import bars as bar_ops, snapshots
from pemonth.params import RunParams
from pemonth.plans import jobs, refresh
from pemonth.schemas import BARS, VALUATIONS
from pemonth.sources.landed import Landed
from pemonth.sources.store import CatalogTable, table_name
from pemonth.streaming import replies as reply_stream, ticks as tick_stream
from tests.frames import data_dir, rows_of_spark, sort_key

COLS = [c for c in VALUATIONS.fieldNames() if c != "id"]


def split_into_files(table_path: str, order: str, parts: int, folder: str) -> list[str]:
    """Write a table as ``parts`` files in ``order``, oldest modification first."""
    t = pq.read_table(table_path).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        os.utime(p, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(p)
    return paths


def same_rows(a, b, cols):
    assert sorted(rows_of_spark(a.select(*cols)), key=sort_key) == sorted(rows_of_spark(b.select(*cols)), key=sort_key)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_streamed_bars_equal_batch_bars_across_batches_and_restart(spark, root):
    staging, landing, work = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    files = split_into_files(f"{root}/ticks.parquet", "landed_at", 5, staging)
    table = tick_stream.bars_table(spark, f"{work}/bars")
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    tick_stream.maintain_monthly_bars(spark, landing, work, table, files_per_batch=1)
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    out = tick_stream.maintain_monthly_bars(spark, landing, work, table, files_per_batch=2)
    same_rows(out, bar_ops.monthly_bars(Landed(spark, root).ticks), BARS.fieldNames())


def test_incremental_refresh_equals_one_monthly_refresh(spark, root):
    staging, landing, work = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    files = split_into_files(f"{root}/ticks.parquet", "landed_at", 4, staging)
    inputs = refresh.RunInputs.landed(spark, root)
    params = RunParams()
    initial = Landed(spark, root).valuations
    table = refresh.stored_table(spark, table_name(f"{work}/valuations"))
    for f in files[:1]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    tick_stream.incremental_refresh(spark, landing, work, table, inputs, params, initial, files_per_batch=1)
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    streamed = tick_stream.incremental_refresh(spark, landing, work, table, inputs, params, initial, files_per_batch=1)
    batch = refresh.monthly_refresh(spark, inputs, refresh.store_for(spark, "valuations"), params,
                                    initial=initial, export=False).table
    same_rows(streamed, batch, COLS)
    assert streamed.select("id").distinct().count() == streamed.count()
    kept = streamed.join(initial.select("ticker", "date", F.col("id").alias("old")), ["ticker", "date"])
    assert kept.where(F.col("id") != F.col("old")).count() == 0


def test_streamed_live_ratios_equal_batch(spark, root):
    staging, landing, work = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    files = split_into_files(f"{root}/responses.parquet", "resp_id", 3, staging)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    t = Landed(spark, root)
    table = CatalogTable(spark, table_name(f"{work}/live"), reply_stream.HELD)
    out = reply_stream.maintain_live_ratios(spark, landing, work, table, t.listings, files_per_batch=1)
    cols = ["ticker", "date", "pe_ratio", "pe_source", "resp_id"]
    same_rows(out, snapshots.monthly_live_ratios(t.responses, t.listings), cols)
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.where("reason = 'ok'").count() == 0
    assert quarantined.count() == snapshots.classified(t.responses).where("reason != 'ok'").count()


def test_monthly_refresh_is_idempotent(spark, root):
    inputs = refresh.RunInputs.landed(spark, root)
    params = RunParams()
    initial = Landed(spark, root).valuations
    target = refresh.store_for(spark, "valuations")
    first = refresh.monthly_refresh(spark, inputs, target, params, initial=initial)
    once = rows_of_spark(first.table)
    second = refresh.monthly_refresh(spark, inputs, target, params, initial=initial).table
    assert sorted(once, key=sort_key) == sorted(rows_of_spark(second), key=sort_key)
    assert first.table.groupBy("ticker", "date").count().where("count > 1").count() == 0
    built = refresh.build_rows(inputs, params)
    from pemonth.operators import store

    written = store.passing_rows(built, store.constraint_violations(built)).count()
    assert first.records.count() == written == built.count() - first.quarantine.count()


def test_export_files_hold_at_most_500_records_with_explicit_nulls(spark, root):
    out = tempfile.mkdtemp()
    built = refresh.build_rows(refresh.RunInputs.landed(spark, root), RunParams())
    back = refresh.records_export(built, f"{out}/records")
    assert back.count() == built.count()
    names = [n for n in os.listdir(f"{out}/records") if n.endswith(".json")]
    assert len(names) >= built.count() // 500
    for n in names:
        with open(f"{out}/records/{n}") as fh:
            lines = fh.read().splitlines()
        assert len(lines) <= 500
        assert all('"pe_ratio":' in ln and '"eps_ttm":' in ln for ln in lines)


def test_full_rebuild_replaces_the_table(spark, root):
    out = jobs.full_history_rebuild(spark, root)
    assert out.select("id").distinct().count() == out.count()
    with_prints = Landed(spark, root).ticks.select("ticker").distinct()
    assert out.join(with_prints, "ticker", "left_anti").isEmpty()
    assert out.where(F.col("updated_at") != F.lit("2026-06-20T06:00:00Z").cast("timestamp")).count() == 0


def test_sketched_percentile_stays_within_one_point(spark):
    table = Landed(spark, data_dir("sf0.01")).valuations
    from pemonth.operators import analytics

    exact = analytics.ratio_percentile(table).select("ticker", "date", F.col("pe_percentile").alias("e"))
    approx = analytics.approx_ratio_percentile(table).select("ticker", "date", F.col("pe_percentile").alias("a"))
    worst = exact.join(approx, ["ticker", "date"]).agg(F.max(F.abs(F.col("e") - F.col("a")))).first()[0]
    assert worst <= 1.0


def test_empty_price_window_fails_and_leaves_the_table(spark, root):
    import datetime as dt

    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    initial = Landed(spark, root).valuations
    refresh.monthly_refresh(spark, inputs, target, RunParams(), initial=initial, export=False)
    before = target.read().inputFiles()
    early = RunParams(dt.date(1900, 1, 31), dt.datetime(1900, 1, 31, 6, tzinfo=dt.timezone.utc), 20)
    with pytest.raises(bar_ops.EmptyPriceWindow):
        refresh.monthly_refresh(spark, inputs, target, early, initial=initial, export=False)
    assert target.read().inputFiles() == before


def test_quarantine_and_change_set_agree_with_the_upsert(spark, root):
    from pemonth.operators import store

    inputs = refresh.RunInputs.landed(spark, data_dir("odd"))
    built = refresh.build_rows(inputs, RunParams())
    violations = store.constraint_violations(built)
    passing = store.passing_rows(built, violations)
    bad = store.quarantined_rows(built, violations)
    assert passing.count() + bad.count() == built.count()
    updates = store.conform_to_table(passing)
    stored = Landed(spark, data_dir("odd")).valuations
    changes = {r.action: r.n for r in store.change_set(stored, updates).groupBy("action")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    merged = store.keyed_upsert(stored, updates)
    assert changes.get("insert", 0) + changes.get("keep", 0) + changes.get("update", 0) \
        + changes.get("unchanged", 0) == merged.select("ticker", "date").distinct().count()


def test_live_ratio_stream_resumes_after_a_restart(spark, root):
    staging, landing, work = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    files = split_into_files(f"{root}/responses.parquet", "resp_id", 3, staging)
    t = Landed(spark, root)
    table = CatalogTable(spark, table_name(f"{work}/live"), reply_stream.HELD)
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    reply_stream.maintain_live_ratios(spark, landing, work, table, t.listings, files_per_batch=1)
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    restarted = CatalogTable(spark, table_name(f"{work}/live"), reply_stream.HELD)
    out = reply_stream.maintain_live_ratios(spark, landing, work, restarted, t.listings, files_per_batch=1)
    cols = ["ticker", "date", "pe_ratio", "pe_source", "resp_id"]
    same_rows(out, snapshots.monthly_live_ratios(t.responses, t.listings), cols)

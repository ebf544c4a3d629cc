"""Live ratios kept in the history files, and alerts when one breaks a record. The replies
and ratios are made up for the tests."""

import datetime as dt
import json
import os

from pemonth.operators import ratios
from pemonth.schemas import RATIO_FALLBACK, RATIO_HISTORY, RESPONSES
from pemonth.sources.ratio_files import read_ratio_files, write_ratio_files
from pemonth.sources.store import CatalogTable, table_name
from pemonth.streaming.replies import ALERTS, maintain_record_alerts

UTC = dt.timezone.utc
MONTH = dt.date(2026, 6, 1)


def test_extended_history_loads_again_unchanged(spark, tmp_path):
    history = spark.createDataFrame([("^A", 2, "2026-03-01", "10.5", 'a, "b"\nc '), ("^A", 3, "2026-04-14", "0.00", None)], RATIO_HISTORY)
    fallback = spark.createDataFrame([("^A", "2020-01-01", 1.0), ("B+ C", "2026-04-01", 0.00012345)], RATIO_FALLBACK)
    live = spark.createDataFrame([
        ("^A", dt.date(2026, 3, 1), 99.0, "nse_live"), ("^A", dt.date(2026, 4, 1), -12345678.25, "nse_live"),
        ("^A", dt.date(2026, 5, 1), 0.0, "nse_live"), ("^A", MONTH, 7.0, "nse_live"),
        ("B+ C", dt.date(2026, 5, 1), None, "unavailable"), ("N", dt.date(2026, 5, 1), 0.1 + 0.2, "nse_live"),
    ], "ticker string, date date, pe_ratio double, pe_source string")
    extended = ratios.ratio_history_extend(ratios.ratio_history_load(history, fallback), live, MONTH)
    want = {
        ("^A", dt.date(2026, 3, 1), 10.5, 'a, "b"\nc '), ("^A", dt.date(2026, 4, 14), 0.0, None),
        ("^A", dt.date(2026, 4, 1), -12345678.25, "nse_live"), ("N", dt.date(2026, 5, 1), 0.1 + 0.2, "nse_live"),
        ("B+ C", dt.date(2026, 4, 1), 0.00012345, ratios.FALLBACK_SOURCE),
    }
    assert {tuple(r) for r in extended.collect()} == want
    path = str(tmp_path / "files")
    write_ratio_files(extended, path)
    assert sorted(len([f for f in files if f.endswith(".csv")]) for _, _, files in os.walk(path)) == [0, 1, 1, 1]
    again = ratios.ratio_history_load(read_ratio_files(spark, path, in_folders=True), fallback)
    assert {tuple(r) for r in again.collect()} == want
    assert {tuple(r) for r in ratios.ratio_history_extend(again, live, MONTH).collect()} == want


def test_alerts_name_the_earliest_break_whatever_the_batches(spark, tmp_path):
    def reply(resp_id, day, **named):
        data = [{"indexSymbol": k, "pe": v} for k, v in named.items()]
        return resp_id, dt.datetime(2026, 5, day, tzinfo=UTC), 200, "application/json", json.dumps({"data": data})

    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    listings = spark.createDataFrame([(c, c) for c in "ABN"], "ticker string, symbol string")
    stored = spark.createDataFrame([
        ("A", dt.date(2026, 1, 1), "10.00"), ("A", dt.date(2026, 4, 1), "20.00"), ("A", dt.date(2026, 5, 1), "90.00"),
        ("A", dt.date(2025, 5, 1), "-5.00"), ("B", dt.date(2026, 4, 1), "7.10"),
    ], "ticker string, date date, pe_ratio string").selectExpr("ticker", "date", "cast(pe_ratio as decimal(8,2)) pe_ratio")
    table = CatalogTable(spark, table_name(f"{work}/alerts"), ALERTS)

    def run(*replies):
        spark.createDataFrame(replies, RESPONSES).coalesce(1).write.mode("append").parquet(source)
        out = maintain_record_alerts(spark, source, work, table, listings, stored, files_per_batch=1)
        return {(r.ticker, r.record, r.resp_id, r.pe_ratio, float(r.previous)) for r in out.collect()}

    first = run(reply(1, 9, A=25, B=7.1, N=3), reply(2, 9, A=30, B=-1), reply(3, 10, A=9.5))
    assert first == {("A", "high", 1, 25.0, 20.0), ("A", "low", 3, 9.5, 10.0)}
    # A reply that was fetched earlier lands later and takes the high over.
    assert run(reply(4, 2, A=21)) == {("A", "high", 4, 21.0, 20.0), ("A", "low", 3, 9.5, 10.0)}

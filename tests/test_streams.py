"""Streams end where one batch run over the same rows ends, also when later prints take
earlier ones back. All rows are made up for the tests."""

import datetime as dt
import json
import os
import random
import time

import pytest

from pemonth.operators import bars
from pemonth.params import RunParams
from pemonth.plans import refresh
from pemonth.schemas import BARS, RATIO_FALLBACK, RATIO_HISTORY, RESPONSES, TICKS, VALUATIONS, VENDOR_BARS
from pemonth.sources.landed import Landed
from pemonth.sources.store import table_name
from pemonth.streaming import ticks as stream
from tests.frames import data_dir, rows_of_spark, sort_key
from tests.test_properties import brute_force

UTC = dt.timezone.utc
COLS = [c for c in VALUATIONS.names if c != "id"]


def land(spark, folder, rows, at):
    """One more file of prints, dated ``at`` seconds after the first."""
    known = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - known:
        os.utime(os.path.join(folder, name), (time.time() - 1000 + at,) * 2)


def printed(ticker, month, seq, price, landed_day, volume=1):
    return ticker, dt.datetime(2026, month, 5), seq, price, volume, dt.datetime(2026, 6, landed_day, tzinfo=UTC)


def sorted_rows(df, cols):
    return sorted(rows_of_spark(df.select(*cols)), key=sort_key)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_copies_in_other_months_and_batches_count_once(spark, tmp_path, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(60):
        seq = draw.randint(1, 15)
        when = draw.choice([dt.datetime(1970, 1, 1), dt.datetime(2024, 1 + seq % 3, 9), dt.datetime(2024, 5, 1)])
        landed = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(seconds=len(rows))
        rows.append((draw.choice("AB"), when, seq, draw.choice([None, 1.0, 2.5, 7.0]), draw.choice([None, 3, 4]), landed))
    draw.shuffle(rows)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for k in range(4):
        land(spark, source, rows[k * 15:(k + 1) * 15], k)
    table = stream.bars_table(spark, f"{work}/bars")
    out = stream.maintain_monthly_bars(spark, source, work, table, files_per_batch=1)
    assert {tuple(r) for r in out.select(*BARS.names).collect()} == brute_force(rows)


def test_refresh_follows_withdrawn_months_and_replies_between_runs(spark, tmp_path):
    def empty(schema):
        return spark.createDataFrame([], schema)

    def inputs(replies):
        listings = spark.createDataFrame([("A", "A"), ("B", "B")], "ticker string, symbol string")
        return refresh.RunInputs(listings, spark.read.schema(TICKS).parquet(source), empty(VENDOR_BARS), empty(RATIO_HISTORY),
                                 empty(RATIO_FALLBACK), spark.createDataFrame(replies, RESPONSES))

    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    before = spark.createDataFrame([(7, dt.date(2026, 4, 1), "A", None, None, None, 3, 0, None, None, "old", None)],
                                   "id long, date date, ticker string, open int, high int, low int, close int, volume long, "
                                   "pe_ratio int, eps_ttm int, pe_source string, updated_at timestamp")
    before = before.select(*[before[f.name].cast(f.dataType) for f in VALUATIONS.fields])
    table = refresh.stored_table(spark, table_name(f"{work}/valuations"))
    params = RunParams()

    def run(replies):
        return stream.incremental_refresh(spark, source, work, table, inputs(replies), params, before, files_per_batch=1)

    land(spark, source, [printed("A", 3, 1, 10.0, 1), printed("A", 4, 2, 11.0, 1), printed("A", 5, 3, 12.0, 1), printed("A", 6, 4, 20.0, 1)], 0)
    first = {r.date.month: (r.id, float(r.close)) for r in run([]).collect()}
    assert {m: c for m, (_, c) in first.items()} == {3: 10.0, 4: 11.0, 5: 12.0, 6: 20.0}
    assert first[4][0] == 7 and sorted(i for i, _ in first.values()) == [7, 8, 9, 10]

    # March and April lose their only price; May's becomes too large for the table.
    land(spark, source, [printed("A", 3, 1, None, 2), printed("A", 4, 2, None, 2), printed("A", 5, 3, 1e12, 2)], 1)
    second = {r.date.month: (r.id, float(r.close), r.pe_ratio) for r in run([]).collect()}
    assert second == {4: (7, 3.0, None), 6: (first[6][0], 20.0, None)}

    # No print arrives, but a reply does.
    body = json.dumps({"data": [{"indexSymbol": "A", "pe": 5}]})
    reply = [(1, dt.datetime(2026, 6, 19, tzinfo=UTC), 200, "application/json", body)]
    third = run(reply)
    assert {r.date.month: r.pe_ratio and float(r.pe_ratio) for r in third.collect()} == {4: None, 6: 5.0}
    whole = refresh.monthly_refresh(spark, inputs(reply), refresh.store_for(spark, "valuations"), params, initial=before, export=False)
    assert sorted_rows(third, COLS) == sorted_rows(whole.table, COLS)


def test_refresh_of_irregular_tables_in_batches(spark, tmp_path):
    root = data_dir("odd")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    inputs, before = refresh.RunInputs.landed(spark, root), Landed(spark, root).valuations
    inputs.ticks.repartitionByRange(3, "landed_at").write.parquet(source)
    table = refresh.stored_table(spark, table_name(f"{work}/valuations"))
    streamed = stream.incremental_refresh(spark, source, work, table, inputs, RunParams(), before, files_per_batch=1)
    whole = refresh.monthly_refresh(spark, inputs, refresh.store_for(spark, "valuations"), RunParams(), initial=before, export=False)
    assert sorted_rows(streamed, COLS) == sorted_rows(whole.table, COLS)


def test_a_new_price_window_starts_from_the_landed_prints(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(spark, source, [printed("A", 5, 1, 10.0, 1), printed("A", 6, 2, 11.0, 1)], 0)
    for as_of, months in ((dt.date(2026, 5, 20), {5}), (dt.date(2026, 6, 20), {5, 6})):
        table = stream.bars_table(spark, f"{work}/bars-{as_of}")
        window = RunParams(as_of=as_of)
        out = stream.maintain_monthly_bars(spark, source, work, table, window=window)
        assert {r.date.month for r in out.collect()} == months
        want = bars.monthly_bars(bars.window_prints(spark.read.schema(TICKS).parquet(source), window))
        assert sorted_rows(out, BARS.names) == sorted_rows(want, BARS.names)


def test_batches_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for k in range(3):
        land(spark, source, [printed("A", 4, k, 1.0 + k, 1)], k)
    monkeypatch.setattr(stream, "BATCH_BYTES", 1)
    batches = []
    table = stream.bars_table(spark, f"{work}/bars")
    out = stream.maintain_monthly_bars(spark, source, work, table, after_batch=lambda: batches.append(1))
    assert len(batches) == 3 and out.first().volume == 3


def test_a_batch_writes_only_the_prints_it_changes(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(spark, source, [printed("A", 4, k, 1.0 + k, 1) for k in range(50)], 0)
    land(spark, source, [printed("A", 5, 7, 3.0, 2)], 1)
    table = stream.bars_table(spark, f"{work}/bars")
    out = stream.maintain_monthly_bars(spark, source, work, table, files_per_batch=1)
    assert {r.date.month: r.volume for r in out.collect()} == {4: 49, 5: 1}
    # The moved print is written for the month that lost it and for the one that got it.
    written = stream.CountedPrints(spark, work).all().where("batch_id = 1")
    assert sorted((r.month.month, r.seq, r.ts.month) for r in written.collect()) == [(4, 7, 5), (5, 7, 5)]


def test_the_first_batch_is_neither_copied_nor_reduced_again(spark, tmp_path, monkeypatch):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    # The first print has copies in three months, of which the last one landed counts.
    land(spark, source, [printed("A", m, 1, 1.0 * m, m, volume=m) for m in (3, 4, 5)] + [printed("A", 5, 2, 9.0, 1)], 0)

    def unexpected(*_):
        raise AssertionError("the state has reduced the prints, and they are written once")

    monkeypatch.setattr(stream, "rewrite", unexpected)
    monkeypatch.setattr(bars, "counted_prints", unexpected)
    out = stream.maintain_monthly_bars(spark, source, work, stream.bars_table(spark, f"{work}/bars"))
    assert [(r.date.month, r.high, r.volume) for r in out.collect()] == [(5, 9.0, 6)]

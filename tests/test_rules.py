"""Rule-level cases on small hand-built frames."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pemonth.operators import analytics, bars, ratios, snapshots, store, valuation
from pemonth.params import RunParams
from pemonth.schemas import RATIO_FALLBACK, RATIO_HISTORY, RESPONSES, TICKS, VALUATIONS, VENDOR_BARS

UTC = dt.timezone.utc
PARAMS = RunParams(dt.date(2024, 3, 20), dt.datetime(2024, 3, 20, 6, 0, tzinfo=UTC), 20)


def listings(spark, rows=(("^AX50", "ALPHA 50", "Asia/Kolkata"), ("BETA.OX", "BETA", "Etc/UTC"))):
    return spark.createDataFrame(
        [(t, s, z, "index", dt.date(2000, 1, 1)) for t, s, z in rows],
        "ticker string, symbol string, tz string, kind string, listed_from date")


def replies(spark, bodies, status=200, ctype="application/json"):
    rows = [(i, dt.datetime(2024, 3, 5, 10, i, tzinfo=UTC), status, ctype, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def extract(spark, body, **kw):
    out = snapshots.snapshot_ratio_extract(replies(spark, [body], **kw), listings(spark))
    return {r.ticker: (r.pe_ratio, r.pe_source) for r in out.collect()}


# Snapshot bodies below are made up for the test.

def test_alias_fallthrough_and_name_fallback(spark):
    body = json.dumps({"data": [
        {"indexSymbol": "ALPHA 500", "pe": "31.0"},
        {"indexSymbol": "", "index": "alpha 50", "pe": 0, "trailingPE": "18.5"},
        {"indexSymbol": "ALPHA 50", "PE": 99},
    ]})
    assert extract(spark, body) == {"^AX50": (18.5, "nse_live")}


def test_text_zero_ends_the_scan_with_zero(spark):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": "0", "trailingPE": 18.5}]})
    assert extract(spark, body) == {"^AX50": (0.0, "nse_live")}


def test_unreadable_text_ends_the_scan_unavailable(spark):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": "-"},
                                {"indexSymbol": "ALPHA 50", "pe": 20.5}]})
    assert extract(spark, body) == {"^AX50": (None, "unavailable")}


def test_all_aliases_empty_moves_to_next_entry(spark):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": None, "trailingPE": "", "PE": False},
                                {"indexSymbol": "ALPHA 50", "trailingPE": "-12.25"},
                                {"indexSymbol": "BETA", "pe": ""}]})
    assert extract(spark, body) == {"^AX50": (-12.25, "nse_live"), "BETA.OX": (None, "unavailable")}


def test_empty_arrays_and_objects_are_skipped(spark):
    for empty in ([], {}):
        body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": empty, "trailingPE": 12.5}]})
        assert extract(spark, body) == {"^AX50": (12.5, "nse_live")}
    for filled in ([None], {"a": 1}):
        body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": filled, "trailingPE": 12.5}]})
        assert extract(spark, body) == {"^AX50": (None, "unavailable")}


def test_text_behind_the_reply_makes_it_unparseable(spark):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": 10}]})
    bodies = [body, f" {body}\n", f"{body} oops", f"{body}] oops", f"{body}, 1", f"{body}{body}"]
    audit = snapshots.response_audit(replies(spark, bodies), listings(spark)).orderBy("resp_id").collect()
    assert [(r.reason, r.valued) for r in audit] == [("ok", 1)] * 2 + [("unparseable", 0)] * 4


def test_a_repeated_key_does_not_make_a_reply_unusable(spark):
    body = '{"data": [{"index": "BETA", "pe": 3, "pe": 4}], "data": [{"index": "BETA", "pe": 5, "pe": 6}]}'
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert [tuple(r) for r in snapshots.classified(replies(spark, [body])).select("reason", "entries").collect()] == [("ok", 1)]
    assert extract(spark, body) == {"BETA.OX": (6.0, "nse_live")}


def test_names_match_exactly_after_upper_casing(spark):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50 ", "pe": 10}, {"index": "beta", "pe": 7}]})
    assert extract(spark, body) == {"BETA.OX": (7.0, "nse_live")}


@pytest.mark.parametrize("kw", [{"status": 403}, {"ctype": "text/html"}, {"ctype": "Application/JSON"}])
def test_unusable_replies_give_nothing(spark, kw):
    body = json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": 10}]})
    assert extract(spark, body, **kw) == {}


def test_broken_bodies_are_classified(spark):
    bodies = ['{"data": [', '{"other": 1}', None, json.dumps({"data": [{"indexSymbol": "ALPHA 50", "pe": 1}]})]
    audit = snapshots.response_audit(replies(spark, bodies), listings(spark)).orderBy("resp_id").collect()
    assert [(r.reason, r.entries, r.matched, r.valued) for r in audit] == [
        ("unparseable", None, 0, 0), ("no_data", None, 0, 0), ("unparseable", None, 0, 0), ("ok", 1, 1, 1)]


# ---------------------------------------------------------------- bars

def ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS)


def test_repeats_count_once_and_latest_copy_wins(spark):
    t0, t1 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 30, 15)
    early, late = dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [
        ("X", t0, 1, 10.0, 5, early), ("X", t0, 1, 10.0, 5, early),       # exact repeat
        ("X", t1, 2, 12.0, 7, early), ("X", t1, 2, 11.0, None, late),     # re-delivery wins
        ("X", t1, 3, float("nan"), 9, late),                                # unusable price
        ("X", dt.datetime(1970, 1, 1), 4, 3.0, 1, late),                    # clock reset: own month
    ]
    got = {(r.date, r.open, r.high, r.low, r.close, r.volume) for r in bars.monthly_bars(ticks(spark, rows)).collect()}
    assert got == {(dt.date(2024, 1, 1), 10.0, 11.0, 10.0, 11.0, 5), (dt.date(1970, 1, 1), 3.0, 3.0, 3.0, 3.0, 1)}


def test_open_close_break_ts_ties_by_seq(spark):
    ts = dt.datetime(2024, 5, 5, 9, 15, 0, 123456)
    landed = dt.datetime(2024, 5, 6, tzinfo=UTC)
    rows = [("X", ts, 9, 2.0, 1, landed), ("X", ts, 8, 1.0, 1, landed), ("X", ts, 10, 3.0, 1, landed)]
    r = bars.monthly_bars(ticks(spark, rows)).first()
    assert (r.open, r.close) == (1.0, 3.0)


def test_empty_window_fails(spark):
    rows = [("^AX50", dt.datetime(1990, 1, 1), 1, 1.0, 1, dt.datetime(1990, 1, 2, tzinfo=UTC))]
    with pytest.raises(bars.EmptyPriceWindow):
        bars.require_rows(bars.price_history_scan(ticks(spark, rows), listings(spark), PARAMS), "print")


def test_vendor_month_is_local_and_volume_cleaned(spark):
    f = dt.datetime(2024, 4, 2, tzinfo=UTC)
    rows = [
        ("^AX50", dt.datetime(2024, 2, 29, 18, 30, tzinfo=UTC), 1.0, 2.0, 0.5, 1.5, float("nan"), 0.0, 0.0, f),
        ("BETA.OX", dt.datetime(2024, 3, 1, tzinfo=UTC), float("nan"), 2.0, 1.0, 1.5, 12.9, 0.0, 0.0, f),
        ("BETA.OX", dt.datetime(2024, 4, 1, tzinfo=UTC), 1.0, 2.0, 1.0, 1.7, None, 0.0, 0.0, f),
        ("BETA.OX", dt.datetime(2024, 4, 1, tzinfo=UTC), 1.0, 2.0, 1.0, float("nan"), 5.0, 0.0, 0.0, f),
        ("GONE.OX", dt.datetime(2024, 4, 1, tzinfo=UTC), 1.0, 2.0, 1.0, 1.7, 5.0, 0.0, 0.0, f),
    ]
    vb = spark.createDataFrame(rows, VENDOR_BARS)
    got = {(r.ticker, r.date, r.open, r.close, r.volume) for r in bars.normalize_bars(vb, listings(spark)).collect()}
    assert got == {("^AX50", dt.date(2024, 3, 1), 1.0, 1.5, 0), ("BETA.OX", dt.date(2024, 3, 1), None, 1.5, 12),
                   ("BETA.OX", dt.date(2024, 4, 1), 1.0, 1.7, 0)}
    q = {(r.ticker, r.reason) for r in bars.vendor_bar_quarantine(vb, listings(spark)).collect()}
    assert q == {("BETA.OX", "superseded"), ("GONE.OX", "unlisted")}


# ---------------------------------------------------------------- ratios

def history(spark, rows):
    return spark.createDataFrame(rows, RATIO_HISTORY)


def test_ratio_rows_and_file_choice(spark):
    h = history(spark, [
        ("A", 2, "2024-01-01", "20.5", "exchange_official"), ("A", 3, "2024-02-01", "abc", "x"),
        ("A", 4, " ", "21", ""), ("A", 5, "2024-01-01", " 22 ", ""), ("A", 6, "2024-03-15", "23", "y"),
        ("B", 2, "2024-01-01", "20", "z"), ("B", 3, "2019-02-30", "21", "z"),
        ("C", 2, "2024-01-01", "n/a", "z"),
    ])
    fb = spark.createDataFrame([("B", "2024-01-01", 30.0), ("B", "2024-01-01", 31.0), ("C", "2024-01-01", float("nan")),
                                ("A", "2023-12-01", 9.0)], RATIO_FALLBACK)
    got = {(r.ticker, r.date, r.pe_ratio, r.pe_source) for r in ratios.ratio_history_load(h, fb).collect()}
    assert got == {("A", dt.date(2024, 1, 1), 22.0, None), ("A", dt.date(2024, 3, 15), 23.0, "y"),
                   ("B", dt.date(2024, 1, 1), 31.0, "nse_official_seed")}
    q = {(r.ticker, r.line_no, r.reason) for r in ratios.ratio_quarantine(h).collect()}
    assert q == {("A", 2, "superseded"), ("A", 3, "bad_ratio"), ("A", 4, "blank_date"),
                 ("B", 2, "file_unused"), ("B", 3, "file_unused"), ("C", 2, "file_unused")}
    v = {r.ticker: (r.choice, r.reason) for r in ratios.ratio_source_verdict(h, fb, listings(spark)).collect()}
    assert v["A"] == ("primary", "used") and v["B"] == ("fallback", "malformed_date")
    assert v["C"] == ("fallback", "no_valid_rows") and v["BETA.OX"] == ("none", "no_file")


def test_live_ratio_replaces_history_only_when_non_zero(spark):
    hist = spark.createDataFrame([("A", dt.date(2024, 3, 1), 20.0, "h"), ("B", dt.date(2024, 3, 1), 20.0, "h"),
                                  ("C", dt.date(2024, 2, 1), 19.0, "h")],
                                 "ticker string, date date, pe_ratio double, pe_source string")
    live = spark.createDataFrame([("A", dt.date(2024, 3, 1), 21.5, "nse_live", 1), ("B", dt.date(2024, 3, 1), 0.0, "nse_live", 2),
                                  ("C", dt.date(2024, 3, 1), -4.0, "nse_live", 3)],
                                 "ticker string, date date, pe_ratio double, pe_source string, resp_id long")
    got = {(r.ticker, r.date, r.pe_ratio, r.pe_source) for r in valuation.overlay_live(hist, live).collect()}
    assert got == {("A", dt.date(2024, 3, 1), 21.5, "nse_live"), ("B", dt.date(2024, 3, 1), 20.0, "h"),
                   ("C", dt.date(2024, 2, 1), 19.0, "h"), ("C", dt.date(2024, 3, 1), -4.0, "nse_live")}


# ---------------------------------------------------------------- build and store

def test_implied_eps_half_even_and_positive_only(spark):
    b = spark.createDataFrame([("X", dt.date(2024, m, 1), 1.0, 1.0, 1.0, c, 1) for m, c in
                               [(1, 1000.0), (2, 1000.0), (3, 1000.0), (4, 1000.0), (5, 1.0)]],
                              "ticker string, date date, open double, high double, low double, close double, volume long")
    r = spark.createDataFrame([("X", dt.date(2024, m, 1), p, "s") for m, p in [(1, 30.0), (2, 0.0), (3, -5.0), (5, 32.0)]],
                              "ticker string, date date, pe_ratio double, pe_source string")
    got = {x.date.month: (x.eps_ttm, x.pe_source) for x in valuation.valuation_table(b, r, PARAMS).collect()}
    assert got == {1: (33.3333, "s"), 2: (None, "s"), 3: (None, "s"), 4: (None, "unavailable"), 5: (0.0312, "s")}


def stored(spark, rows):
    return spark.createDataFrame(rows, VALUATIONS)


def vrow(i, month, pe, eps=None, year=2024, close="100.00"):
    return (i, dt.date(year, month, 1), "X", None, None, None, Decimal(close), 0,
            None if pe is None else Decimal(pe), None if eps is None else Decimal(eps), "s",
            dt.datetime(2024, 1, 1, tzinfo=UTC))


def test_year_over_year_is_a_calendar_match(spark):
    t = stored(spark, [vrow(1, 1, "22.00", year=2024), vrow(2, 1, "20.00", year=2023),
                       vrow(3, 2, "22.00", year=2024), vrow(4, 2, "0.00", year=2023),
                       vrow(5, 3, "22.00", year=2024), vrow(6, 3, None, year=2023),
                       vrow(7, 4, "22.00", year=2024), vrow(8, 5, "20.00", year=2023)])
    got = {(r.date, r.pe_change_pct) for r in analytics.yoy_change(t).where(F.year("date") == 2024).collect()}
    assert got == {(dt.date(2024, 1, 1), Decimal("10.00")), (dt.date(2024, 2, 1), None),
                   (dt.date(2024, 3, 1), None), (dt.date(2024, 4, 1), None)}


def test_percentile_ties_and_nulls(spark):
    t = stored(spark, [vrow(i, i, pe) for i, pe in enumerate(["10.00", "20.00", "20.00", "30.00", None], start=1)])
    exact = {r.date.month: r.pe_percentile for r in analytics.ratio_percentile(t).collect()}
    assert exact == {1: 0.0, 2: 25.0, 3: 25.0, 4: 75.0, 5: 100.0}
    approx = {r.date.month: r.pe_percentile for r in analytics.approx_ratio_percentile(t).collect()}
    assert all(abs(approx[m] - exact[m]) <= 1.0 for m in exact)


def test_approx_percentile_within_one_point_on_a_long_series(spark):
    import random

    rnd = random.Random(7)
    rows = [vrow(i, 1 + i % 12, None if i % 17 == 0 else f"{rnd.randint(500, 4000) / 100:.2f}", year=1900 + i // 12)
            for i in range(3000)]
    t = stored(spark, rows)
    exact = {r.date: r.pe_percentile for r in analytics.ratio_percentile(t).collect()}
    approx = {r.date: r.pe_percentile for r in analytics.approx_ratio_percentile(t).collect()}
    assert max(abs(approx[d] - exact[d]) for d in exact) <= 1.0


def test_yearly_average_rounds_half_up(spark):
    t = stored(spark, [vrow(1, 1, "20.11"), vrow(2, 2, "20.90"), vrow(3, 3, None), vrow(4, 1, None, year=2020)])
    got = {(r.year, r.avg_pe, r.min_pe, r.max_pe) for r in analytics.yearly_ratio_stats(t).collect()}
    assert got == {(2024, Decimal("20.51"), Decimal("20.11"), Decimal("20.90")), (2020, None, None, None)}


def built_rows(spark, rows):
    return spark.createDataFrame(
        rows, "date date, ticker string, open double, high double, low double, close double, volume long, "
              "pe_ratio double, eps_ttm double, pe_source string, updated_at timestamp")


def test_constraint_violations_are_all_reported(spark):
    ts = dt.datetime(2024, 3, 20, 6, tzinfo=UTC)
    b = built_rows(spark, [
        (dt.date(2024, 1, 1), "X", 1.0, 1.0, 1.0, 10.0, 1, 20.0, 0.5, "s", ts),
        (dt.date(2024, 1, 1), "X", 1.0, 1.0, 1.0, 11.0, 1, 20.0, 0.55, "s", ts),
        (dt.date(2024, 2, 1), "X", 1.0, 1.0, 1.0, float("nan"), 1, None, None, "s", ts),
        (dt.date(2024, 3, 1), "X", 1.0, 1.0, 1.0, 100.0, 1, 0.0001, 1_000_000.0, "s", ts),
        (dt.date(2024, 4, 15), "X", 1.0, 1.0, 1.0, 100.0, 1, None, None, "s", ts),
    ])
    got = {(r.date, r.rule, r.col) for r in store.constraint_violations(b).collect()}
    assert got == {(dt.date(2024, 1, 1), "duplicate_key", None), (dt.date(2024, 2, 1), "null_required", "close"),
                   (dt.date(2024, 3, 1), "overflow", "eps_ttm"), (dt.date(2024, 4, 15), "not_month_start", "date")}


def test_upsert_replaces_nulls_keeps_ids_and_repeats_cleanly(spark):
    ts = dt.datetime(2024, 3, 20, 6, tzinfo=UTC)
    old = stored(spark, [vrow(7, 3, "21.50", "4.6512"), vrow(9, 1, "20.00", "5.0000")])
    up = store.conform_to_table(built_rows(spark, [
        (dt.date(2024, 3, 1), "X", 1.0, 1.0, 1.0, 100.0, None, None, None, "unavailable", ts),
        (dt.date(2024, 4, 1), "X", 1.0, 1.0, 1.0, 100.005, 3, 25.0, 4.0002, "nse_live", ts),
    ]), keep_raw_close=True)
    once = store.keyed_upsert(old, up)
    rows = {r.date.month: r for r in once.collect()}
    assert rows[3].id == 7 and rows[3].pe_ratio is None and rows[3].volume == 0
    assert rows[1].id == 9 and rows[4].id not in (7, 9) and rows[4].close == Decimal("100.01")
    twice = store.keyed_upsert(once, up)
    def key(r):
        return (r.date, r.id, r.pe_ratio, r.close)
    assert sorted(map(key, twice.collect())) == sorted(map(key, once.collect()))
    kept = {r.date.month: r for r in store.keyed_upsert(old, up, keep_known_ratio=True).collect()}
    assert kept[3].pe_ratio == Decimal("21.50") and kept[3].pe_source == "s" and kept[3].eps_ttm == Decimal("4.6512")


def test_a_print_with_thousands_of_copies(spark, tmp_path):
    from pemonth.sources.landed import read_landed

    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [("^AX50", dt.datetime(2024, 3, 4, 10), 7, 10.0, 1, base + dt.timedelta(seconds=i % 500)) for i in range(3000)]
    rows += [("^AX50", dt.datetime(2024, 3, 4, 10), 7, 12.0, None, base + dt.timedelta(seconds=499))]
    rows += [("^AX50", dt.datetime(2024, 3, 5, 10), 8, 11.0, 2, base)]
    spark.createDataFrame(rows, TICKS).repartition(7).write.parquet(str(tmp_path / "ticks.parquet"))
    ticks = read_landed(spark, str(tmp_path), "ticks", with_row_identity=True)
    got = bars.monthly_bars(ticks.drop("_file", "_row")).collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == [(12.0, 12.0, 11.0, 11.0, 2)]
    q = bars.tick_quarantine(ticks, listings(spark), PARAMS)
    assert q.where("reason = 'repeat'").count() == 3000
    assert q.where("seq = 8").count() == 0

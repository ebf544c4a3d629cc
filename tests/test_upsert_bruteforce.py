"""The write stage against a plain-Python merge of the same built rows."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from pemonth.params import RunParams
from pemonth.plans import refresh
from pemonth.sources.landed import Landed
from tests.frames import data_dir

FIELDS = ["open", "high", "low", "close", "volume", "pe_ratio", "eps_ttm", "pe_source", "updated_at"]


def to_decimal(x, places):
    if x is None or x != x:
        return None
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def convert(r):
    return {
        "open": to_decimal(r.open, 2), "high": to_decimal(r.high, 2), "low": to_decimal(r.low, 2),
        "close": to_decimal(r.close, 2), "volume": 0 if r.volume is None else r.volume,
        "pe_ratio": to_decimal(r.pe_ratio, 2), "eps_ttm": to_decimal(r.eps_ttm, 4),
        "pe_source": r.pe_source, "updated_at": r.updated_at, "_close": r.close,
    }


def expected_table(built, bad_keys, stored, keep_known):
    by_key = {}
    for r in stored:
        by_key.setdefault((r.ticker, r.date), []).append(r)
    out = {}
    for k, rows in by_key.items():
        out[k] = [(r.id, {f: getattr(r, f) for f in FIELDS}) for r in rows]
    for r in built:
        k = (r.ticker, r.date)
        if k in bad_keys:
            continue
        new = convert(r)
        old = min(by_key.get(k, []), key=lambda x: x.id, default=None)
        if keep_known and new["pe_ratio"] is None and old is not None and old.pe_ratio is not None:
            new["pe_ratio"], new["pe_source"] = old.pe_ratio, old.pe_source
            kept = float(old.pe_ratio)
            new["eps_ttm"] = (Decimal(repr(round(new["_close"] / kept * 1e4))) / Decimal(10000)).quantize(
                Decimal("0.0001"), rounding=ROUND_HALF_EVEN) if kept > 0 else None
        new.pop("_close")
        out[k] = [(old.id if old is not None else None, new)]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("keep_known,prices", [(False, "prints"), (True, "prints"), (False, "vendor")])
def test_upsert_matches_a_plain_merge(spark, scale, keep_known, prices):
    from pemonth.operators import store

    root = data_dir(scale)
    inputs = refresh.RunInputs.landed(spark, root)
    params = RunParams()
    built = refresh.build_rows(inputs, params, prices).collect()
    bad = {(r.ticker, r.date) for r in store.constraint_violations(spark.createDataFrame(built)).collect()}
    stored = Landed(spark, root).valuations
    want = expected_table(built, bad, stored.collect(), keep_known)
    target = refresh.store_for(spark, "valuations")
    got_rows = refresh.monthly_refresh(spark, inputs, target, params, initial=stored, prices=prices,
                                       keep_known_ratio=keep_known, export=False).table.collect()
    got = {}
    for r in got_rows:
        got.setdefault((r.ticker, r.date), []).append((r.id, {f: getattr(r, f) for f in FIELDS}))
    assert got.keys() == want.keys()
    old_ids = {r.id for r in stored.collect()}
    new_ids = []
    for k, rows in want.items():
        g = sorted(got[k], key=lambda x: x[0])
        w = sorted(rows, key=lambda x: (x[0] is None, x[0] or 0))
        assert len(g) == len(w), k
        for (gid, gv), (wid, wv) in zip(g, w):
            assert gv == wv, (k, gv, wv)
            if wid is None:
                new_ids.append(gid)
            else:
                assert gid == wid
    assert len(set(new_ids)) == len(new_ids) and not (set(new_ids) & old_ids)
    run_ts = dt.datetime(2026, 6, 20, 6)  # collected in the UTC session zone
    updated = {(r.ticker, r.date) for r in built} - bad
    assert all(v["updated_at"] == run_ts for k in updated for _, v in got[k])


def table_by_key(rows):
    out = {}
    for r in rows:
        out.setdefault((r.ticker, r.date), []).append((r.id, {f: getattr(r, f) for f in FIELDS}))
    return out


def test_full_rebuild_is_the_converted_passing_rows(spark):
    from pemonth.operators import store

    root = data_dir("sf0.001")
    inputs = refresh.RunInputs.landed(spark, root)
    built = refresh.build_rows(inputs, RunParams(), bounded_below=False).collect()
    bad = {(r.ticker, r.date) for r in store.constraint_violations(spark.createDataFrame(built)).collect()}
    want = {(r.ticker, r.date): convert(r) for r in built if (r.ticker, r.date) not in bad}
    for v in want.values():
        v.pop("_close")
    got = table_by_key(refresh.full_history_rebuild(spark, inputs, refresh.store_for(spark, "v"), RunParams())
                       .table.collect())
    assert {k: [v for _, v in rows] for k, rows in got.items()} == {k: [v] for k, v in want.items()}
    ids = [i for rows in got.values() for i, _ in rows]
    assert len(ids) == len(set(ids))


def test_replay_is_a_fold_of_each_runs_written_rows(spark):
    from pemonth.operators import store

    root = data_dir("sf0.001")
    inputs = refresh.RunInputs.landed(spark, root)
    stored = Landed(spark, root).valuations.collect()
    state = {(r.ticker, r.date): (r.id, {f: getattr(r, f) for f in FIELDS}) for r in stored}
    dates = [dt.date(2025 + (m < 7), m, 1) for m in list(range(7, 13)) + list(range(1, 7))]
    for d in dates:
        ts = dt.datetime(d.year, d.month, d.day, 6, tzinfo=dt.timezone.utc)
        built = refresh.build_rows(inputs.seen_at(ts), RunParams().with_as_of(d, ts)).collect()
        bad = {(r.ticker, r.date) for r in store.constraint_violations(spark.createDataFrame(built)).collect()}
        for r in built:
            k = (r.ticker, r.date)
            if k not in bad:
                new = convert(r)
                new.pop("_close")
                state[k] = (state[k][0] if k in state else None, new)
    target = refresh.store_for(spark, "v")
    got = table_by_key(refresh.replay_months(spark, inputs, target, Landed(spark, root).valuations, dates,
                                             RunParams())[-1][1].collect())
    assert got.keys() == state.keys()
    for k, (wid, wv) in state.items():
        [(gid, gv)] = got[k]
        assert gv == wv, (k, gv, wv)
        if wid is not None:
            assert gid == wid
    ids = [i for rows in got.values() for i, _ in rows]
    assert len(ids) == len(set(ids))


def brute_violations(rows):
    """Constraint rules evaluated row by row in plain Python."""
    limits = {"open": (12, 2), "high": (12, 2), "low": (12, 2), "close": (12, 2), "pe_ratio": (8, 2), "eps_ttm": (10, 4)}
    out = set()
    seen = {}
    for r in rows:
        seen[(r.ticker, r.date)] = seen.get((r.ticker, r.date), 0) + 1
    for (t, d), n in seen.items():
        if n > 1:
            out.add((t, d, "duplicate_key", None))
    for r in rows:
        for c in ("date", "ticker"):
            if getattr(r, c) is None:
                out.add((r.ticker, r.date, "null_required", c))
        if r.close is None or r.close != r.close:
            out.add((r.ticker, r.date, "null_required", "close"))
        if r.date is not None and r.date.day != 1:
            out.add((r.ticker, r.date, "not_month_start", "date"))
        for c, (p, sc) in limits.items():
            v = getattr(r, c)
            if v is None or v != v:
                continue
            q = to_decimal(v, sc)
            if abs(q) >= Decimal(10) ** (p - sc):
                out.add((r.ticker, r.date, "overflow", c))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_constraint_violations_match_a_row_by_row_check(spark, scale):
    from pemonth.operators import store

    inputs = refresh.RunInputs.landed(spark, data_dir(scale))
    built = refresh.build_rows(inputs, RunParams(), prices="vendor").collect()
    got = {(r.ticker, r.date, r.rule, r.col) for r in store.constraint_violations(spark.createDataFrame(built)).collect()}
    assert got == brute_violations(built)

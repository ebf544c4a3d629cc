"""Generated prints against a brute-force rollup, and results that must not
depend on how the work is partitioned."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pemonth.operators import bars
from pemonth.schemas import TICKS

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 28, 23, 59, 59)

price = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.5, 2.5, 7.25, 10.0]))
volume = st.one_of(st.none(), st.integers(0, 50))
# -1 marks a print stamped at the 1970 clock reset.
when = st.one_of(st.integers(0, 5), st.just(-1))
copy = st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 6), when, price, volume, st.integers(0, 3))


def to_rows(draws):
    rows = []
    for ticker, seq, w, p, v, lag in draws:
        # Copies of one (ticker, seq) share an instant (a few seconds around a
        # month end, so ties on ts occur) unless the copy carries the clock reset.
        ts = dt.datetime(1970, 1, 1) if w < 0 else BASE + dt.timedelta(seconds=seq % 3)
        rows.append((ticker, ts, seq, p, v, dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(hours=lag)))
    return rows


def brute_force(rows):
    def key(r):
        p = r[3]
        return (r[5], -math.inf if p is None else (math.inf if p != p else p), -1 if r[4] is None else r[4])

    best = {}
    for r in rows:
        k = (r[0], r[2])
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    months = {}
    for r in best.values():
        if r[3] is None or r[3] != r[3]:
            continue
        months.setdefault((r[0], r[1].date().replace(day=1)), []).append(r)
    out = set()
    for (t, d), rs in months.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        out.add((t, d, rs[0][3], max(r[3] for r in rs), min(r[3] for r in rs), rs[-1][3],
                 sum(r[4] or 0 for r in rs)))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(copy, min_size=1, max_size=25))
def test_monthly_bars_match_brute_force(spark, draws):
    rows = to_rows(draws)
    df = spark.createDataFrame(rows, TICKS)
    got = {tuple(r) for r in bars.monthly_bars(df).collect()}
    assert got == brute_force(rows)


def test_partition_count_changes_nothing(spark):
    import os

    from pemonth.sources.landed import Landed
    from tests.frames import data_dir

    ticks = Landed(spark, os.path.join(data_dir("odd"))).ticks
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in bars.monthly_bars(ticks.repartition(int(n))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

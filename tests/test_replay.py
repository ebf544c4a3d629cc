"""Several runs rolled up together, and the history of a stored month. All rows are made up."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from pemonth.operators import bars, store
from pemonth.params import RunParams
from pemonth.schemas import BARS, TICKS, VALUATIONS
from tests.frames import rows_of_spark, sort_key

UTC = dt.timezone.utc


@pytest.mark.parametrize("seed", [1, 2])
def test_bars_of_runs_are_those_of_each_run(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(400):
        when = dt.datetime(2022, 12, 28, 10) + dt.timedelta(days=draw.randint(0, 500))
        landed = when.replace(tzinfo=UTC) + dt.timedelta(days=draw.choice([0, 0, 1, 40, 200]), seconds=len(rows))
        rows.append((draw.choice("AB"), when, draw.randint(1, 150), draw.choice([None, float("nan"), 1.0, 2.5, 7.0]), draw.choice([None, 3, 4]), landed))
    ticks = spark.createDataFrame(rows + rows[:20], TICKS)
    days = [dt.date(2024, 1, 3), dt.date(2024, 2, 1), dt.date(2024, 3, 20), dt.date(2024, 6, 1)]
    runs = [RunParams(day, dt.datetime(day.year, day.month, day.day, 6, tzinfo=UTC), 1) for day in days]
    found = bars.bars_of_runs(ticks, runs)
    for k, run in enumerate(runs):
        seen = bars.window_prints(ticks.where(ticks.landed_at <= run.run_ts), run)
        want = bars.monthly_bars(seen).select(*BARS.names)
        got = found.where(found.run == k).select(*BARS.names)
        assert sorted(rows_of_spark(got), key=sort_key) == sorted(rows_of_spark(want), key=sort_key)
        assert want.count() > 0


def test_versions_of_a_stored_month(spark):
    day, runs = dt.date(2024, 1, 1), [dt.datetime(2024, m, 1, 6, tzinfo=UTC) for m in (2, 3, 4, 5)]

    def table(*closes):
        return spark.createDataFrame([(k, day, t, None, None, None, Decimal(c), 1, None, None, None, dt.datetime.now()) for k, (t, c) in enumerate(closes)], VALUATIONS)

    steps = [table(("A", 1)), table(("A", 1), ("B", 5)), table(("A", 2), ("B", 5)), table(("A", 1), ("B", 5)), table(("A", 1), ("B", 5))]
    found = store.versions(list(zip([None, *runs], steps))).select("ticker", "version", "valid_from", "valid_to", "close").collect()
    utc = lambda x: x and x.astimezone(UTC)
    assert sorted((r.ticker, r.version, utc(r.valid_from), utc(r.valid_to), int(r.close)) for r in found) == [
        ("A", 1, None, runs[1], 1), ("A", 2, runs[1], runs[2], 2), ("A", 3, runs[2], None, 1), ("B", 1, runs[0], None, 5)]


def shuffles(frame) -> list[str]:
    return re.findall(r"Exchange (\w+\([^)]*\))", frame._jdf.queryExecution().executedPlan().toString())


def test_bars_of_runs_shuffle_prints_once(spark):
    runs = [RunParams(dt.date(2024, m, 1), dt.datetime(2024, m, 1, 6, tzinfo=UTC), 1) for m in (1, 2, 3)]
    assert len([x for x in shuffles(bars.bars_of_runs(spark.createDataFrame([], TICKS), runs)) if "seq" in x]) == 1


def test_versions_shuffle_tables_once(spark):
    table = spark.createDataFrame([], VALUATIONS)
    assert len(shuffles(store.versions([(None, table), (dt.datetime(2024, 1, 1, 6, tzinfo=UTC), table)]))) == 1

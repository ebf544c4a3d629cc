"""Long-run figures worked out by hand, on rows made up for the tests."""

import datetime as dt
import math
from decimal import Decimal

from pemonth.operators import long_run, snapshots
from pemonth.schemas import RESPONSES, TICKS

STORED = "ticker string, date date, close decimal(12,2), pe_ratio decimal(8,2), eps_ttm decimal(10,4)"


def stored(spark, *rows):
    money = [(t, dt.date(*d), Decimal(c), None if p is None else Decimal(p), None if e is None else Decimal(e)) for t, d, c, p, e in rows]
    return spark.createDataFrame(money, STORED)


def test_declines_end_at_the_first_close_as_high_as_the_peak(spark):
    closes = [100, 100, 80, 70, 70, 100, 85, 100, 79, 90]
    table = stored(spark, *(("A", (2020, k + 1, 1), c, k + 1, None) for k, c in enumerate(closes)), ("B", (2020, 1, 1), 10, 5, None), ("B", (2020, 2, 1), 0, 5, None))
    found = sorted((r.peak_date.month, r.trough_date.month, float(r.peak_pe), float(r.trough_pe), round(r.fall_pct, 9), r.recovered_on and r.recovered_on.month)
                   for r in long_run.price_declines(table).collect())
    # The fall to 85 is too small; a close of zero counts for nothing.
    assert found == [(2, 4, 2.0, 4.0, 30.0, 6), (8, 9, 8.0, 9.0, 21.0, None)]


def test_a_fall_of_exactly_a_fifth_counts(spark):
    table = stored(spark, ("A", (2020, 1, 1), "0.15", None, None), ("A", (2020, 2, 1), "0.12", None, None))
    assert [(r.peak_pe, r.trough_close) for r in long_run.price_declines(table).collect()] == [(None, Decimal("0.12"))]


def test_drivers_add_up_and_span_years_without_rows(spark):
    table = stored(spark, ("A", (2018, 3, 1), 50, 10, None), ("A", (2018, 12, 1), 100, 10, None), ("A", (2019, 5, 1), 90, -3, None),
                   ("A", (2020, 6, 1), 300, 15, None), ("A", (2020, 7, 1), 300, None, None))
    (row,) = long_run.price_change_drivers(table).collect()
    assert (row.year, row.start_date, row.end_date) == (2020, dt.date(2018, 12, 1), dt.date(2020, 6, 1))
    assert math.isclose(row.price_points, 100 * math.log(3)) and math.isclose(row.ratio_points, 100 * math.log(1.5))
    assert math.isclose(row.earnings_points, 100 * math.log(2))


def test_long_ratio_averages_ten_years_with_losses(spark):
    table = stored(spark, ("A", (2010, 1, 1), 100, 10, None), ("A", (2010, 2, 1), 100, 5, None), ("A", (2015, 1, 1), 40, -4, None),
                   ("A", (2020, 1, 1), 60, None, None), ("A", (2020, 2, 1), 60, 0, None))
    found = {(r.date.year, r.date.month): (r.months, r.mean_earnings, r.long_ratio) for r in long_run.ten_year_ratio(table).collect()}
    assert found[2010, 2] == (2, 15.0, 100 / 15)
    assert found[2020, 1] == (2, 5.0, 12.0)  # January 2010 is ten years old
    assert found[2020, 2] == (1, -10.0, None)


def test_days_use_earnings_of_earlier_months_only(spark):
    landed = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)
    prints = [(2020, 5, 31, 8), (2020, 5, 31, 9), (2020, 6, 1, 9), (2021, 5, 31, 9), (2021, 6, 1, 9)]
    ticks = spark.createDataFrame([("A", dt.datetime(*p), k, 10.0 + k, 1, landed) for k, p in enumerate(prints)] + [("A", dt.datetime(2020, 5, 31, 10), 9, float("nan"), 1, landed)], TICKS)
    table = stored(spark, ("A", (2020, 5, 1), 100, 20, 5), ("A", (2020, 6, 1), 100, None, 7))
    found = {r.date: (r.close, r.eps_date, r.pe_ratio) for r in long_run.daily_valuation(ticks, table).collect()}
    may = dt.date(2020, 5, 1)
    assert found == {dt.date(2020, 5, 31): (11.0, None, None), dt.date(2020, 6, 1): (12.0, may, 2.4),
                     dt.date(2021, 5, 31): (13.0, may, 2.6), dt.date(2021, 6, 1): (14.0, None, None)}


def test_unmatched_names_suggest_the_only_likely_symbol(spark):
    body = '{"data": [{"index": "ab c "}, {"index": "AB\u00a0C "}, {"index": "A BC"}, {"index": "X Y"}, {"index": "X Y"}, {"pe": 1}]}'
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    replies = spark.createDataFrame([(k, at, status, "application/json", body) for k, status in enumerate((200, 200, 500))], RESPONSES)
    listings = spark.createDataFrame([("1", "A BC"), ("2", "XY"), ("3", "X  Y")], "ticker string, symbol string")
    found = {r.name: (r.entries, r.replies, r.likely_ticker) for r in snapshots.unmatched_names(replies, listings).collect()}
    assert found == {"AB C ": (2, 2, "1"), "AB\u00a0C ": (2, 2, "1"), "X Y": (4, 2, None)}

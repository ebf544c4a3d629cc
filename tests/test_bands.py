"""Valuation bands and the market's valuation, with figures worked out by hand."""

import datetime as dt

from pemonth.operators import analytics


def test_bands_use_sixty_calendar_months(spark):
    rows = [("A", 2015, 1, 100.0), ("A", 2019, 12, 10.0), ("A", 2020, 1, 14.0), ("A", 2020, 2, None), ("B", 2020, 1, 5.0)]
    table = spark.createDataFrame([(t, dt.date(y, m, 1), r) for t, y, m, r in rows], "ticker string, date date, pe_ratio double")
    found = {(r.ticker, r.date.year, r.date.month): (r.pe_mean, r.pe_stddev, r.deviations) for r in analytics.valuation_bands(table).collect()}
    assert found[("A", 2015, 1)] == (100.0, None, None)
    assert found[("A", 2019, 12)][0] == 55.0  # January 2015 is the first of its 60 months
    assert found[("A", 2020, 1)][0] == 12.0
    assert abs(found[("A", 2020, 1)][1] - 8**0.5) < 1e-12 and abs(found[("A", 2020, 1)][2] - 0.5**0.5) < 1e-12
    assert found[("A", 2020, 2)][0] == 12.0 and found[("A", 2020, 2)][2] is None
    assert found[("B", 2020, 1)] == (5.0, None, None)


def test_bands_end_with_their_own_date(spark):
    days = [dt.date(2015, 1, 1), dt.date(2015, 1, 2), dt.date(2020, 1, 1), dt.date(2020, 1, 15)]
    table = spark.createDataFrame([("A", d, 2.0**k) for k, d in enumerate(days)], "ticker string, date date, pe_ratio double")
    assert {r.date: r.pe_mean for r in analytics.valuation_bands(table).collect()} == dict(zip(days, (1.0, 1.5, 3.0, 6.0)))


def test_market_valuation(spark):
    day = dt.date(2024, 1, 1)
    table = spark.createDataFrame([("A", day, 10.0), ("B", day, 40.0), ("C", day, -3.0), ("D", day, None), ("X", day, 9.0)], "ticker string, date date, pe_ratio double")
    listings = spark.createDataFrame([("A", "equity"), ("B", "equity"), ("C", "equity"), ("D", "index")], "ticker string, kind string")
    found = {r.kind: tuple(r)[2:] for r in analytics.market_valuation(table, listings).collect()}
    assert found == {"equity": (3, 2, 25.0, 16.0), "index": (1, 0, None, None)}

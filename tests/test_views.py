"""The stored table and its views in the catalog, with expectations worked out by hand."""

import datetime as dt
from decimal import Decimal

from pemonth.operators import analytics
from pemonth.plans import jobs, refresh
from pemonth.schemas import VALUATIONS
from tests.frames import data_dir, rows_of_spark, sort_key


def stored(spark, rows):
    """Made-up rows (ticker, year, ratio)."""
    return spark.createDataFrame([
        (k, dt.date(year, 3, 1), ticker, None, None, None, Decimal(100 + k), 1, ratio and Decimal(ratio), None, "made up", None)
        for k, (ticker, year, ratio) in enumerate(rows)], VALUATIONS)


def test_views_answer_other_sessions(spark):
    table = refresh.stored_table(spark, "views_test")
    table.create()
    for _ in range(2):
        names = analytics.create_views(spark, table.name)
    assert names == ("views_test_latest", "views_test_yoy")
    rows = [("A", 2023, "10.00"), ("A", 2024, "12.50"), ("A", 2025, None), ("B", 2022, "8.00"), ("B", 2024, "4.00")]
    table.publish(stored(spark, rows))
    table.create()
    reader = spark.newSession()
    latest = reader.sql("SELECT ticker, year(date), int(close) FROM views_test_latest ORDER BY ticker").collect()
    assert [tuple(r) for r in latest] == [("A", 2025, 102), ("B", 2024, 104)]
    changes = reader.sql("SELECT ticker, year(date), double(pe_change_pct) FROM views_test_yoy ORDER BY ticker, date").collect()
    assert [tuple(r) for r in changes] == [("A", 2023, None), ("A", 2024, 25.0), ("A", 2025, None), ("B", 2022, None), ("B", 2024, None)]
    assert reader.table("views_test").schema.names == VALUATIONS.names


def test_views_follow_the_monthly_run(spark):
    root = data_dir("sf0.001")
    table = jobs.monthly_valuation_refresh(spark, root)
    for _ in range(2):
        found = jobs.sql_store_publish(spark, root, "views_of_run")
        changes = analytics.yoy_change(table)
        assert found.drop("latest").dtypes == changes.dtypes
        assert sorted(rows_of_spark(found.drop("latest")), key=sort_key) == sorted(rows_of_spark(changes), key=sort_key)
        newest = found.where("latest").select("ticker", "date")
        assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, analytics.latest_snapshot(table).select("ticker", "date").collect()))

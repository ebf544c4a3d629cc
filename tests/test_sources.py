"""Sources: ratio history read from CSV files round-trips the landed lines."""

import csv
import os
import tempfile

import pytest

from pemonth.operators import ratios
from pemonth.sources.landed import Landed
from pemonth.sources.ratio_files import read_ratio_files
from tests.frames import data_dir, rows_of_spark, sort_key


def write_files(rows, folder):
    """One CSV file per ticker, each line at its line number (gaps left blank)."""
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r.ticker, []).append(r)
    for ticker, lines in by_ticker.items():
        lines.sort(key=lambda r: r.line_no)
        with open(os.path.join(folder, f"{ticker}.csv"), "w", newline="") as fh:
            w = csv.writer(fh, lineterminator="\n")
            w.writerow(["date", "pe_ratio", "pe_source"])
            at = 2
            for r in lines:
                while at < r.line_no:
                    fh.write("\n")
                    at += 1
                w.writerow([r.date or "", r.pe_ratio or "", r.pe_source or ""])
                at += 1


def blank_as_null(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_files_round_trip(spark, scale):
    table = Landed(spark, data_dir(scale)).ratio_history
    rows = table.collect()
    folder = tempfile.mkdtemp()
    write_files(rows, folder)
    back = read_ratio_files(spark, folder)
    # A line whose three fields are all empty reads back as a blank line.
    want = [r for r in blank_as_null(rows_of_spark(table)) if any(v is not None for v in r[2:])]
    got = blank_as_null(rows_of_spark(back))
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
    fb = Landed(spark, data_dir(scale)).ratio_fallback
    via_files = rows_of_spark(ratios.ratio_history_load(back, fb))
    via_table = rows_of_spark(ratios.ratio_history_load(table, fb))
    assert sorted(via_files, key=sort_key) == sorted(via_table, key=sort_key)


def test_missing_header_field_makes_the_file_unusable(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "X.OX.csv"), "w") as fh:
        fh.write("date,pe_ratio\n2024-01-01,20.5\n")
    with open(os.path.join(folder, "^IDX.csv"), "w") as fh:
        fh.write("pe_source,pe_ratio,date\r\nofficial,\"21.5\",2024-01-01\r\n")
    got = {(r.ticker, r.line_no, r.date, r.pe_ratio, r.pe_source) for r in read_ratio_files(spark, folder).collect()}
    assert got == {("X.OX", 2, None, None, None), ("^IDX", 2, "2024-01-01", "21.5", "official")}


def test_yearly_table_replaces_only_named_years(spark, tmp_path):
    import datetime as dt

    from pemonth.sources.store import CatalogTable, table_name

    schema = "ticker string, date date, v long"
    t = CatalogTable(spark, table_name(str(tmp_path / "t")), schema, yearly=True)
    assert not t.exists()
    rows = [("A", dt.date(2023, 1, 1), 1), ("A", dt.date(2024, 1, 1), 2), ("B", dt.date(2025, 1, 1), 3)]
    t.publish(spark.createDataFrame(rows, schema))
    before = {f for f in t.read().inputFiles() if "year=2023" in f}
    # Replace 2024 with new content and empty 2025; 2023 is left alone.
    t.publish(spark.createDataFrame([("A", dt.date(2024, 1, 1), 20)], schema), {2024, 2025})
    assert sorted(tuple(r) for r in t.read().collect()) == [("A", dt.date(2023, 1, 1), 1), ("A", dt.date(2024, 1, 1), 20)]
    assert {f for f in t.read().inputFiles() if "year=2023" in f} == before
    assert [tuple(r) for r in t.read({2024}).collect()] == [("A", dt.date(2024, 1, 1), 20)]
    t.publish(spark.createDataFrame([("C", dt.date(2022, 1, 1), 5)], schema))
    assert [tuple(r) for r in CatalogTable(spark, t.name, schema, yearly=True).read().collect()] == [("C", dt.date(2022, 1, 1), 5)]


def test_readers_keep_the_state_they_opened(spark, tmp_path):
    from pemonth.sources.store import CatalogTable, table_name

    t = CatalogTable(spark, table_name(str(tmp_path / "t")), "v long")
    t.create()
    assert t.read().count() == 0
    t.publish(spark.range(3).withColumnRenamed("id", "v"))
    t.create()
    opened = t.read()
    t.publish(opened.where("v > 0"))  # rows of the table may go into the table
    assert opened.count() == 3 and sorted(r.v for r in t.read().collect()) == [1, 2]
    assert spark.newSession().sql(f"SELECT sum(v) FROM {t.name}").first()[0] == 3

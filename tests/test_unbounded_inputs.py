"""Inputs of unusual age, width and size are read whole."""

import os
import time

from pemonth.operators import snapshots
from pemonth.sources.ratio_files import read_ratio_files
from pemonth.streaming.ticks import read_tick_stream
from pemonth.schemas import TICKS

REPLIES = "resp_id long, fetched_at timestamp, status int, content_type string, body string"


def test_stream_reads_files_older_than_a_week(spark, tmp_path):
    source, out, seen = (str(tmp_path / x) for x in ("in", "out", "seen"))

    def land(price, days):
        before = set(os.listdir(source)) if os.path.isdir(source) else set()
        row = ("X.OX", None, 1, price, 1, None)
        spark.createDataFrame([row], TICKS).coalesce(1).write.mode("append").parquet(source)
        at = time.time() - days * 86400
        for name in set(os.listdir(source)) - before:
            os.utime(os.path.join(source, name), (at, at))

    for price, days in ((1.0, 0), (2.0, 10)):
        land(price, days)
        stream = read_tick_stream(spark, source).writeStream.option("checkpointLocation", seen)
        stream.trigger(availableNow=True).start(out, format="parquet").awaitTermination()
    assert sorted(r.price for r in spark.read.parquet(out).collect()) == [1.0, 2.0]


def test_ratio_file_with_many_columns_and_a_quoted_line_break(spark, tmp_path):
    extra = ",".join(f"x{k}" for k in range(20))
    with open(tmp_path / "A.csv", "w", newline="") as file:
        file.write(f'date,{extra},pe_ratio,pe_source\n2024-01-01{"," * 20},"1\n2",official\n\n2024-02-01{"," * 21}3.5,\n')
    rows = sorted(tuple(r) for r in read_ratio_files(spark, str(tmp_path)).collect())
    assert rows == [("A", 2, "2024-01-01", "1\n2", "official"), ("A", 5, "2024-02-01", "3.5", None)]


def test_replies_with_repeated_keys_and_of_great_size(spark):
    entry = '{"indexSymbol": "X", "pe": 1, "pe": 7.5}'
    large = '{"data": [' + entry + ', {"index": "PAD", "note": "' + "x" * (18 << 20) + '"}]}'
    bodies = ['{"data": [' + entry + "]}", large]
    rows = [(k, None, 200, "application/json", body) for k, body in enumerate(bodies)]
    replies = spark.createDataFrame(rows, REPLIES)
    listings = spark.createDataFrame([("X", "X")], "symbol string, ticker string")
    found = {r.resp_id: r.pe_ratio for r in snapshots.snapshot_ratio_extract(replies, listings).collect()}
    assert found == {0: 7.5, 1: 7.5}
    reasons = {r.resp_id: r.reason for r in snapshots.classified(replies).collect()}
    assert reasons == {0: "ok", 1: "ok"}

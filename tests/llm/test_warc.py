"""Web archives: round trips, filters and foreign files, on pages made up for the test."""

import base64
import gzip
import hashlib

import pytest

from llm import warc

PAGES = [(5, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (9, None, "<p>é</p>"), (1, "http://b/\r\nX: y", None), (3, "http://b/", ""),
         (4, "http://c/", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50), (7, "http://c/", "x" * 300_000), (8, "http://c/", "x" * 300_000), (None, "http://n/", "x")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_and_their_revisits(spark, tmp_path):
    docs = spark.createDataFrame([(*p, "clash") for p in PAGES if p[0]], "page_id long, url string, html string, payload string").repartition(3)
    docs.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    first = {}
    for page, _, html in sorted(PAGES[:-1]):
        first.setdefault(html or "", page)
    assert found == {page: (len((html or "").encode()), digest(html), *(("response", None) if first[html or ""] == page else ("revisit", first[html or ""])))
                     for page, _, html in PAGES[:-1]}


def test_payloads_filters_and_thresholds(spark, tmp_path):
    path = str(tmp_path / "out")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, least=9)
    rows = warc.read_archives(spark, path)
    read = {r.record_id: r for r in rows.collect()}
    for page, url, html in PAGES:
        r = read[page and f"urn:page:{page}"]
        assert (r.refers_to and r.refers_to.split(":")[-1]) == {5: "2", 9: "2", 8: "7"}.get(page)
        assert r.payload == (None if r.refers_to else (html or "").encode())
        assert r.target_uri == (url and " ".join(url.splitlines()))
    revisits = rows.where("record_type = 'revisit' AND target_uri LIKE 'http://c/%' AND payload_bytes > 5")
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "record_type" not in plan.split("Filter", 1)[-1].split("\n")[0]
    assert [r.record_id for r in revisits.collect()] == ["urn:page:8"]
    assert {r.record_id for r in rows.where("record_id IN ('urn:page:1', 'urn:page:4')").collect()} == {"urn:page:1", "urn:page:4"}
    with pytest.raises(Exception, match="only added"):
        rows.write.format("warc").mode("overwrite").save(path)


@pytest.mark.parametrize("pack", [lambda records: b"".join(records), lambda records: b"".join(map(gzip.compress, records))])
def test_archives_of_others(spark, tmp_path, pack):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:{}>\r\ncontent-length: {}\r\n\r\n"
    records = [(head.format(kind, k, len(body)).encode() + body + b"\r\n\r\n") for k, (kind, body) in enumerate([("warcinfo", b"software: x\r\n"), ("resource", b"y" * 20_000), ("resource", b"")])]
    (tmp_path / "a.warc").write_bytes(pack(records))
    rows = warc.read_archives(spark, str(tmp_path))
    assert [(r.record_id, r.payload_bytes, len(r.payload)) for r in rows.where("record_type = 'resource'").collect()] == [("<urn:1>", 20_000, 20_000), ("<urn:2>", 0, 0)]
    assert rows.count() == 3


def test_damaged_payloads_and_no_pages(spark, tmp_path):
    row = {"record_id": "urn:1", "record_type": "response", "target_uri": None, "refers_to": None, "payload": b"right"}
    (tmp_path / "a.warc").write_bytes(warc.record_bytes(row, "2024-01-01T00:00:00Z").replace(b"right", b"wrong"))
    with pytest.raises(Exception, match="does not fit its digest"):
        warc.read_archives(spark, str(tmp_path), verify="true").collect()
    empty = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0

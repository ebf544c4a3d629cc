"""Web archives (WARC) as a Spark data source, and archives of pages without repeated payloads.

Reading plans tasks from whole files, a large one each or several small ones together. Of a
record only the headers are unpacked at first. Filters on them are taken over from Spark, so
a record that none wants is passed over in its packed form: each record is a gzip member of
its own, and its length stands in the member's extra field. Archives without that field, or
not packed at all, can be read as well.

Files are opened through pyarrow, by the same addresses that Spark writes to.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

from pemonth.session import new_location

#: Columns and the header that each is read from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "record_date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
#: Bytes of files that one task reads and of one written file, and of the payloads in a batch.
FILE_BYTES, BATCH_BYTES = 32 << 20, 4 << 20
#: Bytes that are unpacked at once.
STEP = 4096
_UNFINISHED = "_unfinished-"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ------------------------------------------------------------------ reading

class _Record:
    """A record's bytes, unpacked as far as they are asked for."""

    def __init__(self, file: io.BufferedReader, at: int) -> None:
        file.seek(at)
        lead = file.peek(24)[:24]
        self.file, self.at, self.rest = file, at, b""
        self.unpack = zlib.decompressobj(31) if lead[:2] == b"\x1f\x8b" else None
        sized = self.unpack and lead[3] & 4 and lead[12:16] == b"sl\x08\x00"
        self.packed_size = struct.unpack("<I", lead[16:20])[0] if sized else None

    def _more(self) -> bytes:
        if self.unpack is None:
            return self.file.read(STEP)
        out = b""
        while not out and not self.unpack.eof:
            packed = self.unpack.unconsumed_tail or self.file.read(STEP)
            if not packed:
                raise EOFError("the archive ends within a record")
            out = self.unpack.decompress(packed, 16 * STEP)
        return out

    def head(self) -> dict[str, str] | None:
        """The next block of headers, by lower-case name; None at the end."""
        while b"\r\n\r\n" not in self.rest:
            more = self._more()
            if not more:
                return None
            self.rest = (self.rest + more).lstrip(b"\r\n") if not self.rest else self.rest + more
        head, self.rest = self.rest.split(b"\r\n\r\n", 1)
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def take(self, size: int) -> bytes:
        parts, have = [self.rest], len(self.rest)
        while have < size and (more := self._more()):
            parts.append(more)
            have += len(more)
        whole = b"".join(parts)
        self.rest = whole[size:]
        return whole[:size]

    def end(self, left: int) -> int:
        """Where the next record begins, `left` unpacked bytes from here."""
        if self.packed_size:
            return self.at + self.packed_size
        if self.unpack is None:
            return self.file.tell() - len(self.rest) + left
        while self._more():
            pass
        return self.file.tell() - len(self.unpack.unused_data)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class ArchiveReader(DataSourceReader):
    """Rows of all archives in a folder. Options: `path`; `payloads` is false to leave them
    out; `verify` is true to check payloads against their digests."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.verify = options.get("verify", "false").lower() == "true"
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality, lists of values, the start of a text and `IS NOT NULL`, on header columns."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, (IsNotNull, StringStartsWith)):
                self.wanted.append((HEADERS[column], "starts", (getattr(f, "value", ""),)))
            else:
                self.wanted.append((HEADERS[column], "is", tuple(f.value) if isinstance(f, In) else (f.value,)))

    def partitions(self) -> list[_Files]:
        store, folder = _opened(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        groups, size = [], FILE_BYTES
        for file in sorted((f for f in found if f.is_file and f.base_name[0] not in "_."), key=lambda f: f.path):
            if size + file.size > FILE_BYTES:
                groups.append(_Files([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups or [_Files([])]

    def _is_wanted(self, head: dict[str, str]) -> bool:
        for name, how, values in self.wanted:
            value = head.get(name)
            if value is None or not (value.startswith(values[0]) if how == "starts" else value in values):
                return False
        return True

    def _rows(self, path: str) -> Iterator[tuple]:
        store, _ = _opened(self.path)
        with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
            at, size = 0, store.get_file_info(path).size
            while at < size:
                record = _Record(file, at)
                head = record.head()
                if head is None:
                    return
                left = int(head.get("content-length", 0))
                if self._is_wanted(head):
                    block = record.take(left) if self.payloads or self.verify else record.take(min(left, STEP))
                    left -= len(block)
                    yield self._row(head, block, int(head.get("content-length", 0)))
                at = record.end(left)

    def _row(self, head: dict[str, str], block: bytes, size: int) -> tuple:
        payload, count = block, size
        if "application/http" in head.get("content-type", ""):
            http, _, payload = block.partition(b"\r\n\r\n")
            lengths = [line.split(b":", 1)[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            count = int(lengths[0]) if lengths else size - len(http) - 4
        revisit = head.get("warc-type") == "revisit"
        if self.verify and not revisit and "warc-payload-digest" in head:
            if (len(payload), "sha1:" + payload_digest(payload)) != (count, head["warc-payload-digest"]):
                raise ValueError(f"the payload of {head.get('warc-record-id')} does not fit its digest")
        return (*(head.get(name) for name in HEADERS.values()), count, payload if self.payloads and not revisit else None)

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*rows), kinds)], schema=kinds)

        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                size += len(row[-1] or b"") + 200
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


# ------------------------------------------------------------------ writing

def packed(record: bytes) -> bytes:
    """A gzip member whose extra field tells its own length and that of its content."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    lead = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<HII", 8, len(body) + 32, len(record))
    return lead + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict, written: str) -> bytes:
    """A response with its payload, or a revisit, which has the same headers and none."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    head = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": written,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {' '.join(str(value).splitlines())}" for name, value in head.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Adds archives to a folder. Files get their names when all tasks have ended, so a reader
    sees none of a failed task."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _opened(self.path)
        store.create_dir(folder, recursive=True)
        out, size, paths = None, 0, []
        for batch in iterator:
            for k in range(batch.num_rows):
                data = packed(record_bytes(batch.slice(k, 1).to_pylist()[0], self.written))
                if out is None or size + len(data) > FILE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{folder}/{_UNFINISHED}{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(paths[-1], compression=None), 0
                out.write(data)
                size += len(data)
        if out:
            out.close()
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = _opened(self.path)
        for path in (path for m in messages if m for path in m.paths):
            store.move(path, path.replace(_UNFINISHED, "pages-"))

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = _opened(self.path)
        for path in (path for m in messages if m for path in m.paths):
            store.delete_file(path)


class WebArchive(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder")
        return ArchiveWriter(dict(self.options))


def read_archives(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The records of all archives in a folder, see SCHEMA. A revisit has the digest and length
    of the payload that it does without. Records without a type, which every valid one has, are
    left out. To filter archives in two ways within one query, call this twice."""
    spark.dataSource.register(WebArchive)
    # Spark takes this from the session when a query is planned, so the setting has to stay.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    rows = spark.read.format("warc").options(**options).load(path)
    # A query without any filter would get those of the query before it.
    return rows.where(F.col("record_type").isNotNull())


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write a record for each row of (page_id, url, html). Of equal payloads of at least
    `least` bytes the one with the smallest page_id is stored; the others refer to it.

    A null html is an empty payload and a null url gives no address. Rows with a null page_id
    are stored, each by itself; rows equal in page_id and html are stored alike. Other columns
    are not looked at."""
    pages.sparkSession.dataSource.register(WebArchive)
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("stored"))
    again = F.col("page_id") > F.col("stored")
    rows = pages.join(stored, "digest", "left").select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, name("stored")).alias("refers_to"), "payload")
    rows.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, then list what these hold, checked against the digests."""
    path = new_location(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(spark, path, payloads="false", verify="true").select(
        number("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))

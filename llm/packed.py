"""Many small values shuffled as few rows: arrays dealt to buckets, packed as binaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bits of a table of things to look for. Their number is fixed, so a table may be broadcast;
#: when it fills up, it lets more other things through.
TABLE_BITS = 1 << 26


def bucket_count(spark: SparkSession) -> int:
    """Buckets for a shuffle of packed rows: some for each partition, so that they even out."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)


def deal(buckets: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that has values: its number and, for each column, its values
    as bytes, in their given order. The first bytes of all values come first, then the second
    ones, and so on; bytes that hardly change then lie together and compress away."""
    order = np.argsort(buckets.astype(np.uint16 if count <= 1 << 16 else np.int64), kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=count))])
    full = np.flatnonzero(np.diff(edges))
    edges = np.append(edges[full], len(order))
    out = [pa.array(full, pa.int32())]
    size = np.diff(edges)
    stride = np.repeat(size, size)
    for values in columns.values():
        width = values.itemsize
        at = np.arange(len(order)) + np.repeat(edges[:-1] * (width - 1), size)
        planes, given = np.empty(len(order) * width, np.uint8), np.ascontiguousarray(values[order]).view(np.uint8)
        for k in range(width):
            planes[at + k * stride] = given[k::width]
        offsets = (edges * width).astype(np.int32)
        out.append(pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(offsets), pa.py_buffer(planes)]))
    return pa.RecordBatch.from_arrays(out, names=["bucket", *columns])


def unpacked(value: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(width, -1).T).view(kind)[:, 0]


def gathered(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """A packed column's values from all rows of a group."""
    return np.concatenate([np.empty(0, kind), *(unpacked(x, kind) for x in table.column(column).to_pylist())])


def bit_table(rows: DataFrame, slots: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """A table with a bit for each slot that `slots` finds in a batch of rows."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_BITS // 64, np.int64)
        for batch in batches:
            found = np.unique(slots(batch))
            first = np.flatnonzero(np.diff(found >> 6, prepend=-1))
            if len(found):
                table[(found >> 6)[first]] |= np.bitwise_or.reduceat(np.int64(1) << (found & 63), first)
        used = np.flatnonzero(table)
        yield deal(used >> 14, len(table) >> 14, {"at": (used & 16383).astype("<u2"), "bits": table[used]})

    def join(group: pa.Table) -> pa.Table:
        table = np.zeros(1 << 14, np.int64)
        for at, bits in zip(group.column("at").to_pylist(), group.column("bits").to_pylist()):
            table[unpacked(at, "<u2")] |= unpacked(bits, "<i8")
        return pa.table({"bucket": group.column("bucket")[:1], "bits": pa.array([table.tobytes()], pa.binary())})

    parts = rows.mapInArrow(mark, "bucket int, at binary, bits binary").groupBy("bucket").applyInArrow(join, "bucket int, bits binary")
    table = np.zeros(TABLE_BITS // 64, np.int64)
    for row in parts.collect():
        table[row.bucket << 14 : (row.bucket + 1) << 14] = np.frombuffer(row.bits, np.int64)
    return table


def has_bit(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 6] >> (slots & 63)) & 1 == 1

"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints
are compared exactly, tile against tile, with numpy's exclusive-or and bit counts.
A tile holds fingerprints with the same population counts in their four quarters, and
two tiles whose counts differ by more than the radius in all are never compared. Large
tiles are cut into chunks. A task holds one chunk and reads those to compare with it one
after the other, so its memory does not depend on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import components
from llm.words import LOWER, text_buffer
from pemonth.session import materialize

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints in a chunk of a tile, shingles hashed at once.
CHUNK = 1 << 15
STRETCH = 1 << 16


def simhash(text: str | None, size: int = SHINGLE) -> int:
    """The fingerprint of a text, 0 for one without words. A bit is set if more than
    half of the shingles' hashes have it."""
    words = (text or "").encode().translate(LOWER.tobytes()).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(len(words) - size, 0) + 1
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, dtype=np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, n, STRETCH):
        spans = zip(starts[at : at + STRETCH].tolist(), ends[at : at + STRETCH].tolist())
        hashes = np.array([hashed(line[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every document, the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x.as_py(), size) for x in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _tile(column: str):
    """The population counts of the four quarters as one number below 17**4."""
    quarters = [F.bit_count(F.shiftrightunsigned(column, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    return sum(q * 17**k for k, q in enumerate(quarters))


@lru_cache
def _steps(radius: int) -> list[tuple[int, ...]]:
    return [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]


def _neighbours(tile: int, radius: int) -> list[int]:
    """A tile and those above it that can hold a fingerprint within the radius of one of
    its own; so each pair of tiles is met once."""
    at = [tile // 17**k % 17 for k in range(4)]
    near = [[x + y for x, y in zip(at, s)] for s in _steps(radius)]
    codes = [sum(x * 17**k for k, x in enumerate(n)) for n in near if min(n) >= 0 and max(n) <= 16]
    return [x for x in codes if x >= tile]


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints, given as (id, fingerprint).
    Within a pair of tiles only links that join something new are kept: the components
    are those of all pairs within the radius, without a row for every pair of a group."""
    prints = prints.select("id", "fingerprint", _tile("fingerprint").alias("tile"))
    # These tables have a row for each tile at most, and there are 17**4 tiles; so they may be broadcast.
    tiles = prints.groupBy("tile").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    near = F.udf(lambda tile: _neighbours(tile, radius), "array<int>")
    others = F.broadcast(tiles.select(F.col("tile").alias("to"), "chunks"))
    moves = tiles.select("tile", F.explode(near("tile")).alias("to")).join(others, "to").groupBy("tile").agg(F.collect_list("to").alias("moves"))

    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int").alias("chunk")
    packed = prints.join(F.broadcast(tiles), "tile").select("tile", chunk, "fingerprint", "id") \
        .repartition("tile", "chunk").sortWithinPartitions("tile", "chunk").mapInArrow(_pack, "tile int, chunk int, prints binary, ids binary")
    # Each pair of chunks meets once: in the later tile, or in the later chunk of one tile.
    first = F.when(F.col("to") == F.col("tile"), F.col("chunk")).otherwise(0)
    sent = packed.join(F.broadcast(moves), "tile").withColumn("to", F.explode("moves")).drop("moves").join(others, "to") \
        .withColumn("to_chunk", F.explode(F.sequence(first, F.col("chunks") - 1)))
    own = (F.col("tile") == F.col("to")) & (F.col("chunk") == F.col("to_chunk"))
    met = sent.select("to", "to_chunk", own.cast("int").alias("own"), "prints", "ids").repartition("to", "to_chunk") \
        .sortWithinPartitions("to", "to_chunk", F.desc("own"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        key, own, own_ids, met, size = None, nothing, nothing, [], 0

        def links() -> pa.RecordBatch:
            prints, ids = (np.concatenate([nothing, *c]) for c in (zip(*met) if met else ((), ())))
            found = _linked(own.view(np.uint64), own_ids, prints.view(np.uint64), ids, radius)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("to", "to_chunk", "own")])
            (prints, at), (ids, _) = (text_buffer(batch.column(c)) for c in ("prints", "ids"))
            edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            for a, b in pairwise(edges.tolist()):
                part = [np.frombuffer(x[at[a] : at[b]].tobytes(), np.int64) for x in (prints, ids)]
                # A chunk's own rows come first; it is compared with itself, too.
                if (now := tuple(keys[:2, a])) != key:
                    yield links()
                    key, own, own_ids, met, size = now, nothing, nothing, [], 0
                if keys[2, a]:
                    own, own_ids = np.concatenate([own, part[0]]), np.concatenate([own_ids, part[1]])
                elif size > 8 * CHUNK:
                    yield links()
                    met, size = [], 0
                met.append(part)
                size += len(part[0])
        yield links()

    return met.mapInArrow(compare, "a long, b long")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of a chunk as one row, with their values as bytes."""
    for batch in batches:
        tile, chunk, *values = (batch.column(c).to_numpy() for c in ("tile", "chunk", "fingerprint", "id"))
        edges = np.flatnonzero(np.r_[len(tile) > 0, (tile[1:] != tile[:-1]) | (chunk[1:] != chunk[:-1])])
        offsets = pa.py_buffer((np.append(edges, len(tile)) * 8).astype(np.int32))
        bytes_of = [pa.Array.from_buffers(pa.binary(), len(edges), [None, offsets, pa.py_buffer(np.ascontiguousarray(v))]) for v in values]
        yield pa.RecordBatch.from_arrays([pa.array(tile[edges]), pa.array(chunk[edges]), *bytes_of], names=["tile", "chunk", "prints", "ids"])


def _linked(x: np.ndarray, x_ids: np.ndarray, y: np.ndarray, y_ids: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect whatever is within the radius between two tiles."""
    nodes, place = np.unique(np.concatenate([x_ids, y_ids]), return_inverse=True)
    root = np.arange(len(nodes))
    step = max(1, (1 << 20) // max(len(y), 1))
    for at in range(0, len(x), step):
        near = np.bitwise_count(x[at : at + step, None] ^ y[None, :]) <= radius
        i, j = np.nonzero(near)
        i, j = place[i + at], place[len(x) + j]
        i, j = i[i != j], j[i != j]
        while len(i):
            a, b = root[i], root[j]
            differ = a != b
            if not differ.any():
                break
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[root[moved]]], axis=1)


def near_duplicates(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document. Fingerprints that differ in
    at most `radius` bits are linked; a component's id is the smallest doc_id in it.

    Letters A-Z are lower-cased, words lie between ASCII white space and shingles are
    counted as often as they occur. A shorter text is one shingle. Null, empty and blank
    texts have the fingerprint zero and are linked like any other. Repeated rows give
    repeated results; a null doc_id is kept, but never names a component that has others."""
    prints = materialize(fingerprints(docs, size), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    linked = components(close_pairs(distinct.where("id is not null"), radius))
    names = distinct.join(linked, distinct.id == linked.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the
    smallest doc_id stays. Rows that repeat its id all stay, as do those without one."""
    groups = near_duplicates(docs, size, radius)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, in hex, and the group of near-duplicates it is in."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Remove passages that occur earlier in the corpus, judged by exact word sequences.

Each document is laid out in blocks of words that do not overlap; they are the index.
Every rolling window of a block's length probes it. A passage of twice a block's length
always holds a whole block, so a passage that repeats holds only blocks that the probes
have met at least twice. Such hits are then extended: the passages around them are
compared over their full length, and runs of repeated passages make up the maximal
repeats that are cut out.

What is shuffled are hashes, packed by bucket. A block that repeats among the texts at hand
is a hit already, and of equal passages only the first can be first in the corpus. So each
batch of texts sends a value to its bucket once, however many copies there are, and no pair
of copies is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.packed import bucket_count, deal, gathered
from llm.words import SPACED, pieces, text_buffer, window_hashes, word_hashes, word_spans
from pemonth.session import materialize

WINDOW = 20
_LOW = np.uint64(0xFFFFFFFF)


def _texts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, word hashes, first word of each text, each word's text."""
    data, offsets = text_buffer(part.column("text"))
    starts, ends = word_spans(data, offsets, SPACED)
    first = np.searchsorted(starts, offsets)
    return data, starts, ends, word_hashes(data, starts, ends), first, np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def _hits(docs: DataFrame, block: int) -> DataFrame:
    """(doc, blocks): the numbers of the blocks whose words occur at least twice."""
    count = bucket_count(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                _, _, _, words, first, owner = _texts(part)
                hashes = window_hashes(words, block)
                if not len(hashes):
                    continue
                at = np.arange(len(hashes))
                whole = at + block <= first[owner[: len(at)] + 1]
                buckets, value = (hashes >> np.uint64(40)).astype(np.int64) % count, hashes & np.uint64((1 << 40) - 1)
                place = at - first[owner[: len(at)]]
                own = np.flatnonzero(whole & (place % block == 0))
                docs_of, blocks = part.column("doc").to_numpy()[owner[own]], (place[own] // block).astype("<i4")
                every = buckets.astype(np.uint64) << np.uint64(40) | value
                keys = np.sort(every[whole])
                known = np.isin(every[own], keys[1:][keys[1:] == keys[:-1]])
                yield _rows(deal(docs_of[known] % count, count, {"doc": docs_of[known], "block": blocks[known]}))
                own, docs_of, blocks = own[~known], docs_of[~known], blocks[~known]
                yield _rows(deal(buckets[own], count, {"low": value[own].astype("<u4"), "high": (value[own] >> np.uint64(32)).astype("u1"), "doc": docs_of, "block": blocks}))
                # Twice is as good as often, so no more than two of a value go out.
                keys = keys[np.r_[np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]]]
                yield _rows(deal((keys >> np.uint64(40)).astype(np.int64), count, {"low": keys.astype("<u4"), "high": (keys >> np.uint64(32)).astype("u1")}))

    def _rows(rows: pa.RecordBatch) -> pa.RecordBatch:
        names = ["bucket", "low", "high", "doc", "block"]
        return pa.RecordBatch.from_arrays([rows.column(n) if n in rows.schema.names else pa.nulls(len(rows), pa.binary()) for n in names], names=names)

    def match(group: pa.Table) -> pa.Table:
        known = group.filter(group.column("low").is_null())
        group = group.filter(group.column("low").is_valid())
        index = group.filter(group.column("doc").is_valid())
        probes, blocks = (gathered(t, "low", "<u4").astype(np.uint64) | gathered(t, "high", "u1").astype(np.uint64) << np.uint64(32) for t in (group.filter(group.column("doc").is_null()), index))
        probes = np.sort(probes)
        twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
        hit = np.isin(blocks, twice)
        return pa.table({c: np.concatenate([gathered(known, c, kind), gathered(index, c, kind)[hit]]) for c, kind in (("doc", "<i8"), ("block", "<i4"))})

    sent = docs.select("doc", "text").mapInArrow(probe, "bucket int, low binary, high binary, doc binary, block binary")
    hits = sent.groupBy("bucket").applyInArrow(match, "doc long, block int")
    return hits.groupBy("doc").agg(F.collect_set("block").alias("blocks"))


def _candidates(blocks: list[int] | None, words: int, size: int) -> np.ndarray:
    """The starts of a text's windows that hold only hit blocks."""
    block = size // 2
    if not blocks or words < size:
        return np.empty(0, np.int64)
    hit = np.zeros(words // block + 2, dtype=bool)
    hit[[b for b in blocks if b < len(hit)]] = True
    at = np.arange(words - size + 1)
    return at[hit[-(-at // block)] & hit[(at + size) // block - 1]]


def _earliest(two: np.ndarray, one: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where the first of each value (one, two) stands, by document and place."""
    order = np.lexsort((place, doc, two, one))
    one, two = one[order], two[order]
    return order[np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]]


def _firsts(docs: DataFrame, size: int) -> DataFrame:
    """(doc, firsts): the candidate windows whose words occur nowhere earlier, each as its
    start below the text's tie."""
    count = bucket_count(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                if part.column("blocks").null_count == part.num_rows:
                    continue
                _, _, _, words, first, _ = _texts(part)
                found = [first[k] + _candidates(b, int(first[k + 1] - first[k]), size) for k, b in enumerate(part.column("blocks").to_pylist())]
                row = np.repeat(np.arange(part.num_rows), [len(x) for x in found])
                at = np.concatenate(found)
                if not len(at):
                    continue
                one, two = (window_hashes(words, size, lane)[at] for lane in (0, 1))
                columns = {"one": one, "two": two.astype("<u4"), "doc": part.column("doc").to_numpy()[row], "place": part.column("tie").to_numpy()[row] << 32 | at - first[row]}
                kept = _earliest(two, *(columns[c] for c in ("one", "doc", "place")))
                yield deal((two[kept] >> np.uint64(32)).astype(np.int64) % count, count, {c: v[kept] for c, v in columns.items()})

    def choose(group: pa.Table) -> pa.Table:
        kinds = {"one": "<u8", "two": "<u4", "doc": "<i8", "place": "<i8"}
        one, two, doc, place = (gathered(group, c, kind) for c, kind in kinds.items())
        new = _earliest(two, one, doc, place)
        return pa.table({"doc": doc[new], "place": place[new]})

    sent = docs.mapInArrow(send, "bucket int, one binary, two binary, doc binary, place binary")
    firsts = sent.groupBy("bucket").applyInArrow(choose, "doc long, place long")
    return firsts.groupBy("doc").agg(F.collect_set("place").alias("firsts"))


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document: the text without each word
    that lies in a passage of `size` words (an even number) which also starts earlier, in a
    document with a smaller doc_id or before in the same one. Passages are judged on the texts
    as given. Kept words are joined by one space; words lie between ASCII white space.

    Null, empty and short texts lose nothing. Rows that share a doc_id are ordered by a hash
    of their texts; rows equal in both are one document and all keep what it keeps. Rows
    without a doc_id come first."""
    if size % 2:
        raise ValueError("size must be even")
    lowest = F.lit(-(2**63))
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    hits = materialize(_hits(docs, size // 2), "repeat-hits")
    found = docs.join(hits, "doc", "left").select("doc_id", "doc", F.pmod(F.xxhash64("text"), F.lit(1 << 31)).alias("tie"), "text", "blocks")
    whole = found.join(_firsts(found.drop("doc_id"), size), "doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, starts, ends, _, first, _ = _texts(part)
                removed, texts = [], []
                for k, (blocks, firsts, tie) in enumerate(zip(*(part.column(c).to_pylist() for c in ("blocks", "firsts", "tie")))):
                    a, b = first[k], first[k + 1]
                    again = np.setdiff1d(_candidates(blocks, int(b - a), size), np.array(firsts or [], np.int64) - (tie << 32))
                    steps = np.zeros(b - a + 1, np.int64)
                    np.add.at(steps, again, 1)
                    np.add.at(steps, again + size, -1)
                    kept = np.cumsum(steps[:-1]) == 0
                    removed.append(int((~kept).sum()))
                    words = (data[starts[a] : ends[b - 1]].tobytes() if b > a else b"").split()
                    texts.append(b" ".join(w for w, keep in zip(words, kept.tolist()) if keep) if removed[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    schema = found.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return whole.select("doc_id", "tie", "text", "blocks", "firsts").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

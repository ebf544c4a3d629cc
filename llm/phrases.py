"""Phrases that a corpus uses far more often than their words' frequencies explain.

Texts are parsed into chunks that begin where the words themselves say so: at a pair of words
whose hash is a multiple of EVERY. Copied passages therefore fall into the same chunks, and a
dictionary of the different chunks, each with its frequency, holds all there is to count. A
chunk runs on for as many words beyond its end as a phrase may need, and a phrase is counted
in the chunk that it begins in, so that none is missed or counted twice.

Most word sequences are rare. Hashed counts sort them out first, those of words and pairs
before longer ones, whose pairs must all be frequent. What is left is counted by its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.packed import TABLE_BITS, bit_table, bucket_count, deal, gathered, has_bit
from llm.words import LOWER, SPACED, mix, pieces, text_buffer, window_hashes, word_bytes, word_hashes, word_spans
from pemonth.session import materialize

#: A phrase lies between these signs; words lie between spaces and tabs.
BREAKS = b".,;:!?\n\v\f\r"
#: Words of the longest phrase, and how often a phrase must occur to be looked at.
LONGEST, LEAST = 5, 100
#: One pair of words in so many begins a chunk; none is longer than FARTHEST words.
EVERY, FARTHEST = 24, 512
#: A phrase goes if a longer one that holds it has this share of its occurrences, in percent.
COVERED = 100
#: The texts of no language.
UNKNOWN = "und"
#: Bits by which word sequences are told apart while rare ones are sorted out.
_LOW = np.uint64((1 << 40) - 1)


def _cut_out(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that lie between given places of a buffer; they may overlap."""
    size = ends - begins
    to = np.cumsum(size)
    at = np.repeat(begins - (to - size), size) + np.arange(int(size.sum()))
    offsets = np.concatenate([[0], to]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The different chunks of texts (lang, text): (lang, core, chunk, n), where `core` is the
    number of words before the next chunk begins and `n` the frequency. Words are in lower
    case (A-Z) and one space apart."""
    words, signs = word_bytes(b" \t" + BREAKS), ~word_bytes(BREAKS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, "text", 1 << 20)):
            data, offsets = text_buffer(part.column("text"))
            data = LOWER[data]
            starts, ends = word_spans(data, offsets, words)
            count, place = len(starts), np.arange(len(starts))
            if not count:
                continue
            row = np.repeat(np.arange(part.num_rows), np.diff(np.searchsorted(starts, offsets)))
            piece = np.searchsorted(np.flatnonzero(signs[data]), starts)
            opens = np.r_[True, (np.diff(piece) != 0) | (np.diff(row) != 0)]
            first = np.flatnonzero(opens)
            stop = np.append(first[1:], count)[np.cumsum(opens) - 1]
            cut = opens.copy()
            cut[:-1] |= (window_hashes(word_hashes(data, starts, ends), 2) % np.uint64(EVERY) == 0) & ~opens[1:]
            cut = (place - np.maximum.accumulate(np.where(cut, place, 0))) % FARTHEST == 0
            begins = np.flatnonzero(cut)
            after = np.append(begins[1:], count)
            to = np.minimum(after + LONGEST - 1, stop[begins])
            # All words again, one space apart.
            spot = np.concatenate([[0], np.cumsum(ends - starts + 1)])
            plain, letters = np.full(spot[-1], 32, np.uint8), np.ones(spot[-1], bool)
            letters[spot[1:] - 1] = False
            plain[letters] = data[words[data]]
            chunks = _cut_out(plain, spot[begins], spot[to] - 1)
            lang = part.column("lang").take(pa.array(row[begins]))
            yield pa.RecordBatch.from_arrays([lang, pa.array((after - begins).astype(np.int32)), chunks], names=["lang", "core", "chunk"])

    return docs.mapInArrow(parse, "lang string, core int, chunk string").groupBy("lang", "core", "chunk").agg(F.count("*").alias("n"))


class _Words:
    """The words of some chunks, and the sequences that begin in each chunk's core."""

    def __init__(self, part: pa.RecordBatch) -> None:
        self.data, offsets = text_buffer(part.column("chunk"))
        self.starts, self.ends = word_spans(self.data, offsets, SPACED)
        self.hashes = word_hashes(self.data, self.starts, self.ends)
        first = np.searchsorted(self.starts, offsets)
        self.row = np.repeat(np.arange(part.num_rows), np.diff(first))
        place = np.arange(len(self.row)) - first[self.row]
        self.core = place < part.column("core").to_numpy()[self.row]
        self.left = np.diff(first)[self.row] - place
        self.salt = part.column("salt").to_numpy().view(np.uint64)[self.row]
        self.n = part.column("n").to_numpy()[self.row]

    def keys(self, size: int) -> np.ndarray:
        """A hash of the sequence of so many words at each word; ends of chunks give chance values."""
        out = np.zeros(len(self.row), np.uint64)
        hashes = window_hashes(self.hashes, size)
        out[: len(hashes)] = hashes
        return mix(out + self.salt)

    def begins(self, size: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the sequences of so many words, with a table of frequent words
        and pairs only of those whose words and pairs are all in it."""
        use = self.core & (self.left >= size)
        if frequent is not None and size > 2:
            pairs = has_bit(frequent, _slots(self.keys(2)))
            for k in range(size - 1):
                use[: len(use) - k] &= pairs[k:]
        return np.flatnonzero(use), self.keys(size)[use]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys & _LOW) & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, their sums, and a place where each stands."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0]) if len(keys) else np.empty(0, np.int64)
    return keys[order[first]], np.add.reduceat(n[order], first) if len(keys) else n, order[first]


def frequent_sequences(chunks: DataFrame, sizes: tuple[int, ...], least: int, known=None) -> np.ndarray:
    """A bit table that holds all sequences of the given sizes with `least` occurrences, and by
    chance some others. `known` is the broadcast table of words and pairs."""
    count = bucket_count(chunks.sparkSession)
    kinds = {"low": "<u4", "high": "u1", "n": "<u2"}
    most = min(least, (1 << 16) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, "chunk", 2 << 20)):
            words = _Words(part)
            found = [words.begins(size, known and known.value) for size in sizes]
            keys, n, _ = _summed(np.concatenate([k for _, k in found]), np.concatenate([words.n[at] for at, _ in found]))
            values = {"low": keys & np.uint64((1 << 32) - 1), "high": keys >> np.uint64(32) & np.uint64(255), "n": np.minimum(n, most)}
            yield deal((keys >> np.uint64(40)).astype(np.int64) % count, count, {c: v.astype(kinds[c]) for c, v in values.items()})

    def add(group: pa.Table) -> pa.Table:
        low, high, n = (gathered(group, c, kind) for c, kind in kinds.items())
        keys, n, _ = _summed(high.astype(np.uint64) << np.uint64(32) | low, n.astype(np.int64))
        return pa.table({"key": keys[n >= most].view(np.int64)})

    sent = chunks.mapInArrow(send, "bucket int, " + ", ".join(f"{c} binary" for c in kinds))
    return bit_table(sent.groupBy("bucket").applyInArrow(add, "key long"), lambda batch: _slots(batch.column("key").to_numpy().view(np.uint64)))


def phrase_counts(chunks: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, a): every sequence of up to LONGEST words that occurs `least` times
    in a language, single words included, with its exact number of occurrences."""
    context = chunks.sparkSession.sparkContext
    salted = chunks.withColumn("salt", F.xxhash64("lang"))
    short = context.broadcast(frequent_sequences(salted, (1, 2), least))
    long = context.broadcast(frequent_sequences(salted, tuple(range(3, LONGEST + 1)), least, short))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, "chunk", 2 << 20)):
            words = _Words(part)
            for size in range(1, LONGEST + 1):
                at, keys = words.begins(size, short.value)
                use = has_bit((short if size < 3 else long).value, _slots(keys))
                at, keys = at[use], keys[use]
                _, n, first = _summed(keys, words.n[at])
                at = at[first]
                phrases = _cut_out(words.data, words.starts[at], words.ends[at + size - 1])
                lang = part.column("lang").take(pa.array(words.row[at]))
                yield pa.RecordBatch.from_arrays([lang, phrases, pa.array(np.full(len(at), size, np.int32)), pa.array(n.astype(np.int64))], names=["lang", "phrase", "size", "n"])

    named = salted.mapInArrow(name, "lang string, phrase string, size int, n long")
    return named.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def _parts(size: Column, least: int, build: Callable[[Column, Column], Column]) -> Column:
    """`build(first word, number of words)` of every shorter run of words within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(least), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: build(at, n))))


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of all phrases of two words and more.

    Cut in two, a phrase's parts would meet l * r / n times by chance; the score is how many
    thousand times that it occurs, at the cut where this is least (of equal ones the first).
    A phrase goes if a longer one holds it and covers COVERED percent of its occurrences."""
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumn("words", words)
    join = lambda at, n: F.array_join(F.slice("words", at, n), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("left"), join(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr("(1000 * {a} * {n}) DIV ({l} * {r})".format(**exact))
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(least)
    held = phrases.where("size > 2").select("lang", "a", F.explode(_parts(F.col("size"), 2, join)).alias("phrase"))
    longer = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("longer") >= COVERED * F.col("a"), F.lit(False)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(docs: DataFrame, most: int = 2000, least: int = LEAST) -> DataFrame:
    """Each language's `most` highest-scoring phrases: (lang, rank, phrase, a, l, r, n, score).

    `a`, `l` and `r` are the occurrences of the phrase and of its two parts, `n` the words of
    the language. Equal scores are ordered by `a`, the larger first, then by the phrase. Null
    and empty texts have no words, a null language counts as UNKNOWN, repeated rows count each
    time, and no other column is looked at."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    chunks = materialize(chunk_dictionary(docs), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("core") * F.col("n")).alias("n"))
    phrases = scored(materialize(phrase_counts(chunks, least), "phrase-counts"), totals)
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each share of a language first, so that no task sorts all of them.
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return phrases.withColumn("rank", share).where(F.col("rank") <= most).withColumn("rank", rank).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return best_phrases(spark.read.parquet(f"{root}/documents.parquet").select("lang", "text"))

"""Find and remove benchmark passages in training documents.

Every run of `size` benchmark words, normalised, goes into a hash set that each task
holds; a benchmark item of fewer words is one run. Tasks slide a window over the
documents' words, look its hash up and compare the words of a hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.words import ALPHANUMERIC, LOWER, pieces, text_buffer, window_hashes, word_hashes, word_spans
from pemonth.session import materialize

WINDOW = 10
#: Benchmark runs held by a task at once. More of them are searched block by block.
BLOCK_RUNS = 500_000
_SLOTS = 1 << 22
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_COUNT, _HITS, _ITEMS = "_benchmark_words", "_benchmark_hits", "_benchmark_items"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, value offsets, word starts and ends, and each value's first word."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, ALPHANUMERIC)
    return data, offsets, starts, ends, np.searchsorted(starts, offsets)


def benchmark_runs(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct (run, item_id): the normalised words of each benchmark window, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _, starts, ends, first = _words(batch.column("text"))
            runs, ids = [], []
            for k, item in enumerate(batch.column("item_id").to_pylist()):
                words = [bytes(data[s:e]) for s, e in zip(starts[first[k] : first[k + 1]], ends[first[k] : first[k + 1]])]
                for at in range(max(len(words) - size, 0) + 1 if words else 0):
                    runs.append(b" ".join(words[at : at + size]))
                    ids.append(item)
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary()), pa.array(ids, pa.string())], names=["run", "item_id"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    return texts.mapInArrow(run, "run binary, item_id string").distinct()


class RunIndex:
    """Benchmark runs by length and hash, with a bit table that turns most windows away."""

    def __init__(self, rows: list[tuple[bytes, str]]) -> None:
        self.items: dict[bytes, list[str]] = defaultdict(list)
        for run, item in rows:
            self.items[bytes(run)].append(item)
        lengths = defaultdict(list)
        for run in self.items:
            lengths[run.count(b" ") + 1].append(run)
        self.tables = {}
        for n, runs in lengths.items():
            data, offsets = text_buffer(pa.array(runs, pa.binary()))
            hashes = window_hashes(word_hashes(data, *word_spans(data, offsets, ALPHANUMERIC)), n)[::n]
            slots = np.zeros(_SLOTS, dtype=bool)
            slots[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)] = True
            self.tables[n] = slots, np.unique(hashes)

    def search(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, words, items) of every window that is a benchmark run."""
        words = word_hashes(data, starts, ends)
        last = np.repeat(first[1:], np.diff(first))
        for n, (slots, known) in self.tables.items():
            hashes = window_hashes(words, n)
            at = np.flatnonzero(slots[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)])
            at = at[(at + n <= last[at]) & np.isin(hashes[at], known)]
            for k in at.tolist():
                run = b" ".join(bytes(data[s:e]) for s, e in zip(starts[k : k + n], ends[k : k + n]))
                if run in self.items:
                    yield k, n, self.items[run]


def mark_benchmark(docs: DataFrame, items: DataFrame, size: int = WINDOW, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """Add to every document `n_words`, `hit_words` (indexes of the words inside an
    occurrence of a benchmark run, ascending) and `items` (the benchmark items found,
    sorted as text); columns of those names are replaced.

    Texts are lower-cased (A-Z) and words are runs of letters, digits and characters
    beyond ASCII. A null text has no words; null and wordless items are never found.
    Repeated rows are each marked. A benchmark of more than `block_runs` runs is
    searched in blocks, one pass over the documents each, so that what a task holds
    stays bounded."""
    marked = _mark(docs, items, size, block_runs)
    public = {_COUNT: "n_words", _HITS: "hit_words", _ITEMS: "items"}
    return marked.drop(*public.values()).withColumnsRenamed(public)


def _mark(docs: DataFrame, items: DataFrame, size: int, block_runs: int, then: Step | None = None) -> DataFrame:
    """The marked documents. ``then`` works on the marked batches in the task that completes them,
    where a step of its own would run a second Python worker beside the first."""
    runs = benchmark_runs(items, size)
    blocks = -(-runs.count() // block_runs) or 1
    out = docs.withColumns({_COUNT: F.lit(0).cast("long"), _HITS: F.array().cast("array<bigint>"), _ITEMS: F.array().cast("array<string>")})
    for block in range(blocks):
        rows = runs.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast([(bytes(r.run), r.item_id) for r in rows])
        out = _mark_block(out if block == 0 else materialize(out, "decontaminate"), index, then if block == blocks - 1 else None)
    return out


def _mark_block(docs: DataFrame, rows, then: Step | None) -> DataFrame:
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RunIndex(rows.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                data, _, starts, ends, first = _words(part.column("text"))
                covered, found = defaultdict(set), defaultdict(set)
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                for at, n, items in index.search(data, starts, ends, first):
                    k = int(owner[at])
                    covered[k].update(range(at - int(first[k]), at - int(first[k]) + n))
                    found[k].update(items)
                new = {_COUNT: pa.array(np.diff(first), pa.int64())}
                for name, got in ((_HITS, covered), (_ITEMS, found)):
                    before = part.column(name).to_pylist()
                    new[name] = pa.array([sorted({*x, *got[k]}) if k in got else x for k, x in enumerate(before)], schema_types[name])
                yield pa.RecordBatch.from_arrays([new.get(n, part.column(n)) for n in schema.fieldNames()], names=schema.fieldNames())

    schema_types = {_HITS: pa.list_(pa.int64()), _ITEMS: pa.list_(pa.string())}
    return docs.mapInArrow(run if then is None else lambda batches: then(run(batches)), schema)


def remove_benchmark(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Cut every benchmark passage out of the documents' texts, from its first word to
    its last. A document of which nothing but white space or signs is left goes; all
    others stay, and those without a passage are unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, texts, emptied = batch.column(_HITS), batch.column("text"), []
            changed = texts.to_pylist() if any(len(x) for x in hits) else None
            for k in range(batch.num_rows if changed else 0):
                if not len(hits[k]):
                    continue
                data, _, starts, ends, _ = _words(texts.slice(k, 1))
                at = np.array(hits[k].as_py())
                if len(at) == len(starts):
                    emptied.append(k)
                edges = np.flatnonzero(np.diff(at) > 1)
                begin, end = starts[at[np.r_[0, edges + 1]]], ends[at[np.r_[edges, len(at) - 1]]]
                raw = changed[k].encode()
                changed[k] = b"".join(raw[a:b] for a, b in zip([0, *end], [*begin, len(raw)])).decode()
            names = batch.schema.names
            columns = [pa.array(changed, pa.string()) if changed and n == "text" else batch.column(n) for n in names]
            out = pa.RecordBatch.from_arrays(columns, names=names)
            gone = np.zeros(batch.num_rows, dtype=bool)
            gone[emptied] = True
            yield out.filter(pa.array(~gone)) if emptied else out

    return _mark(docs, items, size, BLOCK_RUNS, run).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items: words, words hit, items
    found and a digest of their ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
